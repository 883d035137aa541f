"""Row filters and boolean flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.columns import col


def filter_equals(df: DataFrame, name: str, value) -> DataFrame:
    """Keep rows whose column equals a literal (nulls never match)."""
    return df.where(col(name) == F.lit(value))


def filter_expression(df: DataFrame, *predicates: str) -> DataFrame:
    """Apply a chain of Spark SQL predicates; Catalyst merges them into one filter."""
    for p in predicates:
        df = df.where(p)
    return df


def filter_funnel(df: DataFrame, group: str, predicates: Sequence[str]) -> DataFrame:
    """How many rows of each group survive a chain of Spark SQL predicates, step by step.

    Each predicate applies to what the ones before it left; a null result counts as
    false.  Returns (group, step, predicate, remaining), step 0 counting all rows under a
    null predicate.  One aggregation answers all steps, so the rows are read once.
    """
    left, counts = F.lit(True), []
    for step, predicate in enumerate([None, *predicates]):
        if predicate is not None:
            left = left & F.coalesce(F.expr(predicate), F.lit(False))
        counts.append(F.count_if(left).alias(f"_{step}"))
    steps = F.array(*(F.struct(F.lit(step).alias("step"), F.lit(predicate).cast("string").alias("predicate"),
                               F.col(f"_{step}").alias("remaining"))
                      for step, predicate in enumerate([None, *predicates])))
    return df.groupBy(col(group)).agg(*counts).select(col(group), F.inline(steps))


def filter_not_null(df: DataFrame, name: str) -> DataFrame:
    """Keep rows where the column is present (not null and not NaN)."""
    c = col(name)
    cond = c.isNotNull()
    if dict(df.dtypes)[name] in ("double", "float"):
        cond = cond & ~F.isnan(c)
    return df.where(cond)


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the listed columns (null or NaN)."""
    return df.na.drop(how="any", subset=list(subset))


def filter_between(df: DataFrame, name: str, low, high) -> DataFrame:
    """Keep rows with ``low <= value <= high``; both ends inclusive."""
    return df.where(col(name).between(low, high))


def filter_contains(df: DataFrame, name: str, pattern: str, regex: bool = True) -> DataFrame:
    """Keep rows whose text matches a case-sensitive, unanchored pattern.

    Patterns are Java regular expressions; ``regex=False`` matches a literal.
    Null text never matches.
    """
    c = col(name)
    return df.where(c.rlike(pattern) if regex else c.contains(pattern))


def flag_column(df: DataFrame, name: str, source: str, op: str, value) -> DataFrame:
    """Store a comparison as a boolean column; a missing value gives false."""
    c = col(source)
    ops = {"<": c < value, "<=": c <= value, ">": c > value, ">=": c >= value,
           "==": c == value, "!=": c != value}
    return df.withColumn(name, F.coalesce(ops[op], F.lit(False)))
