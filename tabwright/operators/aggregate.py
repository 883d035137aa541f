"""Aggregations: means, counts, sums, extremes and table profiles.

Floating-point measures are read through ``nan_to_null`` so that NaN counts
as missing, as it does in the source analyses, instead of poisoning ``avg``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.columns import col


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, including null, pass through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def _measure(df: DataFrame, name: str) -> Column:
    c = col(name)
    if dict(df.dtypes).get(name) in ("double", "float"):
        return nan_to_null(c)
    return c


# Decimal places kept when money is summed exactly (cents plus sub-cent rates).
MONEY_SCALE = 6


def exact_mean(c: Column, scale: int = MONEY_SCALE) -> Column:
    """Mean from an exact decimal sum: the same double on every engine and partitioning.

    Floating-point sums depend on the order rows are added, so two engines
    (or two runs with different partitions) can disagree in the last bit,
    which matters when means of cent values land on rounding boundaries.
    Summing as DECIMAL(38, scale) is exact; one division gives the result.
    NaN counts as missing.
    """
    v = nan_to_null(c.cast("double")).cast(f"decimal(38,{scale})")
    return F.sum(v).cast("double") / F.count(v)


def column_mean(df: DataFrame, name: str, alias: str = "mean") -> DataFrame:
    """One row: the mean of a column over its non-missing values (null if none)."""
    return df.agg(F.avg(_measure(df, name)).alias(alias))


def multi_column_mean(df: DataFrame, names: Sequence[str], label: str = "label",
                      value: str = "mean", exact: bool = False) -> DataFrame:
    """Mean of each listed column, as (label, value) rows in one pass.

    ``exact`` uses the exact decimal sum (for money).
    """
    mean = (lambda n: exact_mean(col(n))) if exact else (lambda n: F.avg(_measure(df, n)))
    wide = df.agg(*[mean(n).cast("double").alias(f"_m{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias(label), F.col(f"_m{i}").alias(value))
                      for i, n in enumerate(names)])
    return wide.select(F.inline(pairs))


def mean_or_zero_expr(c: Column) -> Column:
    """Sum over count; 0 for no rows; null if any value is missing."""
    n = F.count(F.lit(1))
    return (F.when(n == 0, F.lit(0.0))
            .when(F.count(c) == n, F.sum(c.cast("double")) / n))


def mean_or_zero(df: DataFrame, name: str, alias: str = "mean_or_zero") -> DataFrame:
    """Column aggregate form of the hand-written list mean."""
    return df.agg(mean_or_zero_expr(col(name)).alias(alias))


def group_mean(df: DataFrame, keys: Sequence[str], value: str, alias: str,
               drop_null_keys: bool = True, exact: bool = False) -> DataFrame:
    """Mean of ``value`` per key, as a named column; null keys are dropped by default.

    ``exact`` uses the exact decimal sum (for money).
    """
    if drop_null_keys:
        df = df.na.drop(subset=list(keys))
    mean = exact_mean(col(value)) if exact else F.avg(_measure(df, value))
    return df.groupBy(*[col(k) for k in keys]).agg(mean.alias(alias))


def value_counts(df: DataFrame, name: str, count: str = "count",
                 rank: str | None = None) -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value ascending.

    With ``rank`` a 1-based distinct position in that order is added.  The
    counts are numbered by a range-partitioned sort with per-partition
    offsets, so a column with very many distinct values never meets in one
    task.
    """
    counted = (df.where(col(name).isNotNull())
               .groupBy(col(name)).agg(F.count(F.lit(1)).alias(count)))
    if rank:
        from tabwright.operators.ordering import with_row_position
        counted = with_row_position(counted, [F.desc(count), col(name).asc()], rank)
        counted = counted.withColumn(rank, F.col(rank) + 1)
    return counted


def count_true(df: DataFrame, name: str, alias: str = "count") -> DataFrame:
    """Number of true values in a boolean column; false and null do not count."""
    return df.agg(F.count_if(col(name)).cast("bigint").alias(alias))


def column_sum(df: DataFrame, name: str, offset=0, alias: str = "total") -> DataFrame:
    """Column total plus a constant; an empty or all-missing column sums to 0."""
    return df.agg((F.coalesce(F.sum(_measure(df, name)), F.lit(0)) + F.lit(offset)).alias(alias))


def arg_extreme(label: Column, value: Column, largest: bool) -> Column:
    """Label of the largest or smallest non-null value; ties go to the smallest label.

    A struct of (value or its negation, label) is minimised, so null
    measures never win and the tie-break is deterministic.
    """
    key = -value if largest else value
    return F.min_by(label, F.when(value.isNotNull(), F.struct(key, label)))


def extremes(df: DataFrame, label: str, measures: Sequence[str]) -> DataFrame:
    """(measure, stat, label, value) rows for each measure's max and min, one pass."""
    aggs = []
    for i, m in enumerate(measures):
        v = _measure(df, m)
        aggs += [F.max(v).alias(f"_max{i}"), F.min(v).alias(f"_min{i}"),
                 arg_extreme(col(label), v, True).alias(f"_amax{i}"),
                 arg_extreme(col(label), v, False).alias(f"_amin{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, m in enumerate(measures):
        for stat, a, v in (("max", f"_amax{i}", f"_max{i}"), ("min", f"_amin{i}", f"_min{i}")):
            rows.append(F.struct(F.lit(m).alias("measure"), F.lit(stat).alias("stat"),
                                 F.col(a).alias(label), F.col(v).cast("double").alias("value")))
    return one.select(F.inline(F.array(*rows)))


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Distinct values of a column (null included once if present)."""
    return df.select(col(name)).distinct()


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, row count and non-null count.

    All counts come from a single aggregation pass over the table.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("non_null"))
        for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))
