"""Scalar column functions built from Spark's JVM-side expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.columns import col


def replace_literal(c: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(c, F.lit(old), F.lit(new))


def replace_regex_chain(c: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered (Java regex, replacement) rules, each replacing every match."""
    for pattern, repl in rules:
        c = F.regexp_replace(c, pattern, repl)
    return c


def strip_pattern_all(df: DataFrame, pattern: str,
                      subset: Sequence[str] | None = None) -> DataFrame:
    """Remove a regex pattern from every text cell (or the listed columns)."""
    names = subset or [n for n, t in df.dtypes if t == "string"]
    return df.withColumns({n: F.regexp_replace(col(n), pattern, "") for n in names})


def null_if_sentinel(df: DataFrame, sentinel: str,
                     subset: Sequence[str] | None = None) -> DataFrame:
    """Turn whole-cell matches of a sentinel into null; partial matches stay."""
    names = subset or [n for n, t in df.dtypes if t == "string"]
    return df.withColumns({n: F.when(col(n) == F.lit(sentinel), F.lit(None)).otherwise(col(n))
                           for n in names})


def map_values(c: Column, mapping: Mapping) -> Column:
    """Recode through a dictionary; unmapped values (and null) become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def percent_change(start: Column, end: Column) -> Column:
    """(end - start) / start * 100; null when start is 0 or either side is null."""
    return F.try_divide(end - start, F.nullif(start, F.lit(0))) * 100


def format_thousands(c: Column) -> Column:
    """Money as a label in thousands, e.g. 2500 -> '$2K' (ties to even); null stays null."""
    return F.when(c.isNotNull(), F.format_string("$%.0fK", F.bround(c / 1000, 0)))


def tag_target(c: Column, target, when_target, otherwise) -> Column:
    """Choose a value by whether the row is the target entity."""
    return F.when(c == F.lit(target), when_target).otherwise(otherwise)


def midrange(low: Column, high: Column) -> Column:
    """Midpoint of a minimum and maximum, as a double; null if either is null."""
    return (low.cast("double") + high.cast("double")) / 2


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when either is null or den is 0."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the largest edge not above the value (lower edges inclusive).

    Null, NaN or a value below the first edge gives null.  Edges must be
    increasing, so a larger value never gets a lower band.
    """
    if len(edges) != len(labels):
        raise ValueError("one label per edge")
    if list(edges) != sorted(edges):
        raise ValueError("edges must be increasing")
    expr = F.lit(None).cast("string")
    for edge, label in zip(edges, labels):
        expr = F.when(value >= F.lit(edge), F.lit(label)).otherwise(expr)
    return F.when(~F.isnan(value.cast("double")), expr)
