"""Values relative to one baseline row of the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tabwright.functions.scalar import safe_ratio
from tabwright.operators.columns import col


def baseline_value(df: DataFrame, value: Column, condition: Column,
                   order: Sequence[str]) -> Column:
    """``value`` on the baseline row: the first row by ``order`` where ``condition`` holds.

    Returned as a scalar subquery, so every row can use it without a join;
    it is null when no row is the baseline.
    """
    return (df.where(condition).orderBy(*[col(c) for c in order]).limit(1)
            .select(value.alias("_baseline")).scalar())


def ratio_to_baseline(df: DataFrame, value: Column, condition: Column, order: Sequence[str],
                      alias: str = "ratio") -> DataFrame:
    """Add ``value`` as a multiple of the baseline row's ``value`` (null for a zero or null base)."""
    return df.withColumn(alias, safe_ratio(value, baseline_value(df, value, condition, order)))


def ratio_range(df: DataFrame, low: Column, high: Column, condition: Column,
                order: Sequence[str], low_alias: str = "ratio_low",
                high_alias: str = "ratio_high") -> DataFrame:
    """Add the lowest and highest possible multiple of the baseline's range.

    The lowest is this row's ``low`` over the baseline's ``high``; the
    highest is this row's ``high`` over the baseline's ``low``.
    """
    return df.withColumns({
        low_alias: safe_ratio(low, baseline_value(df, high, condition, order)),
        high_alias: safe_ratio(high, baseline_value(df, low, condition, order)),
    })
