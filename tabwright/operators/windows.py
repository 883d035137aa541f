"""Per-group row selection with windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.columns import col


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     tie: Sequence[str | Column] = ()) -> DataFrame:
    """The whole row with each group's greatest ``order`` value.

    Ties on ``order`` go to the smallest ``tie`` values.  ``row_number() == 1``
    lets Spark insert a group limit before the shuffle, so only each
    partition's best row per key crosses the network.
    """
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(
        *_order(order, True), *_order(tie, False))
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), with a 1-based rank."""
    w = Window.partitionBy(*[col(c) for c in keys]).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= k))
