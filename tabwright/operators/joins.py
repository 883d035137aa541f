"""Joins: null-aware left joins, group-mean differences, semi joins, positional joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.aggregate import group_mean
from tabwright.operators.columns import col


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str],
              match_nulls: bool = True) -> DataFrame:
    """Left equi-join on shared key columns, each key emitted once.

    With ``match_nulls`` a null key matches a null key (null-safe equality),
    as in the pandas merge the analyses were written with.
    """
    if not match_nulls:
        return left.join(right, list(on), "left")
    r = right.select(*[col(c).alias(f"_r_{c}") if c in on else col(c) for c in right.columns])
    cond = None
    for k in on:
        e = col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in on])


def diff_from_group_mean(df: DataFrame, group: str, value: str,
                         mean_name: str, diff_name: str, exact: bool = False) -> DataFrame:
    """Attach each row's group mean (over all rows) and the row's difference from it.

    The mean table has one row per group value; adaptive execution
    broadcasts it when its measured size is small and falls back to a
    shuffle join otherwise.
    """
    means = group_mean(df, [group], value, mean_name, exact=exact)
    return (df.join(means, [group], "left")
            .withColumn(diff_name, col(value) - F.col(mean_name)))


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``; keys are never collected."""
    return df.join(keys, on, "left_semi")


def attach_by_position(df: DataFrame, labels: DataFrame, group: str, order: str,
                       position: str, value: str) -> DataFrame:
    """Give the i-th row of each group (by ``order``) the label at position i (1-based).

    Groups missing from ``labels`` are left out, and so are labels without a
    group.  A group whose row count differs from its label count, one with
    labels but no rows included, fails the job with an error naming it.
    """
    by_group = Window.partitionBy(col(group))
    ranked = df.withColumns({"_pos": F.row_number().over(by_group.orderBy(col(order))),
                             "_rows": F.count(F.lit(1)).over(by_group)})
    lab = labels.where(col(group).isNotNull()).select(col(group), col(position).alias("_pos"), col(value),
                        F.count(F.lit(1)).over(Window.partitionBy(col(group))).alias("_labels"))
    # Every label is kept up to the check.  Both sides number their rows from 1,
    # so a group with rows meets its labels at position 1 at least.
    out = ranked.join(lab, [group, "_pos"], "right")
    ok = F.when(F.coalesce("_rows", F.lit(0)) != F.col("_labels"),
                F.raise_error(F.concat(F.lit("row and label counts differ for group "),
                                       col(group).cast("string")))).otherwise(F.lit(True))
    return out.where(ok).drop("_pos", "_rows", "_labels")
