"""Sorting, limits, top-k, arg-max and positional access.

Spark tables have no row order, so every positional operator takes an
explicit ``order_by`` that must be a total order (unique), and missing
values always sort last, in both directions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.columns import col
from tabwright.runtime import cut_lineage


def sort_keys(order_by: Sequence[str | Column], descending: bool = False) -> list[Column]:
    """Sort columns with nulls last; strings are column names, Columns pass through."""
    out = []
    for c in order_by:
        if isinstance(c, str):
            c = col(c)
            c = c.desc_nulls_last() if descending else c.asc_nulls_last()
        out.append(c)
    return out


def head(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a full sort)."""
    return df.orderBy(*sort_keys(order_by)).limit(n)


def top_k(df: DataFrame, value: str, k: int, tie: Sequence[str]) -> DataFrame:
    """``k`` rows with the largest ``value``; nulls last, ties by ``tie`` ascending."""
    return df.orderBy(col(value).desc_nulls_last(), *sort_keys(tie)).limit(k)


def bottom_k(df: DataFrame, value: str, k: int, tie: Sequence[str]) -> DataFrame:
    """``k`` rows with the smallest ``value``; nulls last, ties by ``tie`` ascending."""
    return df.orderBy(col(value).asc_nulls_last(), *sort_keys(tie)).limit(k)


def argmax_row(df: DataFrame, value: str, tie: Sequence[str]) -> DataFrame:
    """The whole row holding the largest non-null ``value``; no row when all are null."""
    return df.where(col(value).isNotNull()).orderBy(col(value).desc(), *sort_keys(tie)).limit(1)


def argmin_row(df: DataFrame, value: str, tie: Sequence[str]) -> DataFrame:
    """The whole row holding the smallest non-null ``value``; no row when all are null."""
    return df.where(col(value).isNotNull()).orderBy(col(value).asc(), *sort_keys(tie)).limit(1)


def with_row_position(df: DataFrame, order_by: Sequence[str | Column],
                      name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 0-based global row position under a total order, without one-task windows.

    Rows are range-partitioned on the order key and sorted within each
    partition; a per-partition count (one row per partition) gives each
    partition's starting offset, and a row's position is that offset plus
    its place in the partition.  The ranged rows are written once, so that
    counts and places agree; only the
    per-partition counts are joined back, by broadcast, and their number is
    bounded by the partition count, not by the data.
    """
    spark = df.sparkSession
    keys = sort_keys(order_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Written once: range boundaries are sampled, and a second run could draw others.
    ranged = cut_lineage(ranged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_mid", "_local", "_offset"))


def slice_rows(df: DataFrame, start: int, stop: int, order_by: Sequence[str | Column]) -> DataFrame:
    """Rows at 0-based positions ``start`` to ``stop``, excluding ``stop``."""
    return df.orderBy(*sort_keys(order_by)).offset(start).limit(max(0, stop - start))


def stride_rows(df: DataFrame, step: int, order_by: Sequence[str | Column]) -> DataFrame:
    """Every ``step``-th row from position 0, by global row position."""
    pos = with_row_position(df, order_by, "_pos")
    return pos.where(F.col("_pos") % step == 0).drop("_pos")


def cell_at(df: DataFrame, row: int, column: int, order_by: Sequence[str | Column]) -> DataFrame:
    """One-row, one-column table: the value at a row and column position."""
    name = df.columns[column]
    return df.orderBy(*sort_keys(order_by)).offset(row).limit(1).select(col(name))


def slice_by_label(df: DataFrame, key: str, label) -> DataFrame:
    """Rows from a key label onward, inclusive, on an increasing key."""
    return df.where(col(key) >= F.lit(label))
