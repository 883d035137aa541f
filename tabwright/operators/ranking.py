"""Ranks within groups that stay balanced when one group holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.columns import col


def rank_desc_within(df: DataFrame, group: str, value: str, rank: str = "rank",
                     size: str = "n", buckets: int = 64) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending within ``group``, plus the group size.

    rank = 1 + the number of rows of the group with a larger value, so equal
    values share a rank.  Rows with a null value get no rank (and are not
    counted in the group size).

    A window over a whole group would put a hot group into one task.
    Instead the rows are first reduced to distinct (group, value) counts;
    each group's distinct values are split into up to ``buckets`` value
    ranges at approximate quantiles; ranks inside a range come from a
    window over that range only, and the rows above a range from a
    cumulative sum over the (group, range) totals, which are few.
    """
    vals = (df.where(col(value).isNotNull())
            .groupBy(col(group).alias("_g"), col(value).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")))
    qs = [i / buckets for i in range(1, buckets)]
    bounds = vals.groupBy("_g").agg(F.percentile_approx("_v", qs, 10 * buckets).alias("_bounds"))
    vals = vals.join(bounds, "_g").withColumn(
        "_b", F.size(F.filter("_bounds", lambda x: x < F.col("_v")))).drop("_bounds")
    totals = vals.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
    wg = Window.partitionBy("_g").orderBy(F.desc("_b"))
    totals = totals.select(
        "_g", "_b",
        F.coalesce(F.sum("_bc").over(wg.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_above"),
        F.sum("_bc").over(Window.partitionBy("_g")).alias(size))
    wb = Window.partitionBy("_g", "_b").orderBy(F.desc("_v"))
    local = vals.withColumn(
        "_higher", F.coalesce(F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    ranked = local.join(totals, ["_g", "_b"]).select(
        "_g", "_v", (1 + F.col("_above") + F.col("_higher")).cast("bigint").alias(rank),
        F.col(size).cast("bigint").alias(size))
    return df.join(ranked, (col(group) == F.col("_g")) & (col(value) == F.col("_v")), "inner") \
        .drop("_g", "_v")
