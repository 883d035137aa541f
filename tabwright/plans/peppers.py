"""Pepper-list analyses: preview, origin counts, hottest entries, heat measures and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.scalar import band, midrange
from tabwright.io import read_table
from tabwright.operators.aggregate import value_counts
from tabwright.operators.baseline import ratio_range, ratio_to_baseline
from tabwright.operators.ordering import argmax_row

PEPPER_COLUMNS = ["pepper_id", "name", "species", "origin", "min_shu", "max_shu"]
# The baseline variety for heat ratios.
BASELINE_NAME = "Jalapeño"
# Heat levels: lower edges on midpoint heat (inclusive) and their labels.
HEAT_EDGES = [0, 2500, 30000, 100000, 350000]
HEAT_LABELS = ["Mild", "Medium", "Hot", "Extra-Hot", "Super-Hot"]


def _peppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "peppers").select(*PEPPER_COLUMNS)


def build_preview(peppers: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows by pepper_id (repeats kept), with a 1-based position.

    A top-n: each task keeps its n smallest ids and only those are merged.
    """
    top = peppers.orderBy("pepper_id").limit(n)
    w = Window.orderBy("pepper_id", *[F.col(c).asc_nulls_last() for c in PEPPER_COLUMNS[1:]])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *PEPPER_COLUMNS)


def pepper_preview_query(spark: SparkSession, root: str) -> DataFrame:
    """First five rows of the pepper list by id."""
    return build_preview(_peppers(spark, root))


def build_origin_counts(peppers: DataFrame) -> DataFrame:
    """Rows per non-null origin, with a distinct rank by count then origin."""
    out = value_counts(peppers, "origin", "count", "rank")
    return out.select("origin", "count", F.col("rank").cast("int"))


def origin_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """How many list rows come from each origin, most frequent first."""
    return build_origin_counts(_peppers(spark, root))


def hottest_entry_query(spark: SparkSession, root: str) -> DataFrame:
    """The whole row with the largest max_shu (ties: smallest pepper_id)."""
    return argmax_row(_peppers(spark, root), "max_shu", ["pepper_id"])


def hottest_pepper_query(spark: SparkSession, root: str) -> DataFrame:
    """The hottest true pepper: entries without a species are not peppers."""
    p = _peppers(spark, root)
    return argmax_row(p.where(F.col("species").isNotNull()), "max_shu", ["pepper_id"])


def build_heat_profile(peppers: DataFrame, baseline: str = BASELINE_NAME) -> DataFrame:
    """Midpoint heat and heat ratios to the baseline row, as a point and a range.

    The baseline is a single row (the smallest id with that exact name),
    attached as a scalar subquery rather than a join.
    """
    rows = peppers.dropDuplicates()
    mid = midrange(F.col("min_shu"), F.col("max_shu"))
    is_base = F.col("name") == F.lit(baseline)
    out = ratio_to_baseline(rows, mid, is_base, ["pepper_id"], "jalrp")
    out = ratio_range(out, F.col("min_shu"), F.col("max_shu"), is_base, ["pepper_id"],
                      "jalrp_low", "jalrp_high")
    return out.select("pepper_id", "name", mid.alias("midrange"), "jalrp", "jalrp_low",
                      "jalrp_high")


def pepper_heat_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Midpoint heat and jalapeño multiples of every entry."""
    return build_heat_profile(_peppers(spark, root))


def build_heat_bands(peppers: DataFrame, edges=HEAT_EDGES, labels=HEAT_LABELS) -> DataFrame:
    """Heat level of each entry from its midpoint heat and caller-supplied edges."""
    rows = peppers.dropDuplicates()
    mid = midrange(F.col("min_shu"), F.col("max_shu"))
    return rows.select("pepper_id", mid.alias("midrange"), band(mid, edges, labels).alias("heat"))


def pepper_heat_bands_query(spark: SparkSession, root: str) -> DataFrame:
    """Five ordered heat levels from midpoint heat."""
    return build_heat_bands(_peppers(spark, root))


def build_origin_summary(peppers: DataFrame) -> DataFrame:
    """Per origin: distinct peppers and products, and the hottest pepper.

    One aggregation; the hottest name is an arg-max over (max_shu, -id).
    """
    rows = peppers.dropDuplicates().where(F.col("origin").isNotNull())
    is_pepper = F.col("species").isNotNull()
    hot = F.when(is_pepper & F.col("max_shu").isNotNull(),
                 F.struct(F.col("max_shu"), (-F.col("pepper_id")).alias("_nid")))
    return rows.groupBy("origin").agg(
        F.count_distinct(F.when(is_pepper, F.col("pepper_id"))).alias("peppers"),
        F.count_distinct(F.when(~is_pepper, F.col("pepper_id"))).alias("products"),
        F.max(F.when(is_pepper, F.col("max_shu"))).alias("max_shu"),
        F.max_by(F.col("name"), hot).alias("hottest_name"))


def pepper_origin_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Peppers, products and the hottest pepper per origin."""
    return build_origin_summary(_peppers(spark, root))


# DuckDB statements of what the pepper queries return, over tables registered by name.
PEPPER_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pepper_id) AS INTEGER) AS position, *
FROM (SELECT pepper_id, name, species, origin, min_shu, max_shu FROM peppers
      ORDER BY pepper_id LIMIT 5)
"""

ORIGIN_COUNTS_SQL = """
SELECT origin, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, origin) AS INTEGER) AS rank
FROM peppers WHERE origin IS NOT NULL GROUP BY origin
"""

HOTTEST_ENTRY_SQL = """
SELECT pepper_id, name, species, origin, min_shu, max_shu FROM peppers
WHERE max_shu IS NOT NULL ORDER BY max_shu DESC, pepper_id LIMIT 1
"""

HOTTEST_PEPPER_SQL = """
SELECT pepper_id, name, species, origin, min_shu, max_shu FROM peppers
WHERE species IS NOT NULL AND max_shu IS NOT NULL ORDER BY max_shu DESC, pepper_id LIMIT 1
"""

PEPPER_HEAT_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT * FROM peppers),
b AS (SELECT min_shu AS bmin, max_shu AS bmax FROM p WHERE name = 'Jalapeño'
      ORDER BY pepper_id LIMIT 1),
m AS (SELECT p.*, (CAST(min_shu AS DOUBLE) + max_shu) / 2 AS midrange FROM p)
SELECT pepper_id, name, midrange,
       midrange / nullif((SELECT (CAST(bmin AS DOUBLE) + bmax) / 2 FROM b), 0) AS jalrp,
       CAST(min_shu AS DOUBLE) / nullif((SELECT bmax FROM b), 0) AS jalrp_low,
       CAST(max_shu AS DOUBLE) / nullif((SELECT bmin FROM b), 0) AS jalrp_high
FROM m
"""

PEPPER_HEAT_BANDS_SQL = """
WITH m AS (SELECT DISTINCT pepper_id, (CAST(min_shu AS DOUBLE) + max_shu) / 2 AS midrange
           FROM peppers)
SELECT pepper_id, midrange,
       CASE WHEN midrange >= 350000 THEN 'Super-Hot' WHEN midrange >= 100000 THEN 'Extra-Hot'
            WHEN midrange >= 30000 THEN 'Hot' WHEN midrange >= 2500 THEN 'Medium'
            WHEN midrange >= 0 THEN 'Mild' END AS heat
FROM m
"""

PEPPER_ORIGIN_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM peppers WHERE origin IS NOT NULL),
hot AS (
  SELECT origin, name, row_number() OVER (PARTITION BY origin ORDER BY max_shu DESC, pepper_id) AS rn
  FROM p WHERE species IS NOT NULL AND max_shu IS NOT NULL)
SELECT origin,
       count(DISTINCT pepper_id) FILTER (WHERE species IS NOT NULL) AS peppers,
       count(DISTINCT pepper_id) FILTER (WHERE species IS NULL) AS products,
       max(max_shu) FILTER (WHERE species IS NOT NULL) AS max_shu,
       (SELECT h.name FROM hot h WHERE h.origin = p.origin AND h.rn = 1) AS hottest_name
FROM p GROUP BY origin
"""

PEPPERS_TABLE_SQL = f"SELECT {', '.join(PEPPER_COLUMNS)} FROM peppers"
