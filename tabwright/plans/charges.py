"""Cost-file analyses: current rows, copies, orphans, arrivals, trends and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalar import percent_change
from tabwright.io import read_table
from tabwright.operators.reshape import melt
from tabwright.plans.current import current_charges
from tabwright.runtime import scratch_path
from tabwright.sinks.keyed_table import merge_latest, read_keyed
from tabwright.sinks.publication import Version, publication, read_published

CHARGES_COLUMNS = ["UNITID", "APPLFEEU", "PRMPGM", "TUITPL1", "TUITPL2", "TUITPL3", "TUITION1",
                   "CHG2AY0", "CHG2AY1", "CHG2AY2", "CHG2AY3",
                   "CHG4AY0", "CHG4AY1", "CHG4AY2", "CHG4AY3", "loaded_at"]

# Academic years of the tuition-and-fees columns, oldest first.
ACADEMIC_YEARS = ["2021-22", "2022-23", "2023-24", "2024-25"]
TUITION_COLUMNS = ["CHG2AY0", "CHG2AY1", "CHG2AY2", "CHG2AY3"]


def merge_current_charges(spark: SparkSession, deliveries: DataFrame, path: str) -> None:
    """Merge delivered cost rows into the current-costs table at ``path``; an older row never replaces a newer one."""
    merge_latest(spark, path, deliveries.select(*CHARGES_COLUMNS), ["UNITID"], ["loaded_at"])


def charges_current_query(spark: SparkSession, root: str) -> DataFrame:
    """Each institution's latest cost submission, merged into a current-costs table."""
    path = scratch_path(spark, "current-charges")
    merge_current_charges(spark, read_table(spark, root, "charges"), path)
    return read_keyed(spark, path)


def build_exact_duplicates(charges: DataFrame) -> DataFrame:
    """Groups of cost rows identical in every column (null equals null), with their size."""
    return (charges.groupBy(*charges.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("UNITID", "loaded_at", "copies"))


def charges_exact_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Cost rows delivered more than once."""
    return build_exact_duplicates(read_table(spark, root, "charges"))


def build_orphans(charges: DataFrame, institutions: DataFrame) -> DataFrame:
    """Cost UNITIDs absent from every directory year, with row count and last load.

    Cost rows are reduced to one row per UNITID before the anti join, so only
    the aggregate crosses the shuffle.
    """
    per_id = charges.groupBy("UNITID").agg(F.count(F.lit(1)).alias("rows"),
                                           F.max("loaded_at").alias("last_loaded_at"))
    return per_id.join(institutions.select("UNITID"), "UNITID", "left_anti")


def write_without_orphans(version: Version, charges: DataFrame, institutions: DataFrame) -> DataFrame:
    """Write the cost rows of known institutions as ``charges``, all others as ``orphans``.

    Returns the orphans' summary as written: their rows and last load per UNITID.  The
    summary has one row per orphan, so it decides where each cost row goes.
    """
    summary = version.write("orphan_summary", build_orphans(charges, institutions))
    version.write("orphans", charges.join(summary.select("UNITID"), "UNITID", "left_semi"))
    version.write("charges", charges.join(summary.select("UNITID"), "UNITID", "left_anti"))
    return summary


def charges_orphans_query(spark: SparkSession, root: str) -> DataFrame:
    """Move cost submissions whose institution is in no directory year to quarantine; returns their summary."""
    path = scratch_path(spark, "charges-orphans")
    with publication(spark, path) as version:
        write_without_orphans(version, read_table(spark, root, "charges"), read_table(spark, root, "institutions"))
    return read_published(spark, path, "orphan_summary")


def build_arrivals_per_day(charges: DataFrame) -> DataFrame:
    """Distinct cost rows per load day, and how many revise an earlier submission."""
    rows = charges.select("UNITID", "loaded_at").distinct()
    first = rows.groupBy("UNITID").agg(F.min("loaded_at").alias("_first"))
    tagged = rows.join(first, "UNITID").withColumn("_rev", F.col("loaded_at") > F.col("_first"))
    return (tagged.groupBy(F.to_date("loaded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_rev").cast("bigint").alias("revisions")))


def charges_arrivals_per_day_query(spark: SparkSession, root: str) -> DataFrame:
    """Cost rows per load day with their revisions (whole-table result)."""
    return build_arrivals_per_day(read_table(spark, root, "charges"))


def build_forecast(charges: DataFrame) -> DataFrame:
    """Least-squares tuition line per institution over x = 0..3, forecast at x = 4.

    The fit is closed-form over the four year columns of each row, so it
    runs as a narrow projection with no grouping beyond the current-row
    dedupe.
    """
    cur = current_charges(charges.select("UNITID", "loaded_at", *TUITION_COLUMNS))
    present = [F.col(c).isNotNull().cast("double") for c in TUITION_COLUMNS]
    ys = [F.coalesce(F.col(c), F.lit(0.0)) for c in TUITION_COLUMNS]
    n = sum(present[1:], present[0])
    sx = sum((p * x for x, p in enumerate(present)), F.lit(0.0))
    sxx = sum((p * (x * x) for x, p in enumerate(present)), F.lit(0.0))
    sy = sum(ys[1:], ys[0])
    sxy = sum((y * x for x, y in enumerate(ys)), F.lit(0.0))
    fit = cur.select("UNITID", n.alias("n"), sx.alias("sx"), sxx.alias("sxx"),
                     sy.alias("sy"), sxy.alias("sxy")).where(F.col("n") >= 2)
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (
        F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    fit = fit.withColumn("slope", slope)
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    return fit.select("UNITID", F.col("n").cast("int").alias("points"), "slope", "intercept",
                      (F.col("intercept") + 4 * F.col("slope")).alias("forecast"))


def tuition_forecast_next_year_query(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line tuition forecast for the next academic year."""
    return build_forecast(read_table(spark, root, "charges"))


def build_year_over_year(charges: DataFrame) -> DataFrame:
    """Three consecutive-year tuition changes per current institution."""
    cur = current_charges(charges.select("UNITID", "loaded_at", *TUITION_COLUMNS))
    steps = F.array(*[
        F.struct(F.lit(ACADEMIC_YEARS[i]).alias("from_year"),
                 F.lit(ACADEMIC_YEARS[i + 1]).alias("to_year"),
                 F.col(TUITION_COLUMNS[i]).alias("from_tuition"),
                 F.col(TUITION_COLUMNS[i + 1]).alias("to_tuition"))
        for i in range(len(TUITION_COLUMNS) - 1)])
    out = cur.select("UNITID", F.inline(steps))
    return out.withColumns({
        "abs_change": F.col("to_tuition") - F.col("from_tuition"),
        "pct_change": percent_change(F.col("from_tuition"), F.col("to_tuition")),
    })


def tuition_year_over_year_query(spark: SparkSession, root: str) -> DataFrame:
    """Change in tuition between consecutive academic years."""
    return build_year_over_year(read_table(spark, root, "charges"))


def tuition_long_current(charges: DataFrame) -> DataFrame:
    """Current tuition in long form: (UNITID, year, tuition), nulls kept."""
    cur = current_charges(charges.select("UNITID", "loaded_at", *TUITION_COLUMNS))
    renamed = cur.select("UNITID", *[F.col(c).alias(y) for c, y in zip(TUITION_COLUMNS, ACADEMIC_YEARS)])
    return melt(renamed, ["UNITID"], ACADEMIC_YEARS, "year", "tuition")


def build_approx_quantiles(charges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate tuition quartiles per academic year (rank error at most n / accuracy)."""
    qs = [0.25, 0.5, 0.75]
    per_year = (tuition_long_current(charges).where(F.col("tuition").isNotNull())
                .groupBy("year")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("tuition", qs, accuracy).alias("_v")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return per_year.select("year", "n", F.inline(pairs)).select(
        "year", F.col("q").cast("double").alias("q"), "n", F.col("value").cast("double"))


def approx_tuition_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of current tuition per academic year."""
    return build_approx_quantiles(read_table(spark, root, "charges"))


# DuckDB statements of what the cost queries return, over tables registered by name.
CURRENT_CHARGES_CTE = """
cc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY UNITID ORDER BY loaded_at DESC) AS rn
    FROM charges) WHERE rn = 1)
"""

CHARGES_CURRENT_SQL = "WITH " + CURRENT_CHARGES_CTE + "SELECT * FROM cc"

CHARGES_EXACT_DUPLICATES_SQL = f"""
SELECT UNITID, loaded_at, count(*) AS copies FROM charges
GROUP BY {", ".join(CHARGES_COLUMNS)} HAVING count(*) >= 2
"""

CHARGES_ORPHANS_SQL = """
SELECT UNITID, count(*) AS rows, max(loaded_at) AS last_loaded_at FROM charges
WHERE UNITID NOT IN (SELECT UNITID FROM institutions)
GROUP BY UNITID
"""

CHARGES_ARRIVALS_PER_DAY_SQL = """
WITH r AS (SELECT DISTINCT UNITID, loaded_at FROM charges),
f AS (SELECT UNITID, min(loaded_at) AS first_at FROM r GROUP BY UNITID)
SELECT CAST(r.loaded_at AS DATE) AS day, count(*) AS rows,
       CAST(count(*) FILTER (WHERE r.loaded_at > f.first_at) AS BIGINT) AS revisions
FROM r JOIN f USING (UNITID) GROUP BY 1
"""

_CURRENT_TUITION_LONG_CTE = CURRENT_CHARGES_CTE + """,
pts AS (
  SELECT UNITID, 0 AS x, CHG2AY0 AS y FROM cc UNION ALL
  SELECT UNITID, 1, CHG2AY1 FROM cc UNION ALL
  SELECT UNITID, 2, CHG2AY2 FROM cc UNION ALL
  SELECT UNITID, 3, CHG2AY3 FROM cc)
"""

TUITION_FORECAST_NEXT_YEAR_SQL = "WITH " + CURRENT_CHARGES_CTE + """,
s AS (
  SELECT UNITID,
    CAST(CHG2AY0 IS NOT NULL AS DOUBLE) + CAST(CHG2AY1 IS NOT NULL AS DOUBLE)
      + CAST(CHG2AY2 IS NOT NULL AS DOUBLE) + CAST(CHG2AY3 IS NOT NULL AS DOUBLE) AS n,
    0.0 + CAST(CHG2AY0 IS NOT NULL AS DOUBLE) * 0 + CAST(CHG2AY1 IS NOT NULL AS DOUBLE) * 1
      + CAST(CHG2AY2 IS NOT NULL AS DOUBLE) * 2 + CAST(CHG2AY3 IS NOT NULL AS DOUBLE) * 3 AS sx,
    0.0 + CAST(CHG2AY0 IS NOT NULL AS DOUBLE) * 0 + CAST(CHG2AY1 IS NOT NULL AS DOUBLE) * 1
      + CAST(CHG2AY2 IS NOT NULL AS DOUBLE) * 4 + CAST(CHG2AY3 IS NOT NULL AS DOUBLE) * 9 AS sxx,
    coalesce(CHG2AY0, 0.0) + coalesce(CHG2AY1, 0.0) + coalesce(CHG2AY2, 0.0)
      + coalesce(CHG2AY3, 0.0) AS sy,
    0.0 + coalesce(CHG2AY0, 0.0) * 0 + coalesce(CHG2AY1, 0.0) * 1 + coalesce(CHG2AY2, 0.0) * 2
      + coalesce(CHG2AY3, 0.0) * 3 AS sxy
  FROM cc),
f AS (SELECT *, (n * sxy - sx * sy) / (n * sxx - sx * sx) AS slope FROM s WHERE n >= 2)
SELECT UNITID, CAST(n AS INTEGER) AS points, slope, (sy - slope * sx) / n AS intercept,
       (sy - slope * sx) / n + 4 * slope AS forecast
FROM f
"""

TUITION_YEAR_OVER_YEAR_SQL = "WITH " + CURRENT_CHARGES_CTE + """,
s AS (
  SELECT UNITID, '2021-22' AS from_year, '2022-23' AS to_year, CHG2AY0 AS a, CHG2AY1 AS b FROM cc
  UNION ALL SELECT UNITID, '2022-23', '2023-24', CHG2AY1, CHG2AY2 FROM cc
  UNION ALL SELECT UNITID, '2023-24', '2024-25', CHG2AY2, CHG2AY3 FROM cc)
SELECT UNITID, from_year, to_year, a AS from_tuition, b AS to_tuition, b - a AS abs_change,
       (b - a) / nullif(a, 0) * 100 AS pct_change
FROM s
"""

CHARGES_TABLE_SQL = f"SELECT {', '.join(CHARGES_COLUMNS)} FROM charges"
