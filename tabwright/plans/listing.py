"""The directory by position and over time: numbered pages, the panel's filter chain, openings and closings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.io import read_table
from tabwright.operators.filters import filter_funnel
from tabwright.plans.charges import CURRENT_CHARGES_CTE
from tabwright.plans.current import current_charges, current_directory
from tabwright.plans.directory import CURRENT_DIRECTORY_CTE
from tabwright.runtime import scratch_path
from tabwright.sinks.listing import read_slice, write_listing

PAGE_ROWS = 50
#: Predicates of the study panel, in the order in which they apply.
PANEL_PREDICATES = ["CONTROL = 1", "ICLEVEL = 1", "SECTOR = 1", "TUITION1 IS NOT NULL"]


def write_directory_listing(institutions: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the current directory in listing order: by state, name and id, compared byte by byte."""
    rows = current_directory(institutions.select("UNITID", "STABBR", "INSTNM", "survey_year", "loaded_at"))
    write_listing(rows.select("UNITID", "STABBR", "INSTNM"), ["STABBR", "INSTNM", "UNITID"], path, rows_per_file)


def directory_pages(spark: SparkSession, path: str, first: int = 0, last: int | None = None, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Pages ``first`` to ``last`` (included; None: all that follow) of a written listing."""
    rows = read_slice(spark, path, first * page_rows, None if last is None else (last + 1) * page_rows)
    return rows.select("position", F.floor(F.col("position") / page_rows).alias("page"), "UNITID", "STABBR", "INSTNM")


def directory_listing_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """Write the current directory as a listing and return all its pages."""
    path = scratch_path(spark, "directory-listing")
    write_directory_listing(read_table(spark, root, "institutions"), path)
    return directory_pages(spark, path)


def build_panel_funnel(institutions: DataFrame, charges: DataFrame, predicates: Sequence[str] = PANEL_PREDICATES) -> DataFrame:
    """Institutions of each state left after each predicate, over current directory and cost rows."""
    tuition = current_charges(charges.select("UNITID", "TUITION1", "loaded_at")).drop("loaded_at")
    return filter_funnel(current_directory(institutions).join(tuition, "UNITID", "left"), "STABBR", predicates)


def panel_filter_funnel_query(spark: SparkSession, root: str) -> DataFrame:
    """The study panel's filter chain, state by state."""
    return build_panel_funnel(read_table(spark, root, "institutions"), read_table(spark, root, "charges"))


def build_openings_closings(institutions: DataFrame) -> DataFrame:
    """Institutions listed, newly listed and no longer listed, per state and survey year.

    Each institution's years are put in order once.  A year whose predecessor isn't the
    year before opens it; one whose successor isn't the year after closes it in that next
    year, under the state that it had.  The first survey year has nothing to compare with.
    """
    latest = F.max(F.struct("loaded_at", "STABBR"))["STABBR"]
    # Spread by institution once, which serves the aggregation and the window.
    rows = (institutions.select("UNITID", "survey_year", "loaded_at", "STABBR").repartition("UNITID")
            .groupBy("UNITID", "survey_year").agg(F.upper(latest).alias("state")))
    years = institutions.groupBy("survey_year").agg(F.lit(1).alias("_one")).select("survey_year")
    later = years.where(F.col("survey_year") > F.lit(years.agg(F.min("survey_year")).first()[0]))
    w, year = Window.partitionBy("UNITID").orderBy("survey_year"), F.col("survey_year")
    opened = ~F.coalesce(F.lag(year).over(w) == year - 1, F.lit(False))
    closes = ~F.coalesce(F.lead(year).over(w) == year + 1, F.lit(False))

    def event(at, listed, opens, shut):
        return F.struct(at.alias("survey_year"), *(F.coalesce(x, F.lit(False)).cast("long").alias(n) for n, x in (
            ("listed", listed), ("opened", opens), ("closed", shut))))

    no = F.lit(False)
    events = rows.withColumns({"_opened": opened, "_closes": closes}).select("state", F.inline(F.array(
        event(year, F.lit(True), F.col("_opened"), no), event(year + 1, no, no, F.col("_closes")))))
    return (events.join(F.broadcast(later), "survey_year", "left_semi").groupBy("state", "survey_year")
            .agg(*(F.sum(c).alias(c) for c in ("listed", "opened", "closed")))
            .where("listed + opened + closed > 0"))


def directory_openings_closings_query(spark: SparkSession, root: str) -> DataFrame:
    """Openings and closings of institutions, per state and year."""
    return build_openings_closings(read_table(spark, root, "institutions"))


# DuckDB statements of what the queries return, over tables registered by name.
DIRECTORY_LISTING_PAGES_SQL = "WITH " + CURRENT_DIRECTORY_CTE + """,
p AS (SELECT row_number() OVER (ORDER BY STABBR, INSTNM, UNITID) - 1 AS position, UNITID, STABBR, INSTNM FROM cur)
SELECT position, position // 50 AS page, UNITID, STABBR, INSTNM FROM p
"""

PANEL_FILTER_FUNNEL_SQL = "WITH " + CURRENT_DIRECTORY_CTE + "," + CURRENT_CHARGES_CTE + """,
j AS (SELECT cur.*, cc.TUITION1 FROM cur LEFT JOIN cc ON cur.UNITID = cc.UNITID)
SELECT STABBR, 0 AS step, NULL AS predicate, count(*) AS remaining FROM j GROUP BY STABBR
UNION ALL SELECT STABBR, 1, 'CONTROL = 1', count(*) FILTER (CONTROL = 1) FROM j GROUP BY STABBR
UNION ALL SELECT STABBR, 2, 'ICLEVEL = 1', count(*) FILTER (CONTROL = 1 AND ICLEVEL = 1) FROM j GROUP BY STABBR
UNION ALL SELECT STABBR, 3, 'SECTOR = 1', count(*) FILTER (CONTROL = 1 AND ICLEVEL = 1 AND SECTOR = 1) FROM j GROUP BY STABBR
UNION ALL SELECT STABBR, 4, 'TUITION1 IS NOT NULL',
  count(*) FILTER (CONTROL = 1 AND ICLEVEL = 1 AND SECTOR = 1 AND TUITION1 IS NOT NULL) FROM j GROUP BY STABBR
"""

DIRECTORY_OPENINGS_CLOSINGS_SQL = """
WITH y AS (
  SELECT UNITID, survey_year, upper(arg_max(STABBR, loaded_at)) AS state FROM institutions GROUP BY ALL),
n AS (SELECT DISTINCT survey_year FROM institutions WHERE survey_year > (SELECT min(survey_year) FROM institutions)),
e AS (
  SELECT state, survey_year, 1 AS listed,
         CAST(NOT EXISTS (FROM y p WHERE p.UNITID = y.UNITID AND p.survey_year = y.survey_year - 1) AS INT) AS opened, 0 AS closed
  FROM y
  UNION ALL
  SELECT state, survey_year + 1, 0, 0, 1 FROM y
  WHERE NOT EXISTS (FROM y p WHERE p.UNITID = y.UNITID AND p.survey_year = y.survey_year + 1))
SELECT state, survey_year, CAST(sum(listed) AS BIGINT) AS listed, CAST(sum(opened) AS BIGINT) AS opened,
       CAST(sum(closed) AS BIGINT) AS closed
FROM e WHERE survey_year IN (SELECT survey_year FROM n) GROUP BY state, survey_year
"""
