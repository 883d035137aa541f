"""Directory analyses: profile, current rows, history, validation, names, hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.text import name_key, web_host
from tabwright.io import read_table
from tabwright.operators.aggregate import column_profile, distinct_values
from tabwright.plans.current import current_directory, directory_year_rows
from tabwright.runtime import scratch_path
from tabwright.sinks.keyed_table import merge_latest, read_keyed
from tabwright.sinks.publication import Version, publication, read_published

DIRECTORY_COLUMNS = ["UNITID", "INSTNM", "IALIAS", "CITY", "STABBR", "WEBADDR", "SECTOR",
                     "ICLEVEL", "CONTROL", "HLOFFER", "UGOFFER", "OPENPUBL", "LATITUDE",
                     "LONGITUD", "survey_year", "loaded_at"]


def directory_column_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Each directory column's position, name, type, row count and non-null count."""
    return column_profile(read_table(spark, root, "institutions"))


def directory_distinct_states_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct state codes as exact text ('co' and 'CO' are different)."""
    return distinct_values(read_table(spark, root, "institutions"), "STABBR")


def merge_current_directory(spark: SparkSession, deliveries: DataFrame, path: str) -> None:
    """Merge delivered directory rows into the current-directory table at ``path``; the latest year's latest load wins."""
    merge_latest(spark, path, deliveries.select(*DIRECTORY_COLUMNS), ["UNITID"], ["survey_year", "loaded_at"])


def directory_current_query(spark: SparkSession, root: str) -> DataFrame:
    """The latest record of every institution ever listed, merged into a current-directory table."""
    path = scratch_path(spark, "current-directory")
    merge_current_directory(spark, read_table(spark, root, "institutions"), path)
    return read_keyed(spark, path)


def build_change_history(institutions: DataFrame) -> DataFrame:
    """Versions of (INSTNM, WEBADDR, STABBR) per UNITID across listed survey years.

    A version is a maximal run of listed years with equal values (null
    equals null); a skipped year alone does not start a new version.
    """
    rows = directory_year_rows(
        institutions.select("UNITID", "survey_year", "loaded_at", "INSTNM", "WEBADDR", "STABBR"))
    w = Window.partitionBy("UNITID").orderBy("survey_year")
    same = None
    for c in ("INSTNM", "WEBADDR", "STABBR"):
        e = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = e if same is None else same & e
    flagged = rows.withColumn("_new", F.when(F.lag("survey_year").over(w).isNull(), 1)
                              .when(same, 0).otherwise(1))
    flagged = flagged.withColumn("version", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return flagged.groupBy("UNITID", "version").agg(
        F.min("survey_year").alias("first_year"), F.max("survey_year").alias("last_year"),
        F.first("INSTNM").alias("INSTNM"), F.first("WEBADDR").alias("WEBADDR"),
        F.first("STABBR").alias("STABBR"))


def merge_change_history(spark: SparkSession, institutions: DataFrame, path: str) -> None:
    """Merge every institution's versions into the history table at ``path``.

    ``institutions`` holds all directory rows known so far.  A late row can change, add or
    join versions, so a history based on more loads replaces the whole one held before.
    """
    loads = institutions.groupBy("UNITID").agg(F.count_distinct("survey_year", "loaded_at").alias("loads"))
    merge_latest(spark, path, build_change_history(institutions).join(loads, "UNITID"), ["UNITID"], ["loads"], keep_group=True)


def directory_change_history_query(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each institution's name, web address and state, merged into a history table."""
    path = scratch_path(spark, "directory-history")
    merge_change_history(spark, read_table(spark, root, "institutions"), path)
    return read_keyed(spark, path).drop("loads")


def validation_rules() -> dict:
    """Rule name -> condition that is true when a directory row fails the rule."""
    return {
        "state_code": ~F.col("STABBR").rlike(r"\A[A-Z]{2}\z"),
        "latitude_range": (F.col("LATITUDE") < -90) | (F.col("LATITUDE") > 90),
        "longitude_range": (F.col("LONGITUD") < -180) | (F.col("LONGITUD") > 180),
        "sector_mismatch": (F.col("SECTOR") != 0)
            & (F.col("SECTOR") != (F.col("CONTROL") - 1) * 3 + F.col("ICLEVEL")),
        "name_spacing": F.col("INSTNM").rlike(r"^\s|\s$|\s\s"),
    }


def with_rule_failures(institutions: DataFrame) -> DataFrame:
    """Directory rows (one per UNITID, survey_year, loaded_at) with an array of failed rules."""
    rows = institutions.dropDuplicates(["UNITID", "survey_year", "loaded_at"])
    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in validation_rules().items()]),
                      lambda x: x.isNotNull())
    return rows.withColumn("failed_rules", failed)


def write_validated_directory(version: Version, institutions: DataFrame) -> DataFrame:
    """Write rows that pass every rule as ``clean``, and each failing row once per rule as ``failures``.

    Returns the failures as written.
    """
    checked = with_rule_failures(institutions)
    version.write("clean", checked.where(F.size("failed_rules") == 0).select(*DIRECTORY_COLUMNS))
    return version.write("failures", checked.select(*DIRECTORY_COLUMNS, F.explode("failed_rules").alias("rule")))


def directory_validation_query(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean directory and its quarantine; returns the rule failures."""
    path = scratch_path(spark, "directory-checked")
    with publication(spark, path) as version:
        write_validated_directory(version, read_table(spark, root, "institutions"))
    return read_published(spark, path, "failures").select("UNITID", "survey_year", "loaded_at", "rule")


def build_name_collisions(institutions: DataFrame) -> DataFrame:
    """Exact names held by two or more current institutions, with their states."""
    cur = current_directory(institutions.select("UNITID", "INSTNM", "STABBR", "survey_year",
                                                "loaded_at"))
    return (cur.groupBy("INSTNM")
            .agg(F.count_distinct("UNITID").alias("institutions"),
                 F.sort_array(F.collect_set("STABBR")).alias("states"))
            .where(F.col("institutions") >= 2))


def institution_name_collisions_query(spark: SparkSession, root: str) -> DataFrame:
    """Names shared exactly by several current institutions."""
    return build_name_collisions(read_table(spark, root, "institutions"))


def current_name_keys(institutions: DataFrame) -> DataFrame:
    """Current institutions with their normalised state and name key."""
    cur = current_directory(institutions.select("UNITID", "INSTNM", "STABBR", "WEBADDR",
                                                "survey_year", "loaded_at"))
    return cur.select("UNITID", F.upper(F.trim("STABBR")).alias("state"),
                      name_key(F.col("INSTNM")).alias("name_key"),
                      web_host(F.col("WEBADDR")).alias("host"))


def build_name_duplicates(institutions: DataFrame) -> DataFrame:
    """(state, name_key) pairs held by two or more current institutions."""
    keys = current_name_keys(institutions)
    return (keys.groupBy("state", "name_key")
            .agg(F.sort_array(F.collect_set("UNITID")).alias("unitids"))
            .withColumn("count", F.size("unitids").cast("bigint"))
            .where(F.col("count") >= 2))


def institution_name_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Candidate duplicates: same state, same normalised name."""
    return build_name_duplicates(read_table(spark, root, "institutions"))


def build_web_domain_groups(institutions: DataFrame) -> DataFrame:
    """Institutions per normalised web host, over the current directory."""
    cur = current_directory(institutions.select("UNITID", "WEBADDR", "survey_year", "loaded_at"))
    hosts = cur.where(F.col("WEBADDR").isNotNull()).select(
        "UNITID", web_host(F.col("WEBADDR")).alias("host"))
    return (hosts.where(F.col("host") != "")
            .groupBy("host").agg(F.count_distinct("UNITID").alias("institutions")))


def web_domain_groups_query(spark: SparkSession, root: str) -> DataFrame:
    """Normalised web hosts and how many institutions use each."""
    return build_web_domain_groups(read_table(spark, root, "institutions"))


def build_approx_distinct_names(institutions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct exact names per state code.

    With a relative standard deviation of 1%, the 5% bound holds with a wide
    margin; the sketch merges map-side, so a hot state costs no more than others.
    """
    return (institutions.groupBy("STABBR")
            .agg(F.approx_count_distinct("INSTNM", rsd).cast("bigint").alias("est_names")))


def approx_distinct_names_per_state_query(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct institution names per state over all years."""
    return build_approx_distinct_names(read_table(spark, root, "institutions"))


# DuckDB statements of what the directory queries return, over tables registered by name.
_DIRECTORY_TYPES = ["bigint", "string", "string", "string", "string", "string", "bigint",
                    "bigint", "bigint", "bigint", "bigint", "bigint", "double", "double",
                    "bigint", "timestamp_ntz"]

DIRECTORY_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) AS rows, count({c}) AS non_null FROM institutions"
    for i, (c, t) in enumerate(zip(DIRECTORY_COLUMNS, _DIRECTORY_TYPES)))

DIRECTORY_DISTINCT_STATES_SQL = "SELECT DISTINCT STABBR FROM institutions"

DIRECTORY_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY UNITID ORDER BY survey_year DESC, loaded_at DESC) AS rn
  FROM institutions) WHERE rn = 1
"""

CURRENT_DIRECTORY_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY UNITID ORDER BY loaded_at DESC) AS rn
    FROM institutions WHERE survey_year = 2024) WHERE rn = 1)
"""

DIRECTORY_CHANGE_HISTORY_SQL = """
WITH y AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT UNITID, survey_year, INSTNM, WEBADDR, STABBR,
           row_number() OVER (PARTITION BY UNITID, survey_year ORDER BY loaded_at DESC) AS rn
    FROM institutions) WHERE rn = 1),
f AS (
  SELECT *, CASE WHEN lag(survey_year) OVER w IS NULL THEN 1
                 WHEN INSTNM IS NOT DISTINCT FROM lag(INSTNM) OVER w
                  AND WEBADDR IS NOT DISTINCT FROM lag(WEBADDR) OVER w
                  AND STABBR IS NOT DISTINCT FROM lag(STABBR) OVER w THEN 0 ELSE 1 END AS new_version
  FROM y WINDOW w AS (PARTITION BY UNITID ORDER BY survey_year)),
v AS (
  SELECT *, CAST(sum(new_version) OVER (PARTITION BY UNITID ORDER BY survey_year
                                         ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
  FROM f)
SELECT UNITID, version, min(survey_year) AS first_year, max(survey_year) AS last_year,
       any_value(INSTNM) AS INSTNM, any_value(WEBADDR) AS WEBADDR, any_value(STABBR) AS STABBR
FROM v GROUP BY UNITID, version
"""

DIRECTORY_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT ON (UNITID, survey_year, loaded_at) * FROM institutions)
SELECT UNITID, survey_year, loaded_at, 'state_code' AS rule FROM r
  WHERE NOT regexp_full_match(STABBR, '[A-Z]{2}')
UNION ALL SELECT UNITID, survey_year, loaded_at, 'latitude_range' FROM r
  WHERE LATITUDE < -90 OR LATITUDE > 90
UNION ALL SELECT UNITID, survey_year, loaded_at, 'longitude_range' FROM r
  WHERE LONGITUD < -180 OR LONGITUD > 180
UNION ALL SELECT UNITID, survey_year, loaded_at, 'sector_mismatch' FROM r
  WHERE SECTOR <> 0 AND SECTOR <> (CONTROL - 1) * 3 + ICLEVEL
UNION ALL SELECT UNITID, survey_year, loaded_at, 'name_spacing' FROM r
  WHERE regexp_matches(INSTNM, '^\\s|\\s$|\\s\\s')
"""

INSTITUTION_NAME_COLLISIONS_SQL = "WITH " + CURRENT_DIRECTORY_CTE + """
SELECT INSTNM, count(DISTINCT UNITID) AS institutions, list_sort(list(DISTINCT STABBR)) AS states
FROM cur GROUP BY INSTNM HAVING count(DISTINCT UNITID) >= 2
"""

INSTITUTION_NAME_DUPLICATES_SQL = "WITH " + CURRENT_DIRECTORY_CTE + """,
k AS (
  SELECT UNITID, upper(trim(STABBR)) AS state,
         trim(regexp_replace(lower(nfc_normalize(INSTNM)), '\\s+', ' ', 'g')) AS name_key
  FROM cur)
SELECT state, name_key, list_sort(list(DISTINCT UNITID)) AS unitids,
       CAST(count(DISTINCT UNITID) AS BIGINT) AS count
FROM k GROUP BY state, name_key HAVING count(DISTINCT UNITID) >= 2
"""

WEB_HOST_SQL_EXPR = ("regexp_replace(regexp_replace(regexp_replace(lower(trim(WEBADDR)), "
                     "'^https?://', ''), '/.*$', ''), '^www\\.', '')")

WEB_DOMAIN_GROUPS_SQL = "WITH " + CURRENT_DIRECTORY_CTE + f""",
h AS (SELECT UNITID, {WEB_HOST_SQL_EXPR} AS host FROM cur WHERE WEBADDR IS NOT NULL)
SELECT host, count(DISTINCT UNITID) AS institutions FROM h WHERE host <> '' GROUP BY host
"""

DIRECTORY_TABLE_SQL = f"SELECT {', '.join(DIRECTORY_COLUMNS)} FROM institutions"

DIRECTORY_YEAR_ROWS_SQL = """
SELECT UNITID, survey_year, INSTNM, IALIAS, CITY, STABBR, WEBADDR, SECTOR, ICLEVEL, CONTROL,
       HLOFFER, UGOFFER, OPENPUBL, LATITUDE, LONGITUD, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY UNITID, survey_year ORDER BY loaded_at DESC) AS rn
  FROM institutions) WHERE rn = 1
"""
