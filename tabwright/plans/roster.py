"""Class-roster analyses: profile, name match, mean pets, no-pets flag, sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.io import read_table
from tabwright.operators.aggregate import column_profile
from tabwright.operators.filters import filter_equals, flag_column

ROSTER_COLUMNS = ["student_id", "first", "pets", "section", "enrolled_at"]


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster").select(*ROSTER_COLUMNS)


def roster_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Each roster column's position, name, type, row count and non-null count."""
    return column_profile(read_table(spark, root, "roster"))


def roster_name_match_query(spark: SparkSession, root: str, name: str = "Rowan") -> DataFrame:
    """Rows whose first name equals the parameter exactly."""
    return filter_equals(_roster(spark, root), "first", name)


def build_mean_pets(roster: DataFrame) -> DataFrame:
    """Mean of non-null pets and how many values it used."""
    return roster.agg(F.avg("pets").alias("mean_pets"), F.count("pets").alias("counted"))


def roster_mean_pets_query(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of pets, skipping missing values."""
    return build_mean_pets(_roster(spark, root))


def roster_no_pets_flag_query(spark: SparkSession, root: str) -> DataFrame:
    """Every row plus no_pets = pets < 1 (a missing count gives false)."""
    return flag_column(_roster(spark, root), "no_pets", "pets", "<", 1)


def build_section_pets(roster: DataFrame) -> DataFrame:
    """Per section: distinct students, mean pets, share of students with fewer than one pet."""
    rows = roster.dropDuplicates()
    no_pets = F.coalesce(F.col("pets") < 1, F.lit(False))
    out = rows.groupBy("section").agg(
        F.count_distinct("student_id").alias("students"),
        F.avg("pets").alias("mean_pets"),
        F.count_distinct(F.when(no_pets, F.col("student_id"))).alias("_none"))
    return out.select("section", "students", "mean_pets",
                      (F.col("_none") / F.col("students")).alias("no_pets_share"))


def roster_section_pets_query(spark: SparkSession, root: str) -> DataFrame:
    """Students, mean pets and no-pets share per course section."""
    return build_section_pets(_roster(spark, root))


# DuckDB statements of what the roster queries return, over tables registered by name.
_ROSTER_TYPES = ["bigint", "string", "bigint", "string", "timestamp_ntz"]

ROSTER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) AS rows, count({c}) AS non_null FROM roster"
    for i, (c, t) in enumerate(zip(ROSTER_COLUMNS, _ROSTER_TYPES)))

ROSTER_NAME_MATCH_SQL = "SELECT * FROM roster WHERE first = 'Rowan'"

ROSTER_MEAN_PETS_SQL = "SELECT avg(pets) AS mean_pets, count(pets) AS counted FROM roster"

ROSTER_NO_PETS_FLAG_SQL = "SELECT *, coalesce(pets < 1, false) AS no_pets FROM roster"

ROSTER_SECTION_PETS_SQL = """
WITH r AS (SELECT DISTINCT * FROM roster)
SELECT section, count(DISTINCT student_id) AS students, avg(pets) AS mean_pets,
       count(DISTINCT student_id) FILTER (WHERE pets < 1) / count(DISTINCT student_id) AS no_pets_share
FROM r GROUP BY section
"""

ROSTER_TABLE_SQL = f"SELECT {', '.join(ROSTER_COLUMNS)} FROM roster"
