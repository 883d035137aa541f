"""Current views of revised tables: one row per key, the latest load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.windows import latest_per_group

CURRENT_SURVEY_YEAR = 2024


def directory_year_rows(institutions: DataFrame) -> DataFrame:
    """One directory row per (UNITID, survey_year): the greatest loaded_at."""
    return latest_per_group(institutions, ["UNITID", "survey_year"], ["loaded_at"])


def current_directory(institutions: DataFrame, year: int = CURRENT_SURVEY_YEAR) -> DataFrame:
    """The directory of one survey year, one row per UNITID with the greatest loaded_at.

    The year filter is applied first, so it reaches the Parquet scan.
    """
    return latest_per_group(institutions.where(F.col("survey_year") == year),
                            ["UNITID"], ["loaded_at"])


def current_charges(charges: DataFrame) -> DataFrame:
    """One cost row per UNITID: the greatest loaded_at (copies collapse)."""
    return latest_per_group(charges, ["UNITID"], ["loaded_at"])


def current_pairs(institutions: DataFrame, charges: DataFrame) -> DataFrame:
    """Current directory rows joined to current cost rows; UNITIDs in both.

    Both sides are already hash-partitioned on UNITID by their dedupe
    windows, so the join reuses that partitioning without another shuffle.
    """
    d = current_directory(institutions)
    c = current_charges(charges).drop("loaded_at")
    return d.join(c, "UNITID", "inner")
