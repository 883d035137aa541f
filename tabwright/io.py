"""Reading named Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` (stored as ``<name>.parquet``) under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``.

    Parquet keeps the scan lazy: Catalyst prunes columns and pushes filters
    into the reader, so callers select and filter freely afterwards.
    """
    return spark.read.parquet(table_path(root, name))
