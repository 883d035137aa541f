"""Ordered tables that can be read by position.

The rows are range-sorted into files, and an index holds the position of each
file's first row.  A slice opens only the files that hold it, and a row's position
is its file's first position plus its place in the file, so none is stored.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.columns import col
from tabwright.operators.ordering import sort_keys


def write_listing(df: DataFrame, order_by: Sequence[str | Column], path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as a new ordered table at ``path``.

    ``order_by`` must be a total order, or equal rows change places between runs.
    No file holds more than ``rows_per_file`` rows.
    """
    spark, keys = df.sparkSession, sort_keys(order_by)
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.option("maxRecordsPerFile", rows_per_file).parquet(os.path.join(path, "rows")))
    files = (spark.read.parquet(os.path.join(path, "rows")).groupBy(F.col("_metadata.file_name").alias("file"))
             .agg(F.count("*").alias("rows")))
    # File names hold the number of the range and of the file in it.  The window sees one row for each file.
    numbers = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"part-(\d+)", r"c(\d+)\.")]
    before = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    (files.withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0)))
     .write.parquet(os.path.join(path, "index")))


def read_slice(spark: SparkSession, path: str, start: int = 0, stop: int | None = None, name: str = "position") -> DataFrame:
    """Rows at positions ``start`` to ``stop`` (excluded; None: to the end), with their 0-based position."""
    index = spark.read.parquet(os.path.join(path, "index"))
    held = index.where(F.col("first") + F.col("rows") > start)
    if stop is not None:
        held = held.where(F.col("first") < stop)
    files = [os.path.join(path, "rows", r["file"]) for r in held.select("file").collect()] if start or stop is not None else []
    schema = spark.read.parquet(os.path.join(path, "rows")).schema
    if not files and (start or stop is not None):
        return spark.createDataFrame([], schema).withColumn(name, F.lit(0).cast("long"))
    rows = spark.read.schema(schema).parquet(*(files or [os.path.join(path, "rows")]))
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")).join(
        F.broadcast(held.select(F.col("file").alias("_file"), "first")), "_file")
    position = F.col("first") + F.col("_row")
    wanted = position >= start if stop is None else (position >= start) & (position < stop)
    return placed.where(wanted).withColumn(name, position).drop("_file", "_row", "first")


def read_cell(spark: SparkSession, path: str, row: int, column: int) -> DataFrame:
    """One-row, one-column table: the value at a row and column position; no row outside the table."""
    rows = read_slice(spark, path, row, row + 1, "_position")
    return rows.select(col(rows.columns[column]))
