"""Tables that belong together, published together.

A job writes all its tables into a new version of a folder, and the version counts
from the moment its last file, a marker, is there.  Readers take the newest complete
version, so a stopped or failing run leaves them the tables that they had.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMPLETE"


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class Version:
    """One version of the tables, while it is written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = os.path.join(path, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table and return it as written, for the steps that build on it."""
        table.write.parquet(os.path.join(self.path, name))
        return self.spark.read.parquet(os.path.join(self.path, name))


@contextmanager
def publication(spark: SparkSession, path: str) -> Iterator[Version]:
    """Write a new version of the tables at ``path``; it is published when the block ends without an error.

    Earlier versions stay, so that running readers keep their files.
    """
    version = Version(spark, path)
    yield version
    marker, files = _hadoop_path(spark, os.path.join(version.path, _MARKER))
    files.create(marker, False).close()


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """A table of the newest complete version, or None when nothing was published yet."""
    pattern, files = _hadoop_path(spark, os.path.join(path, "*", _MARKER))
    complete = sorted(status.getPath().getParent().toString() for status in files.globStatus(pattern) or [])
    return spark.read.parquet(os.path.join(complete[-1], name)) if complete else None
