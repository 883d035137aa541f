"""Generated integer grids: column-major numbering over lettered columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_letters(n: int) -> list[str]:
    """Spreadsheet-style names A, B, ..., Z, AA, AB, ... for n columns."""
    out = []
    for i in range(n):
        name, k = "", i + 1
        while k:
            k, r = divmod(k - 1, 26)
            name = chr(65 + r) + name
        out.append(name)
    return out


def grid(spark: SparkSession, rows: int, cols: int) -> DataFrame:
    """A rows x cols table of BIGINT with cell (r, c) = c * rows + r.

    Generated by ``spark.range``, so it is split across tasks like any
    range; the first column equals the row position and serves as the
    order key.
    """
    base = spark.range(rows)
    return base.select(*[(F.col("id") + F.lit(c * rows)).alias(name)
                         for c, name in enumerate(column_letters(cols))])
