"""Keyed Parquet tables kept current by appending deliveries.

A merge only appends its rows, each with its key and its rank; nothing that is
held is ever overwritten, so a crash can lose no row and a small delivery costs
no more than itself.  Reading picks the winner of each key.  The winner is
decided by an order (for example the load time), so the result does not depend
on the order or split of the deliveries, and merging a delivery twice, as after
a restart, changes nothing.

:func:`compact` writes the winners as a new table, which readers and writers
then use in place of the old one.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_KEY, _RANK, _WHOLE = "_key", "_rank", "_whole"


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The winning rows of the table at ``path``, or None when it does not exist."""
    try:
        held = spark.read.parquet(path)
    except AnalysisException:
        return None
    return _winners(held).drop(_KEY, _RANK, _WHOLE)


def _winners(held: DataFrame) -> DataFrame:
    """Rows of the greatest rank per key: one, or all of them where rows stand as a group.

    Rows equal in key and rank are copies of a delivery.  Each task hands on its
    best rows only, so a key with very many versions isn't gathered.
    """
    w = Window.partitionBy(_KEY).orderBy(F.desc_nulls_last(_RANK))
    best = held.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
    return (best.withColumn("_n", F.row_number().over(w)).where(F.col(_WHOLE) | (F.col("_n") == 1))
            .drop("_r", "_n").dropDuplicates())


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str], keep_group: bool = False) -> None:
    """Merge ``updates`` into the keyed table at ``path``; the greatest ``order`` wins.

    ``keys`` identify a row (or, with ``keep_group``, a group of rows that is
    replaced as a whole, such as the bodies of one page).  With an empty
    ``order`` the newest delivery replaces what is held.
    """
    rank = F.struct(*order) if order else F.struct(F.lit(time.time_ns()).alias("merged_at"))
    (updates.withColumns({_KEY: F.struct(*keys), _RANK: rank, _WHOLE: F.lit(keep_group)})
     .write.mode("append").parquet(path))


def compact(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the winning rows of the table at ``path`` as a table of its own at ``new_path``.

    The old table stays as it is; later merges and reads go to the new one.
    """
    _winners(spark.read.parquet(path)).write.parquet(new_path)
