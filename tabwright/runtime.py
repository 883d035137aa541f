"""Session-level helpers: the shared folder for checkpoints and job state."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    the setting (tests, notebooks) gets a fresh folder of its own; on a
    cluster the setting is required, because executors cannot see a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="tabwright-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder, for one job run."""
    root = shared_dir(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used by iterative jobs and merges so that each step's plan stays small
    and a lost executor only recomputes from the last written table.  The
    plan runs once (a checkpoint without a persist would run it twice), and
    the table read back carries real sizes for the planner.  Pass the result
    to :func:`release` once nothing reads it any more.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    out = spark.read.parquet(path)
    _STAGES[id(out)] = (weakref.ref(out), path)
    return out


# Folders written by cut_lineage: id of the DataFrame that reads one -> (that DataFrame, folder).
_STAGES: dict[int, tuple[weakref.ref, str]] = {}


def release(df: DataFrame) -> None:
    """Delete the folder behind a DataFrame returned by :func:`cut_lineage`.

    Only folders this process wrote are removed; any other DataFrame is left alone.
    """
    entry = _STAGES.get(id(df))
    if entry is None or entry[0]() is not df:
        return
    path = _STAGES.pop(id(df))[1]
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def spread_for_python(df: DataFrame, key: str) -> DataFrame:
    """Spread ``df`` over at least as many tasks as the cluster has cores.

    Python-side parsing is CPU-bound per row, so a scan that yields fewer
    partitions than cores (a file with one large row group) would leave most
    cores idle. Only then are rows hash-spread by ``key``; a scan that is
    already wide, as any large input is, keeps its partitions and pays no
    shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
