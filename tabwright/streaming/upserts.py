"""Stream-fed upserts: latest row per key, latest page bodies per URL, arrivals per day.

Every job reads a folder of Parquet deliveries as a file stream with a
checkpoint, so a stopped job resumes with the files it has not committed,
and merges each micro-batch into keyed tables with the idempotent
latest-wins merge: a replayed batch, a repeated row or an older row
arriving late changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.plans.charges import build_arrivals_per_day
from tabwright.plans.factsheet import failed_casts, labelled_bodies, measurements, typed_bodies
from tabwright.sources.csv_ingest import ANY_AGE
from tabwright.sinks.keyed_table import merge_latest, read_keyed


def _run(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True):
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start() if trigger_once else w.start()
    q.awaitTermination()
    return q


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   files_per_batch: int = 1) -> DataFrame:
    """A file stream over the Parquet deliveries under ``folder``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true").parquet(folder))


def stream_latest_upsert(spark: SparkSession, folder: str, schema: T.StructType,
                         keys: Sequence[str], order: Sequence[str], table_path: str,
                         checkpoint: str, files_per_batch: int = 1) -> None:
    """Upsert every delivery under ``folder`` into the keyed table; greatest ``order`` wins."""
    def handle(batch: DataFrame, _batch_id: int) -> None:
        merge_latest(spark, table_path, batch, keys, order)

    _run(parquet_stream(spark, folder, schema, files_per_batch), handle, checkpoint)


def read_current(spark: SparkSession, table_path: str, columns: Sequence[str]) -> DataFrame:
    """The keyed table's rows with the given column order."""
    return read_keyed(spark, table_path).select(*columns)


def stream_fact_pages(spark: SparkSession, folder: str, schema: T.StructType, bodies_path: str,
                      quarantine_path: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep typed body rows of each URL's latest fetch current from a stream of pages.

    Each micro-batch parses its pages, tags every body with its fetch's
    (fetched_at, page_id) and merges per URL keeping only the rows of the
    greatest fetch; a marker row per fetch lets a newer fetch with no
    bodies replace an older one.  Cast failures go to quarantine.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.select("page_id", "url", "fetched_at", "html")
        # Measurements and quarantine both read the batch's bodies: parse once, keep
        # them for the second reader (a lost block is parsed again).
        typed = typed_bodies(labelled_bodies(pages)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bodies = measurements(typed)
            meta = pages.select("page_id", "url", "fetched_at")
            rows = bodies.join(meta, "page_id")
            marker = meta.select("page_id", "url", "fetched_at",
                                 F.lit(None).cast("int").alias("body_idx"))
            rows = rows.unionByName(marker, allowMissingColumns=True)
            merge_latest(spark, bodies_path, rows, ["url"], ["fetched_at", "page_id"],
                         keep_group=True)
            (failed_casts(typed).withColumn("ingest_batch", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ingest_batch").parquet(quarantine_path))
        finally:
            typed.unpersist()

    _run(parquet_stream(spark, folder, schema, files_per_batch), handle, checkpoint)


FACT_BODY_COLUMNS = ["url", "page_id", "body_idx", "name", "mass", "diameter", "density",
                     "gravity", "SurfacePressure", "Moons", "RingSystem"]


def read_fact_bodies(spark: SparkSession, bodies_path: str) -> DataFrame:
    """Current body rows (marker rows removed)."""
    return (read_keyed(spark, bodies_path).where(F.col("body_idx").isNotNull())
            .select(*FACT_BODY_COLUMNS))


def stream_arrivals_per_day(spark: SparkSession, folder: str, schema: T.StructType,
                            rows_path: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Collect the (UNITID, loaded_at) pairs of cost rows from a stream.

    A batch only appends its own pairs; :func:`read_arrivals_per_day` counts
    them.  Late rows and replayed batches therefore need no correction.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        pairs = batch.select("UNITID", "loaded_at").distinct()
        merge_latest(spark, rows_path, pairs, ["UNITID", "loaded_at"], ["loaded_at"])

    _run(parquet_stream(spark, folder, schema, files_per_batch), handle, checkpoint)


def read_arrivals_per_day(spark: SparkSession, rows_path: str) -> DataFrame:
    """Cost rows per load day, and how many of them revise an earlier submission."""
    return build_arrivals_per_day(read_keyed(spark, rows_path))
