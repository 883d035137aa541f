"""What revised cost submissions changed, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.io import read_table
from tabwright.plans.charges import CHARGES_COLUMNS
from tabwright.runtime import cut_lineage, release, scratch_path
from tabwright.sinks.keyed_table import merge_latest, read_keyed

VALUE_COLUMNS = [c for c in CHARGES_COLUMNS if c not in ("UNITID", "loaded_at")]
LOG_COLUMNS = ["UNITID", "loaded_at", "column_name", "old_value", "new_value"]


def build_revisions(charges: DataFrame) -> DataFrame:
    """Each institution's log: the values in which a submission differs from the one before it.

    Beside the changes, every institution has one row without a column name, so that a log
    without changes is known as well.  ``submissions`` counts what the log is based on.
    """
    rows = charges.select("UNITID", "loaded_at", *VALUE_COLUMNS).dropDuplicates(["UNITID", "loaded_at"])
    w = Window.partitionBy("UNITID")
    before = F.lag(F.struct(*VALUE_COLUMNS)).over(w.orderBy("loaded_at"))
    compared = rows.withColumns({"_before": before, "submissions": F.count("*").over(w)})
    changes = F.filter(F.array(*(
        F.struct(F.col("loaded_at"), F.lit(c).alias("column_name"), F.col(f"_before.{c}").cast("double").alias("old_value"),
                 F.col(c).cast("double").alias("new_value")) for c in VALUE_COLUMNS)),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    none = F.array(F.struct(*(F.lit(None).cast(t).alias(c) for c, t in zip(
        LOG_COLUMNS[1:], ("timestamp_ntz", "string", "double", "double")))))
    return compared.select("UNITID", "submissions", F.inline(F.when(F.col("_before").isNull(), none).otherwise(changes)))


def log_revisions(spark: SparkSession, deliveries: DataFrame, submissions_path: str, log_path: str) -> None:
    """Bring the written log up to date with newly delivered cost rows.

    A late submission takes its place by load time: it may add entries, change the one
    after it or make it void.  So the log of every institution with new submissions is
    derived again and replaces the one based on fewer.  Rows that are known already do
    nothing.  The submissions are stored after their log: a run that stops in between
    is made up for by the next.
    """
    new = deliveries.select(*CHARGES_COLUMNS).dropDuplicates(["UNITID", "loaded_at"])
    known = read_keyed(spark, submissions_path)
    if known is not None:
        new = new.join(known.select("UNITID", "loaded_at"), ["UNITID", "loaded_at"], "left_anti")
    new = cut_lineage(new)
    if new.limit(1).count():
        rows = new if known is None else new.unionByName(known.join(new.select("UNITID"), "UNITID", "left_semi").select(*CHARGES_COLUMNS))
        merge_latest(spark, log_path, build_revisions(rows), ["UNITID"], ["submissions"], keep_group=True)
        merge_latest(spark, submissions_path, new, ["UNITID", "loaded_at"], ["loaded_at"])
    release(new)


def read_revisions(spark: SparkSession, log_path: str) -> DataFrame:
    """All entries of the written log."""
    return read_keyed(spark, log_path).where("column_name is not null").select(*LOG_COLUMNS)


def charges_revision_log_query(spark: SparkSession, root: str) -> DataFrame:
    """Log the revisions in all cost rows as a table, and return it."""
    log = scratch_path(spark, "charges-log")
    log_revisions(spark, read_table(spark, root, "charges"), scratch_path(spark, "charges-submissions"), log)
    return read_revisions(spark, log)


# DuckDB statement of the log, over tables registered by name.
CHARGES_REVISION_LOG_SQL = "WITH r AS (SELECT DISTINCT * FROM charges), l AS (\n" + "\nUNION ALL\n".join(
    f"SELECT UNITID, loaded_at, '{c}' AS column_name, CAST(lag({c}) OVER w AS DOUBLE) AS old_value, "
    f"CAST({c} AS DOUBLE) AS new_value, row_number() OVER w AS n FROM r WINDOW w AS (PARTITION BY UNITID ORDER BY loaded_at)"
    for c in VALUE_COLUMNS) + """)
SELECT UNITID, loaded_at, column_name, old_value, new_value FROM l WHERE n > 1 AND old_value IS DISTINCT FROM new_value
"""
