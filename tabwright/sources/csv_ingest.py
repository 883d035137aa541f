"""Typed ingest of folders of delimited text files, with a quarantine for bad lines.

Lines are read as text so that every line keeps its file name, 1-based line
number and raw text; fields are split with Spark's CSV parser (doubled
quotes inside quoted fields), counted, and cast with ``try_cast`` so that a
bad value sends its line to quarantine instead of failing the job.

Line numbers come from the file splits: within a split, lines are
contiguous and keep their order, so a line's number is the count of lines
in earlier splits of its file plus its place in its split.  Only one row per
split is aggregated; the lines themselves are never shuffled for numbering.

Records spanning several lines (newlines inside quoted fields) are not
supported: their pieces fail the field count and go to quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


QUARANTINE_COLUMNS = ["file_name", "line_number", "raw", "reason"]
#: A file stream otherwise skips files that are a week older than the newest one it has seen.
ANY_AGE = "36500d"
#: A number as people write it; a cast alone also takes "1200d" and "NaN".
NUMBER = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, counting only commas outside double quotes.

    A comma separates fields when an even number of quotes follows it on the
    line.  Reading the line backwards, quoted pairs are removed, and an
    unpaired quote (only in a malformed line) hides every comma before it;
    the commas left are the separators.  This is linear in the line length.
    """
    rev = F.regexp_replace(F.reverse(line), r'"[^"]*"', "")
    rev = F.regexp_replace(rev, r'"[\s\S]*$', "")
    return F.length(rev) - F.length(F.replace(rev, F.lit(","), F.lit(""))) + 1


def _text_reader(spark: SparkSession, streaming: bool):
    r = spark.readStream if streaming else spark.read
    return (r.format("text").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv"))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the CSV files under ``folder`` with file path and split start."""
    return with_source(_text_reader(spark, False).load(folder))


def with_source(lines: DataFrame) -> DataFrame:
    """Add the file path and split start of each text line from the file metadata."""
    return lines.select("value", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the 1-based line number of each line within its file.

    Must be applied directly on a file scan (a batch DataFrame), so that
    the row ids follow the file order inside each split.
    """
    ided = lines.withColumn("_mid", F.monotonically_increasing_id())
    splits = ided.groupBy("_file", "_block").agg(F.min("_mid").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per file split goes to the lines, so these stay in the tasks that read them.
    numbered = ided.join(F.broadcast(splits.select("_file", "_block", "_first", "_before")),
                         ["_file", "_block"])
    return numbered.select(
        "value", "_file",
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_number"))


def parse_lines(numbered: DataFrame, schema: T.StructType, required: Sequence[str],
                header: bool = True) -> DataFrame:
    """Parse numbered lines under a declared schema.

    Returns the typed columns plus ``file_name``, ``line_number``, ``raw`` and
    ``reason`` (null for a good line).  A line fails when its field count is
    wrong, a required field is empty, or a non-empty field does not cast.
    """
    names = [f.name for f in schema.fields]
    lines = numbered
    if header:
        lines = lines.where(F.col("line_number") > 1)
    text_schema = ", ".join(f"`{n}` string" for n in names)
    parsed = lines.select(
        F.col("_file").alias("file_name"), "line_number", F.col("value").alias("raw"),
        F.from_csv(F.col("value"), text_schema, {"escape": '"', "mode": "PERMISSIVE",
                                                 "ignoreLeadingWhiteSpace": "false",
                                                 "ignoreTrailingWhiteSpace": "false"}).alias("_t"),
        field_count(F.col("value")).alias("_nf"))
    typed = {}
    checks = [F.when(F.col("_nf") != len(names),
                     F.concat(F.lit("field count "), F.col("_nf").cast("string"),
                              F.lit(f" != {len(names)}")))]
    for f in schema.fields:
        raw = F.col("_t")[f.name]
        if isinstance(f.dataType, T.StringType):
            typed[f.name] = raw
        else:
            typed[f.name] = raw.try_cast(f.dataType)
            if isinstance(f.dataType, T.NumericType):
                typed[f.name] = F.when(raw.rlike(NUMBER), typed[f.name])
            checks.append(F.when(raw.isNotNull() & typed[f.name].isNull(),
                                 F.lit(f"bad {f.dataType.simpleString()} in {f.name}")))
    for r in required:
        checks.append(F.when(F.col("_t")[r].isNull(), F.lit(f"missing {r}")))
    reason = F.coalesce(*checks)
    return parsed.select(*[typed[n].alias(n) for n in names], "file_name", "line_number", "raw",
                         reason.alias("reason"))


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType,
                    required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) for every CSV file under ``folder``, in one batch read."""
    parsed = parse_lines(number_lines(text_lines(spark, folder)), schema, required)
    return split_parsed(parsed, schema)


def split_parsed(parsed: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Separate good rows (declared columns) from quarantined lines."""
    names = [f.name for f in schema.fields]
    good = parsed.where(F.col("reason").isNull()).select(*names)
    bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


def ingest_csv_folder(spark: SparkSession, folder: str, schema: T.StructType,
                      required: Sequence[str], table_path: str, quarantine_path: str,
                      checkpoint: str, partition_by: Sequence[str] = (),
                      files_per_batch: int = 100) -> None:
    """Load every new CSV file under ``folder`` into a Parquet table, exactly once.

    A file-source stream with a checkpoint tracks which files were loaded, so
    after a stop the next run picks up only files not yet committed.  Each
    micro-batch writes its rows into its own ``ingest_batch`` partition with
    dynamic overwrite, so a batch replayed after a failure replaces its own
    output instead of duplicating it.  Bad lines go to ``quarantine_path``
    with file name, line number, raw text and reason.
    """
    stream = with_source(_text_reader(spark, True)
                         .option("maxFilesPerTrigger", files_per_batch)
                         .option("maxFileAge", ANY_AGE).load(folder))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(number_lines(batch), schema, required)
        parsed = parsed.withColumn("ingest_batch", F.lit(batch_id).cast("long"))
        # Both writes read the parsed batch; it is parsed once and kept for the
        # second (a lost block is parsed again from the batch's files).
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = (parsed.where(F.col("reason").isNull()),
                         parsed.where(F.col("reason").isNotNull()))
            names = [f.name for f in schema.fields]
            (good.select(*names, "ingest_batch").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_by, "ingest_batch").parquet(table_path))
            (bad.select(*QUARANTINE_COLUMNS, "ingest_batch").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("ingest_batch").parquet(quarantine_path))
        finally:
            parsed.unpersist()

    q = (stream.writeStream.foreachBatch(load_batch)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_ingested(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Read an ingested table back with its declared column order and types."""
    df = spark.read.parquet(table_path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
