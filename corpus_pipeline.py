"""From raw documents to packed training rows.

Each stage takes (spark, docs, tables) and works on all that the one before
kept; its result is written as Parquet and read again for the next.  All stages
but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.io import read_table
from tabwright.llm.decontaminate import remove_contamination
from tabwright.llm.language import identify_language, train_language_model
from tabwright.llm.mixing import mix_sources
from tabwright.llm.ngram_join import keep_one_per_group
from tabwright.llm.packing import default_ranks, pack_tokens
from tabwright.runtime import cut_lineage, release

def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without a letter go, and so do mere guesses.

    How low a score makes a guess is learned from labelled texts that were held out.  Where
    no document has a label, no language is known and all documents stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs
    # The documents travel in a column of their own, as they may have one named like a result.
    guessed = identify_language(docs.select(F.struct("*").alias("document"), "text"), model)
    return guessed.where((F.col("lang_pred") != "und") & (F.col("score") >= model.least_score)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, ordered so that sources alternate by their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token-id matrices, with the documents that each holds.

    Spark reads a table's files in the order of their sizes, so the rows are first
    put back into the order in which they were written.  ``sequence`` orders the
    matrices in the same way; its numbers have gaps.
    """
    written = (docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
               .repartitionByRange("file", "row").sortWithinPartitions("file", "row"))
    return pack_tokens(written, default_ranks()).withColumn("sequence", F.monotonically_increasing_id())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        done = docs
        docs = cut_lineage(stage(spark, done, sf_dir))
        release(done)  # the stage before; the documents table itself isn't touched
    return STAGES[-1][1](spark, docs, sf_dir)
