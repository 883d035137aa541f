"""Data-dictionary workbooks: duplicate files, Varlist sheets, variable catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.io import read_table
from tabwright.runtime import cut_lineage, release, scratch_path
from tabwright.sinks.publication import publication, read_published
from tabwright.sources.xlsx_cells import sheet_cells

VARLIST_SHEET = "Varlist"
# Header names of the Varlist sheet, in order, and which of them are whole numbers.
VARLIST_HEADERS = ["varNumber", "varName", "DataType", "Fieldwidth", "format",
                   "imputationvar", "varTitle"]
VARLIST_INTEGERS = {"varNumber", "Fieldwidth"}


def build_duplicate_files(workbooks: DataFrame) -> DataFrame:
    """Groups of files with identical bytes: sorted book_ids, first file name, copies.

    Files are grouped by SHA-256 digest and length, so only the digest, not
    the file, crosses the shuffle.
    """
    keyed = workbooks.select("book_id", "file_name", F.sha2("content", 256).alias("_h"),
                             F.length("content").alias("_len"))
    groups = keyed.groupBy("_h", "_len").agg(
        F.sort_array(F.collect_list(F.struct("book_id", "file_name"))).alias("_files"))
    return (groups.where(F.size("_files") >= 2)
            .select(F.transform("_files", lambda s: s["book_id"]).alias("book_ids"),
                    F.col("_files")[0]["file_name"].alias("file_name"),
                    F.size("_files").cast("bigint").alias("copies")))


def workbook_duplicate_files_query(spark: SparkSession, root: str) -> DataFrame:
    """Workbook files received more than once with identical bytes."""
    return build_duplicate_files(read_table(spark, root, "workbooks"))


def _varlist_rows(cells: DataFrame) -> DataFrame:
    """Typed rows below each sheet's header, with every row that has a filled cell, labelled or not.

    Each cell finds its column's label by windows over one exchange on the workbook,
    so the files are parsed once.
    """
    filled = cells.where(F.col("reason").isNull() & F.col("value").isNotNull()).repartition("book_id")
    header = F.min("row_number").over(Window.partitionBy("book_id"))
    label = F.max(F.when(F.col("row_number") == F.col("_header"), F.col("value"))).over(Window.partitionBy("book_id", "col_idx"))
    body = filled.withColumn("_header", header).withColumn("_label", label).where(F.col("row_number") > F.col("_header"))
    wide = body.groupBy("book_id", "file_name", "row_number").agg(
        *[F.max(F.when(F.col("_label") == h, F.col("value"))).alias(h) for h in VARLIST_HEADERS])
    casts = {h: F.col(h).try_cast("double").try_cast("bigint") for h in VARLIST_INTEGERS}
    return wide.withColumns(casts).select("book_id", "file_name", "row_number", *VARLIST_HEADERS)


def build_varlist(workbooks: DataFrame) -> DataFrame:
    """Rows of every workbook's Varlist sheet below its header, typed."""
    return _varlist_rows(sheet_cells(workbooks, VARLIST_SHEET))


def build_varlist_quarantine(workbooks: DataFrame) -> DataFrame:
    """(book_id, reason) for workbooks that cannot be opened or lack the sheet."""
    cells = sheet_cells(workbooks, VARLIST_SHEET)
    return cells.where(F.col("reason").isNotNull()).select("book_id", "reason")


def varlist_sheet_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """Publish the variable table and its quarantine; returns the definitions of every dictionary workbook."""
    path = scratch_path(spark, "varlist")
    cells = cut_lineage(sheet_cells(read_table(spark, root, "workbooks"), VARLIST_SHEET))
    with publication(spark, path) as version:
        version.write("unreadable", cells.where(F.col("reason").isNotNull()).select("book_id", "reason"))
        version.write("variables", _varlist_rows(cells))
    release(cells)
    return read_published(spark, path, "variables")


def write_varlist_tables(workbooks: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the variable table and the quarantine of unreadable workbooks."""
    cells = sheet_cells(workbooks, VARLIST_SHEET).persist()
    try:
        _varlist_rows(cells).write.mode("overwrite").parquet(table_path)
        (cells.where(F.col("reason").isNotNull()).select("book_id", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        cells.unpersist()


def build_variable_catalog(varlist: DataFrame) -> DataFrame:
    """One entry per variable name: books defining it, its titles and data types."""
    return (varlist.where(F.col("varName").isNotNull()).groupBy("varName")
            .agg(F.count_distinct("book_id").alias("books"),
                 F.sort_array(F.collect_set("varTitle")).alias("titles"),
                 F.sort_array(F.collect_set("DataType")).alias("data_types")))


def varlist_variable_catalog_query(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of variable names across all dictionary workbooks."""
    return build_variable_catalog(build_varlist(read_table(spark, root, "workbooks")))


# DuckDB statement of the duplicate-file groups, over tables registered by name.
WORKBOOK_DUPLICATE_FILES_SQL = """
SELECT list(book_id ORDER BY book_id) AS book_ids, arg_min(file_name, book_id) AS file_name,
       count(*) AS copies
FROM workbooks GROUP BY content HAVING count(*) >= 2
"""
