"""Fact-sheet analyses: sideways HTML tables of planetary bodies to typed rows and answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.scalar import map_values, safe_ratio
from tabwright.io import read_table
from tabwright.operators.joins import attach_by_position
from tabwright.operators.reshape import pack, promote_header
from tabwright.operators.windows import latest_per_group
from tabwright.runtime import cut_lineage, release, scratch_path
from tabwright.sinks.keyed_table import merge_latest, read_keyed
from tabwright.sinks.publication import Version, publication, read_published
from tabwright.sources.html_cells import html_table_cells, html_tables

# Label of the blank corner cell, which heads the row of body names.
NAME_LABEL = "Planet Name"
# Output column, the measurement label it comes from, and its type.
FACT_COLUMNS = [
    ("name", "Planet Name", "string"),
    ("mass", "Mass (1024kg)", "double"),
    ("diameter", "Diameter (km)", "double"),
    ("density", "Density (kg/m3)", "double"),
    ("gravity", "Gravity (m/s2)", "double"),
    ("SurfacePressure", "Surface Pressure (bars)", "double"),
    ("Moons", "Number of Moons", "bigint"),
    ("RingSystem", "Ring System?", "boolean"),
]
UNKNOWN = "Unknown"
YES_NO = {"Yes": True, "No": False}


def build_cells(pages: DataFrame) -> DataFrame:
    """Every table cell of every fetched page."""
    return html_table_cells(pages.select("page_id", "html"))


def fact_sheet_cells_query(spark: SparkSession, root: str) -> DataFrame:
    """One row per HTML table cell position of every fetched page."""
    return build_cells(read_table(spark, root, "fact_pages"))


def _labelled(tables: DataFrame) -> DataFrame:
    """One row (page_id, body_idx, facts) per body of each page's first table."""
    first = tables.where(F.col("table_idx") == 0)
    return (promote_header(first, ["page_id"], "cells", "row_idx", "col_idx", "value", NAME_LABEL)
            .withColumnRenamed("col_idx", "body_idx"))


def labelled_bodies(pages: DataFrame) -> DataFrame:
    """One row (page_id, body_idx, facts) per body of every page; ``facts`` holds its (label, value) pairs.

    A page's table stays in one row from the parser on, so no cell is shuffled.
    """
    return _labelled(html_tables(pages.select("page_id", "html")))


def _fact_rows(bodies: DataFrame) -> DataFrame:
    return bodies.select("page_id", "body_idx", F.inline("facts"))


def build_transpose(cells: DataFrame) -> DataFrame:
    """Each page's first table turned to (page_id, body_idx, label, value) rows, from a cell table."""
    return _fact_rows(_labelled(pack(cells, ["page_id", "table_idx"], ["row_idx", "col_idx", "value"], "cells")))


def fact_sheet_transpose_query(spark: SparkSession, root: str) -> DataFrame:
    """Sideways first tables as rows per body, with labels promoted to names."""
    return _fact_rows(labelled_bodies(read_table(spark, root, "fact_pages")))


def _clean(c: Column) -> Column:
    """Delete every '*', then a value of exactly 'Unknown' becomes null."""
    s = F.replace(c, F.lit("*"), F.lit(""))
    return F.when(s == F.lit(UNKNOWN), F.lit(None)).otherwise(s)


def typed_bodies(bodies: DataFrame) -> DataFrame:
    """Cleaned text and typed value of each measurement of :func:`labelled_bodies`.

    Text columns keep the cleaned value as ``_raw_<name>`` beside the typed
    column so that failed casts can be quarantined with their text.
    """
    def fact(lab: str) -> Column:
        return F.array_max(F.transform(F.filter("facts", lambda x: x["label"] == lab), lambda x: x["value"]))

    # Inlined, so that each label is looked up once however often its value is used.
    found = F.struct(*[fact(lab).alias(f"_raw_{name}") for name, lab, _ in FACT_COLUMNS])
    wide = (bodies.select("page_id", "body_idx", F.inline(F.array(found)))
            .withColumns({f"_raw_{name}": _clean(F.col(f"_raw_{name}")) for name, _, _ in FACT_COLUMNS}))
    exprs = {}
    for name, _, typ in FACT_COLUMNS:
        if typ == "string":
            exprs[name] = F.col(f"_raw_{name}")
        elif typ == "boolean":
            exprs[name] = map_values(F.col(f"_raw_{name}"), YES_NO)
        else:
            exprs[name] = F.replace(F.col(f"_raw_{name}"), F.lit(","), F.lit("")).try_cast(typ)
    return wide.withColumns(exprs)


def _packed_facts(transposed: DataFrame) -> DataFrame:
    return pack(transposed, ["page_id", "body_idx"], ["label", "value"], "facts")


def build_ingest(transposed: DataFrame) -> DataFrame:
    """Typed body rows with eight measurements, from (page_id, body_idx, label, value) rows."""
    return measurements(typed_bodies(_packed_facts(transposed)))


def measurements(typed: DataFrame) -> DataFrame:
    """The typed columns of :func:`typed_bodies`."""
    return typed.select("page_id", F.col("body_idx").cast("int"), *[name for name, _, _ in FACT_COLUMNS])


def build_ingest_quarantine(transposed: DataFrame) -> DataFrame:
    """Measurement values that are present after cleaning but fail their cast."""
    return failed_casts(typed_bodies(_packed_facts(transposed)))


def failed_casts(typed: DataFrame) -> DataFrame:
    """One row (page_id, body_idx, column, raw) per value of :func:`typed_bodies` that failed its cast."""
    failures = F.array(*[
        F.when(F.col(f"_raw_{name}").isNotNull() & F.col(name).isNull(),
               F.struct(F.lit(name).alias("column"), F.col(f"_raw_{name}").alias("raw")))
        for name, _, typ in FACT_COLUMNS if typ != "string"])
    return (typed.select("page_id", "body_idx", F.explode(failures).alias("f"))
            .where(F.col("f").isNotNull())
            .select("page_id", F.col("body_idx").cast("int"), "f.column", "f.raw"))


def typed_body_rows(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per body of every fetched page, as a lazy view."""
    return measurements(typed_bodies(labelled_bodies(read_table(spark, root, "fact_pages"))))


def write_bodies(version: Version, pages: DataFrame) -> DataFrame:
    """Write the typed ``bodies`` of the pages, and the ``failed_values`` that would not cast.

    The pages are parsed once for both.  Returns the bodies as written.
    """
    typed = cut_lineage(typed_bodies(labelled_bodies(pages)))
    version.write("failed_values", failed_casts(typed))
    bodies = version.write("bodies", measurements(typed))
    release(typed)
    return bodies


def fact_sheet_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """Publish the typed body table and its quarantine; returns one row per body of every fetched page."""
    path = scratch_path(spark, "fact-sheets")
    with publication(spark, path) as version:
        write_bodies(version, read_table(spark, root, "fact_pages"))
    return read_published(spark, path, "bodies")


def build_report(bodies: DataFrame, pages: DataFrame) -> DataFrame:
    """One summary row per URL: its widest, densest and least dense body, rings and moons.

    ``pages`` holds the (url, page_id) to report on.  Every pick is the least of a struct
    (measure, body_idx, ...), so one aggregation finds them all.
    """
    def pick(measure: str, *more: str, most: bool = True):
        order = -F.col(measure) if most else F.col(measure)
        return F.min(F.when(F.col(measure).isNotNull(), F.struct(order.alias("order"), "body_idx", "name", *more)))

    return (bodies.join(pages.select("url", "page_id"), "page_id").groupBy("url", "page_id")
            .agg(F.count("*").alias("bodies"), pick("diameter").alias("w"), pick("density", "gravity").alias("d"),
                 pick("density", "gravity", most=False).alias("l"), F.count_if("RingSystem").alias("ringed"),
                 (F.coalesce(F.sum("Moons"), F.lit(0)) + 1).alias("moons_total"))
            .select("url", "page_id", "bodies", F.col("w.name").alias("widest"), F.col("d.name").alias("densest"),
                    F.col("d.gravity").alias("densest_gravity"), F.col("l.name").alias("least_dense"),
                    F.col("l.gravity").alias("least_dense_gravity"), "ringed", "moons_total"))


def run_fact_sheet_report(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """The whole analysis from fetched pages to published tables; returns the summary.

    Only each URL's latest fetch is parsed.  The tables ``bodies``, ``failed_values`` and
    ``summary`` are published together under ``path``: a run that stops leaves the ones
    of the last complete run, and the next starts afresh.
    """
    latest = cut_lineage(build_page_latest(pages).select("url", "page_id"))
    with publication(spark, path) as version:
        bodies = write_bodies(version, pages.join(latest.select("page_id"), "page_id", "left_semi"))
        version.write("summary", build_report(bodies, latest))
    release(latest)
    return read_published(spark, path, "summary")


def fact_sheet_report_query(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per planetary system, from a whole run of the fact-sheet job."""
    return run_fact_sheet_report(spark, read_table(spark, root, "fact_pages"), scratch_path(spark, "fact-sheet-report"))


def build_volume_and_type(bodies: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach body types by position within each page and add volume = mass / density.

    ``labels`` holds (page_id, position, planet_type) with positions 1..n per
    page; a page whose body count differs from its label count fails the job.
    """
    typed = attach_by_position(bodies, labels, "page_id", "body_idx", "position", "planet_type")
    return typed.withColumn("volume", safe_ratio(F.col("mass"), F.col("density")))


def build_widest_body(bodies: DataFrame) -> DataFrame:
    """Per page, the body with the largest diameter (ties: smallest body_idx)."""
    b = bodies.where(F.col("diameter").isNotNull())
    return latest_per_group(b, ["page_id"], ["diameter"], ["body_idx"]).select(
        "page_id", "body_idx", "name", "diameter")


def widest_body_query(spark: SparkSession, root: str) -> DataFrame:
    """Widest body of each fact-sheet page."""
    return build_widest_body(typed_body_rows(spark, root))


def build_density_extremes(bodies: DataFrame) -> DataFrame:
    """Per page, the densest ('max') and least dense ('min') body with its gravity.

    Both picks come from one window pass over each page's few bodies.
    """
    b = bodies.where(F.col("density").isNotNull())
    wmax = Window.partitionBy("page_id").orderBy(F.desc("density"), F.asc("body_idx"))
    wmin = Window.partitionBy("page_id").orderBy(F.asc("density"), F.asc("body_idx"))
    ranked = b.withColumns({"_hi": F.row_number().over(wmax), "_lo": F.row_number().over(wmin)})
    picks = ranked.where((F.col("_hi") == 1) | (F.col("_lo") == 1))
    stats = F.filter(F.array(F.when(F.col("_hi") == 1, F.lit("max")),
                             F.when(F.col("_lo") == 1, F.lit("min"))), lambda x: x.isNotNull())
    return picks.select("page_id", F.explode(stats).alias("stat"), "body_idx", "name",
                        "density", "gravity")


def density_extremes_query(spark: SparkSession, root: str) -> DataFrame:
    """Densest and least dense body of each page, with gravities."""
    return build_density_extremes(typed_body_rows(spark, root))


def build_ringed_count(bodies: DataFrame) -> DataFrame:
    """Bodies with a ring system per page (false and null do not count)."""
    return bodies.groupBy("page_id").agg(F.count_if(F.col("RingSystem")).cast("bigint").alias("ringed"))


def ringed_body_count_query(spark: SparkSession, root: str) -> DataFrame:
    """Ringed bodies per page."""
    return build_ringed_count(typed_body_rows(spark, root))


def build_moon_total(bodies: DataFrame, k: int = 1) -> DataFrame:
    """Sum of listed moons per page (0 when none are listed) plus a constant."""
    return bodies.groupBy("page_id").agg(
        (F.coalesce(F.sum("Moons"), F.lit(0)) + F.lit(k)).cast("bigint").alias("moons_total"))


def moon_total_query(spark: SparkSession, root: str) -> DataFrame:
    """Total moons per page plus one for a moon not listed."""
    return build_moon_total(typed_body_rows(spark, root))


def build_bodies_of_type(typed: DataFrame, planet_type: str = "gas giant") -> DataFrame:
    """Bodies of one type, compared exactly."""
    return typed.where(F.col("planet_type") == F.lit(planet_type))


def build_body_type_summary(typed: DataFrame) -> DataFrame:
    """Per body type: count, mean density and mean volume (non-null values)."""
    return (typed.where(F.col("planet_type").isNotNull()).groupBy("planet_type")
            .agg(F.count(F.lit(1)).alias("bodies"), F.avg("density").alias("mean_density"),
                 F.avg("volume").alias("mean_volume")))


def build_page_latest(pages: DataFrame) -> DataFrame:
    """Latest fetch of each URL (ties: largest page_id) and the number of fetches."""
    latest = F.max(F.struct("fetched_at", "page_id")).alias("latest")
    return (pages.groupBy("url").agg(latest, F.count(F.lit(1)).alias("fetches"))
            .select("url", "latest.page_id", "latest.fetched_at", "fetches"))


def merge_latest_pages(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Merge each URL's latest fetch into the current-pages table at ``path``.

    ``pages`` holds all fetches known so far; more fetches of a URL replace its row.
    """
    merge_latest(spark, path, build_page_latest(pages), ["url"], ["fetches", "fetched_at", "page_id"])


def fact_page_latest_query(spark: SparkSession, root: str) -> DataFrame:
    """One version per catalogue URL, the latest fetch, merged into a current-pages table."""
    path = scratch_path(spark, "current-pages")
    merge_latest_pages(spark, read_table(spark, root, "fact_pages"), path)
    return read_keyed(spark, path)


# DuckDB statement of the latest fetch per URL, over tables registered by name.
FACT_PAGE_LATEST_SQL = """
SELECT url, page_id, fetched_at, fetches FROM (
  SELECT url, page_id, fetched_at, count(*) OVER (PARTITION BY url) AS fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM fact_pages) WHERE rn = 1
"""
