"""Stream-fed tables equal their batch definitions after stops, restarts and repeats."""

import os

from pyspark.sql import functions as F

from tabwright.plans.charges import CHARGES_COLUMNS, build_arrivals_per_day
from tabwright.plans.current import current_charges
from tabwright.plans.factsheet import build_cells, build_ingest, build_page_latest, build_transpose
from tabwright.runtime import scratch_path
from tabwright.schemas import CHARGES_SCHEMA, FACT_PAGES_SCHEMA
from tabwright.sinks.keyed_table import compact, merge_latest, read_keyed
from tabwright.streaming.upserts import (FACT_BODY_COLUMNS, read_arrivals_per_day, read_current, read_fact_bodies,
                                         stream_arrivals_per_day, stream_fact_pages,
                                         stream_latest_upsert)


def _deliver(df, folder, k, name, parts=3):
    tagged = df.withColumn("_d", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    tagged.where(F.col("_d") == k).drop("_d").write.mode("overwrite").parquet(
        os.path.join(folder, name))


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_charges_stream_equals_batch_current(spark, odd):
    src = spark.read.parquet(os.path.join(odd, "charges.parquet")).select(*CHARGES_COLUMNS)
    folder, out = scratch_path(spark, "deliveries"), scratch_path(spark, "current")
    table, ck = os.path.join(out, "t"), os.path.join(out, "ck")

    def run():
        stream_latest_upsert(spark, folder, CHARGES_SCHEMA, ["UNITID"], ["loaded_at"], table, ck)
    _deliver(src, folder, 2, "a")
    run()
    _deliver(src, folder, 0, "b")
    _deliver(src, folder, 2, "a-again")
    _deliver(src, folder, 1, "c")
    run()
    assert _bag(read_current(spark, table, CHARGES_COLUMNS)) == _bag(current_charges(src))


def test_merge_is_order_free_and_idempotent(spark, odd):
    src = spark.read.parquet(os.path.join(odd, "charges.parquet")).select(*CHARGES_COLUMNS)
    out = scratch_path(spark, "merge")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=4)
    for p in [parts[2], parts[0], parts[2], parts[1]]:
        merge_latest(spark, out, p, ["UNITID"], ["loaded_at"])
    assert _bag(read_keyed(spark, out).select(*CHARGES_COLUMNS)) == _bag(current_charges(src))
    compact(spark, out, out + "-compact")
    assert _bag(read_keyed(spark, out + "-compact")) == _bag(read_keyed(spark, out))


def test_arrivals_stream_equals_batch(spark, odd):
    src = spark.read.parquet(os.path.join(odd, "charges.parquet")).select(*CHARGES_COLUMNS)
    folder, out = scratch_path(spark, "arrivals-in"), scratch_path(spark, "arrivals")
    args = (spark, folder, CHARGES_SCHEMA, os.path.join(out, "rows"),
            os.path.join(out, "ck"))
    _deliver(src, folder, 1, "a")
    stream_arrivals_per_day(*args)
    _deliver(src, folder, 0, "b")
    _deliver(src, folder, 2, "c")
    stream_arrivals_per_day(*args)
    got = read_arrivals_per_day(spark, os.path.join(out, "rows"))
    assert _bag(got) == _bag(build_arrivals_per_day(src))


def test_fact_page_stream_keeps_latest_fetch(spark, small):
    pages = spark.read.parquet(os.path.join(small, "fact_pages.parquet")).select(
        "page_id", "url", "fetched_at", "html")
    folder, out = scratch_path(spark, "pages-in"), scratch_path(spark, "pages")
    args = (spark, folder, FACT_PAGES_SCHEMA, os.path.join(out, "bodies"), os.path.join(out, "q"),
            os.path.join(out, "ck"))
    _deliver(pages, folder, 2, "a")
    stream_fact_pages(*args)
    _deliver(pages, folder, 1, "b")
    _deliver(pages, folder, 0, "c")
    stream_fact_pages(*args)
    latest = build_page_latest(pages).select("url", "page_id")
    want = (build_ingest(build_transpose(build_cells(pages))).join(latest, "page_id")
            .select(*FACT_BODY_COLUMNS))
    assert _bag(read_fact_bodies(spark, os.path.join(out, "bodies"))) == _bag(want)


def test_a_file_older_than_the_last_one_is_loaded(spark, odd, tmp_path):
    src = spark.read.parquet(os.path.join(odd, "charges.parquet")).select(*CHARGES_COLUMNS)
    folder, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    for k, age in ((0, 0), (1, 30 * 86_400)):
        _deliver(src, folder, k, str(k), parts=2)
        for name in os.listdir(os.path.join(folder, str(k))):
            at = os.path.getmtime(os.path.join(folder, str(k), name)) - age
            os.utime(os.path.join(folder, str(k), name), (at, at))
        stream_latest_upsert(spark, folder, CHARGES_SCHEMA, ["UNITID"], ["loaded_at"], table, ck)
    assert _bag(read_current(spark, table, CHARGES_COLUMNS)) == _bag(current_charges(src))
