"""Tables by position: slices of written listings, several slices in one pass, filter funnels."""

from pyspark.sql import functions as F
import pytest

from tabwright.operators.filters import filter_expression, filter_funnel
from tabwright.operators.slices import Slice, take_slices
from tabwright.plans import listing
from tabwright.sinks.listing import read_cell, read_slice, write_listing
from tabwright.sources.grid import grid


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("listing") / "t")
    rows = spark.range(5000).select((F.col("id") * 3).alias("k"), F.concat(F.lit("name "), "id").alias("name"))
    write_listing(rows.repartition(11), ["k"], path, rows_per_file=100)
    return path


@pytest.mark.parametrize("start,stop", [(0, None), (0, 7), (99, 101), (4321, 4330), (4990, 9000), (2500, None), (6000, 6010), (5, 5)])
def test_slices_hold_the_rows_at_their_positions(spark, written, start, stop):
    got = read_slice(spark, written, start, stop).orderBy("position").collect()
    assert [(r.position, r.k, r.name) for r in got] == [(i, 3 * i, f"name {i}") for i in range(5000)[start:stop]]


def test_a_far_slice_opens_few_files(spark, written):
    assert len(read_slice(spark, written).inputFiles()) >= 50
    assert len(read_slice(spark, written, 4321, 4330).select("k").inputFiles()) <= 3  # rows and index


def test_single_cells(spark, written):
    assert read_cell(spark, written, 4321, 1).collect() == [("name 4321",)]
    assert read_cell(spark, written, 5000, 1).count() == 0


def test_an_empty_listing(spark, tmp_path):
    write_listing(spark.range(0), ["id"], str(tmp_path / "t"))
    assert read_slice(spark, str(tmp_path / "t")).count() == read_slice(spark, str(tmp_path / "t"), 3, 9).count() == 0


def test_pages_of_the_directory_are_full(spark, small, tmp_path):
    path = str(tmp_path / "t")
    listing.write_directory_listing(spark.read.parquet(f"{small}/institutions.parquet"), path, rows_per_file=64)
    whole = listing.directory_pages(spark, path).orderBy("position").collect()
    assert listing.directory_pages(spark, path, 2, 3).orderBy("position").collect() == whole[100:200]


def test_slices_of_a_grid(spark):
    numbered = grid(spark, 10, 10).withColumn("r", F.col("A")).withColumn("id", F.col("A") + 100)
    slices = [Slice("rows", 1, 3, columns=slice(2)), Slice("stride", step=4, columns=slice(2, 8, 5)), Slice("cell", 6, 7, columns=slice(4, 5)),
              Slice("label", from_label=108, columns=slice(1)), Slice("outside", 10)]
    got = take_slices(numbered, slices, list("ABCDEFGHIJ"), "r", "id").collect()
    assert sorted((r.slice, r.r, r.column_name, r.id, r.value) for r in got) == [
        ("cell", 6, "E", 106, 46), ("label", 8, "A", 108, 8), ("label", 9, "A", 109, 9),
        ("rows", 1, "A", 101, 1), ("rows", 1, "B", 101, 11), ("rows", 2, "A", 102, 2), ("rows", 2, "B", 102, 12),
        *(("stride", r, c, 100 + r, v + r) for r in (0, 4, 8) for c, v in (("C", 20), ("H", 70)))]


def test_filter_chain_and_its_funnel(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, None), ("a", 2, 5), ("b", None, 5), (None, 1, 1)], "g string, x int, y int")
    chain = ["x = 1", "y > 2"]
    assert filter_expression(df, *chain).collect() == [("a", 1, 5)]
    assert filter_expression(df).count() == 5
    got = {(r.g, r.step): (r.predicate, r.remaining) for r in filter_funnel(df, "g", chain).collect()}
    assert got == {(g, s): ([None, *chain][s], n) for g, left in {"a": (3, 2, 1), "b": (1, 0, 0), None: (1, 1, 0)}.items()
                   for s, n in enumerate(left)}


def test_openings_and_closings_over_gaps(spark):
    rows = [(1, 2021, 1, "co"), (1, 2022, 1, "CO"), (1, 2022, 2, "UT"), (2, 2021, 1, "CO"), (2, 2023, 1, "CO"), (3, 2023, 1, "NV"),
            (3, 2023, 1, "NV")]
    got = listing.build_openings_closings(spark.createDataFrame(rows, "UNITID long, survey_year long, loaded_at long, STABBR string"))
    assert sorted(map(tuple, got.collect())) == [
        ("CO", 2022, 0, 0, 1), ("CO", 2023, 1, 1, 0), ("NV", 2023, 1, 1, 0), ("UT", 2022, 1, 0, 0), ("UT", 2023, 0, 0, 1)]
