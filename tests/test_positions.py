"""Positional operators on a generated grid; results do not depend on partitioning."""

from pyspark.sql import functions as F

from tabwright.operators import columns as cols
from tabwright.operators import ordering
from tabwright.sources.grid import column_letters, grid


def test_grid_cells(spark):
    g = grid(spark, 10, 10)
    assert g.columns == list("ABCDEFGHIJ")
    row6 = g.where(F.col("A") == 6).first()
    assert row6["E"] == 46


def test_slice_stride_select_and_cell(spark):
    g = grid(spark, 10, 10).repartition(7)
    assert [r.A for r in ordering.slice_rows(g, 1, 8, ["A"]).collect()] == [1, 2, 3, 4, 5, 6, 7]
    even = ordering.stride_rows(g, 2, ["A"]).select("C", "H").orderBy("C").collect()
    assert [tuple(r) for r in even] == [(20, 70), (22, 72), (24, 74), (26, 76), (28, 78)]
    assert cols.select_by_position(g, 3).columns == ["A", "D", "G", "J"]
    assert ordering.cell_at(g, 6, 4, ["A"]).first()[0] == 46
    assert [r.A for r in ordering.slice_by_label(g, "A", 8).orderBy("A").collect()] == [8, 9]
    assert [r.A for r in ordering.head(g, ["A"], 3).collect()] == [0, 1, 2]


def test_row_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("k", F.rand(3)).repartition(13)
    pos = ordering.with_row_position(df, ["k"], "pos", partitions=9)
    rows = pos.orderBy("k").select("pos").collect()
    assert [r.pos for r in rows] == list(range(5000))


def test_column_letters():
    assert column_letters(28)[-3:] == ["Z", "AA", "AB"]


def test_positions_are_exact_on_many_rows(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.hex("id").alias("more"))
    found = ordering.with_row_position(rows, ["k"], partitions=40)
    assert found.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()[:] == (
        1_000_000, 0, 999_999)
