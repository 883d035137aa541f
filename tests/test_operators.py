"""Operator semantics: missing values, ties, order, reshaping, on small built inputs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabwright.functions.scalar import (band, format_thousands, map_values, percent_change,
                                        )
from tabwright.operators import aggregate as agg
from tabwright.operators import columns as cols
from tabwright.operators import filters, joins, ordering, reshape, windows

PANEL = [(1, "Alder", 100.0, 110.0, 150.0), (2, "Birch", 200.0, None, 250.0),
         (3, "Cedar", None, 300.0, 330.0), (4, "Dogwood", 0.0, 10.0, 20.0),
         (5, "Elm", 300.0, 280.0, 150.0)]
PANEL_SCHEMA = "id long, name string, `Cost 2021` double, `Cost 2022` double, `Cost 2023` double"


@pytest.fixture
def panel(spark):
    return spark.createDataFrame(PANEL, PANEL_SCHEMA)


def _long(panel):
    wide = cols.select_by_prefix(panel, ["id", "name"], "Cost ")
    long = reshape.melt(wide, ["id", "name"], [c for c in wide.columns if c.startswith("Cost ")],
                        "year", "cost")
    return long.withColumn("year", F.replace("year", F.lit("Cost "), F.lit("")))


def test_melt_keeps_missing_values(panel):
    long = _long(panel)
    assert long.count() == 15
    assert long.where(F.col("cost").isNull()).count() == 2


def test_yearly_means(panel):
    means = {r.year: r.m for r in agg.group_mean(_long(panel), ["year"], "cost", "m").collect()}
    assert means == {"2021": 150.0, "2022": 175.0, "2023": 180.0}


def test_period_change_and_ties(panel):
    change = reshape.period_change(_long(panel), "name", "year", "cost")
    rows = {r.name: (r.abs_change, r.pct_change) for r in change.collect()}
    assert rows == {"Alder": (50.0, 50.0), "Birch": (50.0, 25.0), "Dogwood": (20.0, None),
                    "Elm": (-150.0, -50.0)}
    top = ordering.top_k(change, "abs_change", 1, ["name"]).collect()
    assert top[0].name == "Alder"
    ext = {(r.measure, r.stat): (r["name"], r.value)
           for r in agg.extremes(change, "name", ["abs_change", "pct_change"]).collect()}
    assert ext[("abs_change", "max")] == ("Alder", 50.0)
    assert ext[("pct_change", "min")] == ("Elm", -50.0)


def test_period_change_ends_come_from_whole_table(spark):
    # Every value of the last period is missing: no entity has both ends.
    df = spark.createDataFrame([("a", "1", 1.0), ("a", "2", None), ("b", "1", 2.0)],
                               "e string, p string, v double")
    assert reshape.period_change(df, "e", "p", "v").count() == 0


def test_mean_is_taken_before_peers_are_chosen(panel):
    long = _long(panel)
    joined = joins.diff_from_group_mean(long, "year", "cost", "m", "diff")
    peers = panel.where(F.col("id").isin(1, 2)).select("id")
    kept = joins.semi_join(joined, peers, "id")
    alder = kept.where((F.col("name") == "Alder") & (F.col("year") == "2023")).first()
    assert alder["diff"] == -30.0


def test_nan_is_missing_in_means(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "x double")
    assert agg.column_mean(df, "x").first()[0] == 2.0


def test_flag_missing_is_false(spark):
    df = spark.createDataFrame([(0,), (2,), (None,)], "pets long")
    got = [r.f for r in filters.flag_column(df, "f", "pets", "<", 1).orderBy(
        F.col("pets").asc_nulls_last()).collect()]
    assert got == [True, False, False]


def test_arg_max_skips_nulls_and_takes_smallest_tie(spark):
    df = spark.createDataFrame([(0, None), (1, 5), (2, 5)], "k long, v long")
    assert ordering.argmax_row(df, "v", ["k"]).first().k == 1
    assert ordering.argmin_row(df, "v", ["k"]).first().k == 1
    empty = df.where(F.col("v").isNull())
    assert ordering.argmax_row(empty, "v", ["k"]).count() == 0


def test_value_counts_drop_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "c string")
    assert [tuple(r) for r in agg.value_counts(df, "c").collect()] == [("a", 2)]


def test_null_keys_match_only_when_asked(spark):
    left = spark.createDataFrame([(None, 1), ("k", 2)], "key string, l long")
    right = spark.createDataFrame([(None, 10), ("k", 20)], "key string, r long")
    both = {r.l: r.r for r in joins.left_join(left, right, ["key"]).collect()}
    assert both == {1: 10, 2: 20}
    sql = {r.l: r.r for r in joins.left_join(left, right, ["key"], match_nulls=False).collect()}
    assert sql == {1: None, 2: 20}
    assert joins.semi_join(left, right, "key").count() == 1


def test_bottom_k_sorts_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, 3), (3, 1)], "k long, v long")
    assert [r.v for r in ordering.bottom_k(df, "v", 2, ["k"]).collect()] == [1, 3]


def test_empty_sum_and_mean_or_zero(spark):
    empty = spark.createDataFrame([], "x long")
    assert agg.column_sum(empty, "x").first()[0] == 0
    assert agg.mean_or_zero(empty, "x").first()[0] == 0.0
    one_missing = spark.createDataFrame([(1,), (None,)], "x long")
    assert agg.mean_or_zero(one_missing, "x").first()[0] is None
    five = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 44]], "x long")
    assert agg.mean_or_zero(five, "x").first()[0] == 10.8


def test_pivot_rejects_repeated_pairs(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 2.0)], "i string, c string, v double")
    with pytest.raises(Exception):
        reshape.pivot(df, ["i"], "c", "v", ["x"]).collect()


def test_melt_then_pivot_round_trip(panel):
    long = _long(panel)
    wide = reshape.pivot(long, ["id", "name"], "year", "cost", ["2021", "2022", "2023"])
    back = wide.toDF("id", "name", "Cost 2021", "Cost 2022", "Cost 2023")
    assert sorted(map(tuple, back.collect())) == sorted(PANEL)


def test_strict_and_lenient_casts(spark):
    df = spark.createDataFrame([("abc", None)], "a string, b string")
    with pytest.raises(PySparkException):
        cols.cast_columns(df, {"a": "double"}).collect()
    assert cols.cast_columns(df, {"a": "double"}, lenient=True).first().a is None
    assert cols.cast_columns(df, {"b": "boolean"}).first().b is None


def test_dedupe_columns_keeps_first(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, `x.y` long, b long").toDF("a", "x.y", "a")
    out = cols.dedupe_columns(df)
    assert out.columns == ["a", "x.y"]
    assert tuple(out.first()) == (1, 2)


def test_drop_unknown_column_is_an_error(panel):
    with pytest.raises(ValueError):
        cols.drop_columns(panel, ["nope"])


def test_rename_positional_keeps_labels_in_metadata(panel):
    out = cols.rename_positional(panel, ["i", "n", "a", "b", "c"], {"a": "Cost in 2021"})
    assert out.schema["a"].metadata == {"label": "Cost in 2021"}


def test_insert_column_position(panel):
    out = cols.insert_column(panel, 2, "double_id", F.col("id") * 2)
    assert out.columns[:3] == ["id", "name", "double_id"]


def test_format_thousands_rounds_half_even(spark):
    df = spark.createDataFrame([(2500.0,), (3500.0,), (None,)], "x double")
    got = [r[0] for r in df.select(format_thousands(F.col("x"))).collect()]
    assert got == ["$2K", "$4K", None]


def test_percent_change_zero_start_is_null(spark):
    df = spark.createDataFrame([(0.0, 5.0), (4.0, 5.0)], "a double, b double")
    got = [r[0] for r in df.select(percent_change(F.col("a"), F.col("b"))).collect()]
    assert got == [None, 25.0]


def test_map_values_unmapped_is_null(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("Maybe",), (None,)], "s string")
    got = [r[0] for r in df.select(map_values(F.col("s"), {"Yes": True, "No": False})).collect()]
    assert got == [True, False, None, None]


def test_band_edges_are_inclusive_and_monotone(spark):
    edges, labels = [0, 2500, 30000], ["Mild", "Medium", "Hot"]
    df = spark.createDataFrame([(-1.0,), (0.0,), (2499.0,), (2500.0,), (1e9,), (None,)], "v double")
    got = [r[0] for r in df.select(band(F.col("v"), edges, labels)).collect()]
    assert got == [None, "Mild", "Mild", "Medium", "Hot", None]


def test_latest_per_group_breaks_ties(spark):
    df = spark.createDataFrame([(1, 2021, 5), (1, 2022, 7), (1, 2022, 6), (2, 2021, 1)],
                               "k long, y long, t long")
    got = sorted(map(tuple, windows.latest_per_group(df, ["k"], ["y"], ["t"]).collect()))
    assert got == [(1, 2022, 6), (2, 2021, 1)]


def test_column_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "a long, b string")
    got = [tuple(r) for r in agg.column_profile(df).orderBy("position").collect()]
    assert got == [(1, "a", "bigint", 2, 2), (2, "b", "string", 2, 1)]


def test_count_true(spark):
    df = spark.createDataFrame([(True,), (False,), (None,), (True,)], "b boolean")
    assert agg.count_true(df, "b").first()[0] == 2


def test_attach_by_position_checks_counts(spark):
    bodies = spark.createDataFrame([(1, 3), (1, 1), (2, 1)], "page long, idx long")
    labels = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (2, 1, "z"), (2, 2, "w")],
                                   "page long, pos long, t string")
    no_rows = spark.createDataFrame([(3, 1, "x")], "page long, pos long, t string")
    for wrong, page in ((labels, 2), (no_rows, 3)):
        with pytest.raises(Exception, match=f"counts differ for group {page}"):
            joins.attach_by_position(bodies, wrong, "page", "idx", "pos", "t").collect()
    ok = labels.where("page = 1").union(no_rows.selectExpr("cast(null as long)", "pos", "t"))
    got = sorted(map(tuple, joins.attach_by_position(bodies, ok, "page", "idx", "pos", "t")
                     .select("page", "idx", "t").collect()))
    assert got == [(1, 1, "x"), (1, 3, "y")]


def test_value_counts_rank_over_many_values(spark):
    rows = [(f"v{i % 997}",) for i in range(20000)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "c string").repartition(7)
    got = [tuple(r) for r in agg.value_counts(df, "c", "n", "rank").orderBy("rank").collect()]
    counts = {}
    for (v,) in rows:
        if v is not None:
            counts[v] = counts.get(v, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert got == [(v, n, i) for i, (v, n) in enumerate(want, start=1)]


def test_ratios_to_a_baseline_row(spark):
    from tabwright.operators.baseline import ratio_range, ratio_to_baseline
    df = spark.createDataFrame([(1, "base", 2.0, 4.0), (2, "x", 6.0, 9.0), (3, "base", 100.0, 100.0),
                                (4, "y", None, 8.0)], "id int, name string, lo double, hi double")
    is_base = F.col("name") == "base"
    out = ratio_range(ratio_to_baseline(df, F.col("hi"), is_base, ["id"], "r"),
                      F.col("lo"), F.col("hi"), is_base, ["id"])
    got = {r.id: (r.r, r.ratio_low, r.ratio_high) for r in out.collect()}
    assert got[2] == (2.25, 1.5, 4.5)
    assert got[4] == (2.0, None, 4.0)
    none = ratio_to_baseline(df, F.col("hi"), F.col("name") == "absent", ["id"], "r")
    assert [r.r for r in none.collect()] == [None] * 4


def test_melt_takes_the_widest_type(spark):
    df = spark.createDataFrame([(1, 2, 1.5)], "id long, a int, b double")
    assert sorted(r.value for r in reshape.melt(df, ["id"], ["a", "b"]).collect()) == [1.5, 2.0]


def test_melt_keeps_values_of_unlike_types(spark):
    df = spark.createDataFrame([(1, 7, "abc", [1, 2]), (2, None, None, None)], "`the id` long, `a.b` int, t string, l array<int>")
    long = reshape.melt(df, ["the id"], ["a.b", "t", "l"]).select(
        "the id", "variable", F.schema_of_variant("value").alias("kind"), F.to_json("value").alias("v"))
    assert sorted(map(tuple, long.where("v is not null").collect())) == [
        (1, "a.b", "BIGINT", "7"), (1, "l", "ARRAY<BIGINT>", "[1,2]"), (1, "t", "STRING", '"abc"')]
    assert long.count() == 6
