"""Lineage cuts, stage removal and spreading narrow scans over the cores."""

import os

from tabwright.runtime import _STAGES, cut_lineage, release, spread_for_python


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_cut_lineage_keeps_rows_and_release_removes_only_its_folder(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS k")
    cut = cut_lineage(df)
    path = _local(_STAGES[id(cut)][1])
    assert os.path.isdir(path)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    release(df)  # not a cut: nothing happens
    assert os.path.isdir(path)
    release(cut)
    assert not os.path.exists(path)
    release(cut)  # a second release is a no-op


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 500, numPartitions=1)
    assert spread_for_python(narrow, "id").rdd.getNumPartitions() >= cores
    wide = spark.range(0, 500, numPartitions=cores + 3)
    assert spread_for_python(wide, "id").rdd.getNumPartitions() == cores + 3
    assert sorted(r.id for r in spread_for_python(narrow, "id").collect()) == list(range(500))
