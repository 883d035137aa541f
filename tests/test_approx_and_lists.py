"""Approximate answers stay within their stated bounds; list measures match plain Python."""

import json
import math
import os

from pyspark.sql import functions as F

from tabwright.plans import charges, directory, lists


def test_distinct_names_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    inst = spark.read.parquet(os.path.join(root, "institutions.parquet"))
    exact = {r.STABBR: r.n for r in inst.groupBy("STABBR").agg(
        F.count_distinct("INSTNM").alias("n")).collect()}
    est = {r.STABBR: r.est_names for r in directory.build_approx_distinct_names(inst).collect()}
    assert set(est) == set(exact)
    for s, n in exact.items():
        assert math.floor(n * 0.95) <= est[s] <= math.ceil(n * 1.05)


def test_quartiles_within_rank_bound(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    chg = spark.read.parquet(os.path.join(root, "charges.parquet"))
    long = charges.tuition_long_current(chg).where(F.col("tuition").isNotNull())
    values = {}
    for r in long.collect():
        values.setdefault(r.year, []).append(r.tuition)
    for r in charges.build_approx_quantiles(chg).collect():
        vals = sorted(values[r.year])
        n = len(vals)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        target = math.ceil(r.q * n)
        lo, hi = max(1, target - slack), min(n, target + slack)
        assert vals[lo - 1] <= r.value <= vals[hi - 1]


def _py_mean_or_zero(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(v, list):
        return None
    if any(isinstance(x, bool) or not (x is None or isinstance(x, (int, float))) for x in v):
        return None
    if not v:
        return (0, 0.0)
    if any(x is None for x in v):
        return (len(v), None)
    return (len(v), sum(v) / len(v))


def test_mean_or_zero_matches_python(spark, odd):
    samples = spark.read.parquet(os.path.join(odd, "list_samples.parquet"))
    got = {r.sample_id: (r.n, r.mean_or_zero) for r in lists.build_mean_or_zero(samples).collect()}
    want = {}
    for r in samples.select("sample_id", "items").collect():
        m = _py_mean_or_zero(r["items"])
        if m is not None:
            want[r.sample_id] = m
    assert set(got) == set(want)
    for k, (n, m) in want.items():
        assert got[k][0] == n
        assert (m is None and got[k][1] is None) or math.isclose(got[k][1], m, rel_tol=1e-12)


def test_element_types_on_odd_inputs(spark):
    # Made-up lists covering each JSON kind and invalid text.
    rows = [(1, '[1, 2.0, 1e3, "a", true, null, [1], {"a": 1}]'), (2, "[]"), (3, "[1,"),
            (4, None), (5, '{"a": 1}'), (6, '[-0, 12345678901234567890123]')]
    df = spark.createDataFrame(rows, "sample_id long, items string")
    got = {r.sample_id: r.types for r in lists.build_element_types(df).collect()}
    assert got == {1: ["int", "float", "float", "str", "bool", "null", "list", "dict"],
                   2: [], 3: None, 4: None, 5: None, 6: ["int", "int"]}


def test_objects_may_repeat_a_key(spark):
    # Made-up lists: repeated keys at any depth, strings that look like markup, and broken texts beside them.
    rows = {'[{"a":1,"a":2},3]': ["dict", "int"], '[[{"k":{"b":0,"b":[]}}], {}, [{}], "{:", 2.0, 1E2, null, {"\\"a" : 1, "\\"a":true}]':
            ["list", "dict", "list", "str", "float", "float", "null", "dict"], '{"a":1,"a":2}': None, '[{"a":1,"a":2}': None,
            '[{"a":1,"a"}]': None, '[{"a":1,"a":"\\q"}]': None, '[{"a":1,"a":2},,3]': None, '[{"a":1,"a":2}] "b":': None,
            "[{'a':1,'a':2}]": None, "[1] 2": None, "[1],[2]": None, "[1]],[[2]": None, '[1],"b":2': None, " [1] ": ["int"], "": None, '[{"a":1,"a":"' + "x" * 200_000 + '"}, "' + '\\n' * 50_000 + '"]': ["dict", "str"]}
    df = spark.createDataFrame(list(enumerate(rows)), "sample_id long, items string")
    got = {r.sample_id: r.types for r in lists.build_element_types(df).collect()}
    assert got == dict(enumerate(rows.values()))
