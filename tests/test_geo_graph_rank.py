"""Nearest neighbours, connected components and skew-safe ranks against brute force."""

import math
import os
import random

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from tabwright.operators.graph import components_by_shared_keys
from tabwright.operators.neighbours import _located, _near_pairs, _searched_tiles, _thinned, _tile, nearest_neighbours
from tabwright.operators.ranking import rank_desc_within
from tabwright.plans import directory, geography
from tabwright.plans.current import current_directory


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_neighbours_match_brute_force(spark):
    rnd = random.Random(5)
    pts = []
    for i in range(300):  # a dense cluster, a sparse spread, the date line and a pole
        if i < 150:
            pts.append((i, 39.7 + rnd.random() * 0.01, -105.0 + rnd.random() * 0.01))
        elif i < 250:
            pts.append((i, rnd.uniform(-60, 70), rnd.uniform(-180, 180)))
        elif i < 290:
            pts.append((i, rnd.uniform(-5, 5), rnd.choice([-179.99, 179.99]) + rnd.uniform(-0.5, 0.5)))
        else:
            pts.append((i, 89.9, rnd.uniform(-180, 180)))
    pts.append((300, pts[0][1], pts[0][2]))  # a coincident point
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = {(r.id, r.rank): (r.peer_id, r.distance_km)
           for r in nearest_neighbours(df, 5).collect()}
    for pid, lat, lon in pts:
        others = sorted((_hav((lat, lon), (q[1], q[2])), q[0]) for q in pts if q[0] != pid)[:5]
        for rank, (d, qid) in enumerate(others, start=1):
            peer, dist = got[(pid, rank)]
            assert math.isclose(dist, d, rel_tol=1e-9, abs_tol=1e-9)
            assert peer == qid or math.isclose(_hav((lat, lon), (pts[peer][1], pts[peer][2])), d,
                                               rel_tol=1e-12, abs_tol=1e-12)
    assert len(got) == 5 * len(pts)


def test_nearest_neighbours_with_a_hot_location(spark):
    rnd = random.Random(9)
    # A third of the points stacked on one spot, some near it, the rest spread out.
    pts = [(i, 40.0, -100.0) for i in range(0, 300, 3)]
    pts += [(i, 40.0 + rnd.uniform(-0.05, 0.05), -100.0 + rnd.uniform(-0.05, 0.05))
            for i in range(1, 300, 3)]
    pts += [(i, rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(2, 300, 3)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = sorted((r.id, r.rank, r.peer_id) for r in nearest_neighbours(df, 4).collect())
    by_id = {p[0]: p for p in pts}
    want = []
    for pid, lat, lon in pts:
        others = sorted((_hav((lat, lon), (q[1], q[2])), q[0]) for q in pts if q[0] != pid)[:4]
        want += [(pid, rank, qid) for rank, (_, qid) in enumerate(others, start=1)]
    assert len(got) == len(want)
    for (a, b) in zip(got, sorted(want)):
        assert a[:2] == b[:2]
        if a[2] != b[2]:  # only equal distances may pick a different peer
            p = by_id[a[0]]
            assert math.isclose(_hav(p[1:], by_id[a[2]][1:]), _hav(p[1:], by_id[b[2]][1:]),
                                rel_tol=1e-12, abs_tol=1e-12)


def test_nearest_neighbours_in_a_dense_cluster(spark):
    # 2,000 different points within some ten metres, and a few around the world.
    import random
    pick = random.Random(6)
    pts = [(i, 40 + pick.random() * 1e-4, -105 + pick.random() * 1e-4) for i in range(2000)]
    pts += [(3000, 40.01, -105.0), (3001, -40.0, 179.99), (3002, -40.0, -179.99), (3003, 89.9, 10.0)]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(pts, "id long, lat double, lon double"), 3, most=16).collect():
        got.setdefault(r.id, {})[r.rank] = r.peer_id

    def km(a, b):
        la, lb, d = math.radians(a[1]), math.radians(b[1]), math.radians(b[2] - a[2])
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(d / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    for p in pts[::97] + pts[-4:]:
        want = [q[0] for q in sorted((q for q in pts if q is not p), key=lambda q: (km(p, q), q[0]))[:3]]
        assert [got[p[0]][i] for i in (1, 2, 3)] == want
    assert len(got) == len(pts)


def test_nearest_neighbours_move_few_rows_per_point(spark):
    rng = random.Random(5)
    pts = [(i, rng.uniform(0, 8), rng.uniform(172, 180)) for i in range(600)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double").coalesce(1)
    searching = _located(df.selectExpr("*", "3 AS level", "2 AS r", "true AS filled"), 8.0)
    assert _searched_tiles(searching).groupBy("id").count().agg(F.max("count")).first()[0] == 4
    offered = searching.select(F.col("id").alias("peer_id"), F.col("lat").alias("plat"), F.col("lon").alias("plon"), "level",
                               F.col("acy").alias("cy"), F.col("acx").alias("cx"), _tile(F.col("acy")).alias("ty"),
                               _tile(F.col("acx")).alias("tx"))
    pairs = _near_pairs(searching, offered, 6371.0)
    left = _thinned(pairs, 5).count()
    assert 5 * 600 <= left <= 25 * 600 < pairs.count()


def test_nearest_neighbours_with_few_points(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, 10.0)], "id long, lat double, lon double")
    assert sorted((r.id, r.rank, r.peer_id) for r in nearest_neighbours(df, 5).collect()) == \
        [(1, 1, 2), (2, 1, 1)]


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    members = [(n, f"k{rnd.randrange(120)}") for n in range(400)]
    members += [(n, "hot") for n in range(0, 400, 7)]  # one key shared by many nodes
    members += [(n, None) for n in range(400, 410)]  # nodes with no key stay alone
    df = spark.createDataFrame(members, "node long, key string")
    got = {r.node: r.component for r in components_by_shared_keys(df).collect()}
    by_key = {}
    for n, k in members:
        if k is not None:
            by_key.setdefault(k, []).append(n)
    pairs = [(ns[0], m) for ns in by_key.values() for m in ns[1:]]
    want = _union_find(pairs, {n for n, _ in members})
    assert got == want


def test_families_match_union_find(spark, small):
    inst = spark.read.parquet(os.path.join(small, "institutions.parquet"))
    fam = {r.UNITID: (r.family_id, r.family_size) for r in geography.build_families(inst).collect()}
    keys = directory.current_name_keys(inst).collect()
    by_key = {}
    for r in keys:
        by_key.setdefault(("n", r.name_key), []).append(r.UNITID)
        if r.host:
            by_key.setdefault(("h", r.host), []).append(r.UNITID)
    pairs = [(ns[0], m) for ns in by_key.values() for m in ns[1:]]
    want = _union_find(pairs, {r.UNITID for r in keys})
    sizes = pd.Series(list(want.values())).value_counts().to_dict()
    assert fam == {n: (c, sizes[c]) for n, c in want.items()}


def test_rank_within_hot_group_matches_sql_rank(spark):
    rnd = random.Random(3)
    rows = [("HOT", float(rnd.randrange(200))) for _ in range(3000)]
    rows += [(f"g{i % 7}", float(rnd.randrange(50))) for i in range(500)]
    rows += [("one", 5.0), ("null", None)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("id", F.monotonically_increasing_id())
    got = rank_desc_within(df, "g", "v", "r", "n", buckets=8).select("g", "v", "r", "n").collect()
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    want = duckdb.sql("SELECT g, v, rank() OVER (PARTITION BY g ORDER BY v DESC) AS r, "
                      "count(*) OVER (PARTITION BY g) AS n FROM pdf WHERE v IS NOT NULL").fetchall()
    assert sorted(map(tuple, got)) == sorted(want)


def test_geo_clusters_cover_every_located_institution(spark, small):
    inst = spark.read.parquet(os.path.join(small, "institutions.parquet"))
    out = geography.build_geo_clusters(inst, k=5)
    located = current_directory(inst).where(F.col("LATITUDE").isNotNull()
                                            & F.col("LONGITUD").isNotNull())
    assert out.count() == located.count()
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("cluster_size").alias("s"))
    assert all(r.n == r.s for r in sizes.collect())


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(700).selectExpr("id as node", "explode(array(id, id + 1)) as key")
    assert {r.component for r in components_by_shared_keys(chain).collect()} == {0}
