"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector, turned by a random rotation, is hashed to the nearest of the
signed coordinate axes (Andoni et al., 2015).  Several rotations in a row give
a longer hash with smaller buckets, and several hashes give several tables; a
query looks into the buckets of its nearest axes in each, and all it meets
there is ranked by the exact cosine.

How long the hashes are, how many tables there are and how many axes a query
looks at is measured: a sample of rows is compared with all, and the cheapest
setting that finds its neighbours is taken.  Clustered vectors need ever smaller
shares of a growing table; vectors without any structure need most of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value
from tabwright.io import read_table
from tabwright.runtime import cut_lineage


#: Rows compared with all others to choose the setting.
SAMPLE = 100
MOST_TABLES = 8


class Setting(NamedTuple):
    """``rotations`` in a hash, ``tables``, and the ``share`` of all axes that a query looks at in each rotation."""

    rotations: int
    tables: int
    share: float

    @property
    def compared(self) -> float:
        """The share of all rows that a query is compared with, in evenly filled buckets."""
        return self.tables * self.share ** self.rotations


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, table: int, rotation: int, share: float = 0.0) -> np.ndarray:
    """That share of the signed axes, and at least one, nearest to each vector after a rotation, nearest first."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), size))
    x[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, rotation])
    for _ in range(3):
        x = hadamard(x * signs.choice([-1.0, 1.0], size))
    both = np.concatenate([x, -x], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :max(1, math.ceil(share * 2 * size))]


def cheapest_setting(pairs: list[tuple[np.ndarray, np.ndarray]], most_rotations: int, recall: float) -> Setting:
    """The setting that finds so many of the given (vector, neighbour) pairs with the fewest comparisons."""
    if not pairs:
        return Setting(1, 1, 1.0)
    # The share of axes at which each pair meets, by rotation, table and pair.
    meet = np.zeros((most_rotations, MOST_TABLES, len(pairs)))
    lengths = np.array([len(v) for v, _ in pairs])
    for length in np.unique(lengths):
        of_length = np.flatnonzero(lengths == length)
        v, near = (np.stack([pairs[i][side] for i in of_length]) for side in (0, 1))
        for rotation, table in np.ndindex(most_rotations, MOST_TABLES):
            order = nearest_axes(v, table, rotation, 1.0)
            place = np.argmax(order == nearest_axes(near, table, rotation), axis=1)
            meet[rotation, table, of_length] = (place + 1) / order.shape[1]
    settings = []
    for rotations, tables in np.ndindex(most_rotations, MOST_TABLES):
        found_at = meet[:rotations + 1].max(axis=0)[:tables + 1].min(axis=0)
        share = np.sort(found_at)[math.ceil(recall * len(pairs)) - 1]
        settings.append(Setting(rotations + 1, tables + 1, float(share)))
    return min(settings, key=lambda s: (s.compared, s.tables))


def nearest_by_cosine(vectors: DataFrame, is_query: str, k: int = 5, recall: float = 0.95,
                      block_rows: int = 8192, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found rows for every row that the SQL condition ``is_query`` selects.

    Every row is indexed.  ``recall`` is the share of true neighbours to find, as
    measured on a sample of ``SAMPLE`` rows.  Buckets are compared in blocks of about
    ``block_rows`` rows and as many queries, so a crowded bucket is many tasks' work.
    Of rows with one and the same vector only the k + 1 smallest ids can be among the
    results, so no more are indexed.  A query that meets fewer than ``k`` rows
    is compared with all.

    Returns (query_id, rank, id, score): score is the cosine in double precision
    of the vectors as given, ranks go from 1, ties to the smaller id.  Vectors
    that are null or zero or hold a null or non-finite component take no part.
    Vectors are compared with those of their own length only.  Rows that repeat
    an id are one row.
    """
    v = F.col("v")
    valid = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                            F.expr(is_query).alias("asks"))
             .where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)))
    valid = valid.dropDuplicates(["id"])
    same = Window.partitionBy("v").orderBy("id")
    rows = cut_lineage(valid.withColumn("copy", F.row_number().over(same)).where(f"copy <= {k + 1}").drop("asks"))
    setting, routed = _measured_setting(rows, k, recall, block_rows)
    queries = valid.where("asks").select("id", "v")
    index = cut_lineage(_hashed(rows, setting._replace(share=0.0), routed))
    found = cut_lineage(_search(index, _hashed(queries, setting, routed), k, block_rows, setting, routed))
    enough = found.groupBy("query_id").count().where(f"count >= {k}")
    short = queries.join(enough, queries["id"] == enough["query_id"], "left_anti")
    if not short.isEmpty():
        found = found.union(_search(_in_one_bucket(rows), _in_one_bucket(short), k, block_rows)).distinct()
    return _best(found, k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}")


def _measured_setting(rows: DataFrame, k: int, recall: float, block_rows: int) -> tuple[Setting, int]:
    """The cheapest setting for a sample of different vectors, and how many of its rotations name a bucket.

    The other rotations are looked at inside the bucket, so that a query is not sent to more places than it saves.
    """
    sample = cut_lineage(rows.where("copy = 1").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "v"))
    near = _best(_search(_in_one_bucket(rows), _in_one_bucket(sample), k, block_rows), k)
    pairs = (near.join(F.broadcast(sample.select(F.col("id").alias("query_id"), F.col("v").alias("asked"))), "query_id")
             .join(rows.select("id", "v"), "id").select("asked", "v").collect())
    n, length = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(2))).first()
    axes = 2 << max(1, (length - 1).bit_length())
    most_rotations = 1 + int(math.log(max(n, 1), axes))
    setting = cheapest_setting([(_unit(np.array([p["asked"]]))[0], _unit(np.array([p["v"]]))[0]) for p in pairs],
                               most_rotations, recall)
    places = [math.ceil(setting.share * axes) ** r * max(1.0, n / (axes ** r * block_rows))
              for r in range(1, setting.rotations + 1)]
    return setting, 1 + int(np.argmin(places))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _in_one_bucket(rows: DataFrame) -> DataFrame:
    return rows.select("id", "v", F.size("v").alias("size"), F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket"))


def _hashed(rows: DataFrame, setting: Setting, routed: int) -> DataFrame:
    """Each row once for every table and each bucket that the share of axes leads to."""
    def hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                x = _unit(np.stack(part["v"].to_numpy()))
                for table in range(setting.tables):
                    buckets = np.zeros((len(part), 1), dtype=np.int64)
                    for rotation in range(routed):
                        axes = nearest_axes(x, table, rotation, setting.share)
                        buckets = (buckets[:, :, None] * (4 * size) + axes[:, None, :]).reshape(len(part), -1)
                    for bucket in buckets.T:
                        yield pd.DataFrame({"id": part["id"], "v": part["v"], "size": size, "table": table, "bucket": bucket})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "v").mapInPandas(hash_rows, f"id {kind}, v array<double>, size int, table int, bucket long")


def _search(index: DataFrame, queries: DataFrame, k: int, block_rows: int,
            setting: Setting = Setting(0, 1, 1.0), routed: int = 0) -> DataFrame:
    """The best ``k`` rows of each block for each of its queries: (query_id, id, score), without repeats.

    Rotations of the setting after the ``routed`` ones narrow the rows of a block for each query.
    """
    queries = cut_lineage(queries)
    largest = [max(1, -(-(t.groupBy("size", "table", "bucket").count().agg(F.max("count")).first()[0] or 1) // block_rows))
               for t in (index, queries)]
    # Every block of rows meets every block of queries of the same bucket.
    rows_in = index.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(largest[0])).cast("int")).withColumn(
        "ask", F.explode(F.sequence(F.lit(0), F.lit(largest[1] - 1))))
    asked = queries.withColumn("ask", F.pmod(F.xxhash64("id"), F.lit(largest[1])).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(largest[0] - 1))))

    def rank(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asking):
            x, ids, table = np.stack(rows["v"].to_numpy()), rows["id"].to_numpy(), int(rows["table"].iloc[0])
            norms = np.linalg.norm(x, axis=1)
            inner = range(routed, setting.rotations)
            axis_of = [nearest_axes(_unit(x), table, r)[:, 0] for r in inner]
            looked_at = [nearest_axes(_unit(np.stack(asking["v"].to_numpy())), table, r, setting.share) for r in inner]
            for i, (query, v) in enumerate(zip(asking["id"], asking["v"])):
                met = ids != query
                for axis, looked in zip(axis_of, looked_at):
                    wanted = np.zeros(4 * x.shape[1], dtype=bool)
                    wanted[looked[i]] = True
                    met &= wanted[axis]
                met = np.flatnonzero(met)
                near = x[met] @ v / norms[met]
                # Sums in one order for all rows, so that equal vectors have equal scores.
                last = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                chosen = met[near >= last - 1e-9 * np.linalg.norm(v)]
                score = (x[chosen] * v).sum(axis=1) / (norms[chosen] * np.sqrt((v * v).sum()))
                order = np.lexsort((ids[chosen], -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "id": ids[chosen][order], "score": score[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys, kind = ["size", "table", "bucket", "part", "ask"], index.schema["id"].dataType.simpleString()
    return (rows_in.groupBy(*keys).cogroup(asked.groupBy(*keys))
            .applyInPandas(rank, f"query_id {kind}, id {kind}, score double")
            .groupBy("query_id", "id").agg(F.max("score").alias("score")))


def nearest_embeddings_query(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows for every fiftieth embedding."""
    return nearest_by_cosine(read_table(spark, root, "embeddings"), "vec_id % 50 = 0")


ship_by_value(__name__)
