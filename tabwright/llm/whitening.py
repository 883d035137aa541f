"""Whitening of embeddings: principal directions scaled to unit variance.

Tasks reduce centred vectors to small triangular matrices by blockwise QR, so the
covariance is never multiplied out and loses no digits.  The last triangle has the
singular values and directions of the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value
from tabwright.io import read_table
from tabwright.llm.bidiagonal import right_singular
from tabwright.runtime import cut_lineage

#: Vector entries are rounded down to multiples of one over this.
STEPS = 256
#: Triangles that one task merges.
MERGED = 64


def _by_length(batch: pa.RecordBatch, column: str = "x") -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row numbers, matrix) of the vectors of each length in a batch."""
    lists = batch.column(column)
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, values[np.repeat(lengths == length, lengths)].reshape(len(rows), length)


def _triangles(batches: Iterator[pa.RecordBatch], means: dict[int, np.ndarray] | None) -> Iterator[pa.RecordBatch]:
    """One triangular matrix per vector length, equal in norm and directions to all rows seen.

    ``means`` are taken off the vectors; without them the rows are triangles already.
    """
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, _, x in _by_length(batch):
            if means is None:
                size = int(round(length ** 0.5))
                length, x = size, x.reshape(-1, size)
            else:
                x = x - means[length]
            held[length] = np.linalg.qr(np.vstack([held.get(length, x[:0]), x]), mode="r")
    if held:
        whole = [np.vstack([r, np.zeros((n - len(r), n))]).ravel() for n, r in held.items()]
        yield pa.RecordBatch.from_arrays([pa.array(whole, pa.list_(pa.float64()))], ["x"])


def _square(batches: Iterator[pa.RecordBatch], fits: dict[int, dict]) -> Iterator[pa.RecordBatch]:
    """Sums of products of the whitened components, for each vector length."""
    for batch in batches:
        for length, _, x in _by_length(batch):
            white = (x - fits[length]["mean"]) @ fits[length]["scaled"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * white.shape[1] ** 2, pa.int32()), pa.array(np.arange(white.shape[1] ** 2), pa.int32()),
                 pa.array((white.T @ white).ravel())], ["length", "at", "product"])


def _exact_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - sum) ** 2 of each row; null where it does not fit 64 bits."""
    span = n * max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) + max(map(abs, sums))
    if len(sums) * span ** 2 < 2 ** 63:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [v if v < 2 ** 63 else None for v in exact]


def _apply(batches: Iterator[pa.RecordBatch], fits: dict[int, dict]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length, rows, x in _by_length(batch):
            fit = fits[length]
            count = len(fit["explained"])
            white = (x - fit["mean"]) @ fit["scaled"]
            many = np.repeat(np.arange(len(rows)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows[many])), pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                 pa.array([fit["n"]] * len(many), pa.int64()), pa.array(_exact_deviation(x, fit["n"], fit["sums"]), pa.int64()).take(pa.array(many)),
                 pa.array(white.ravel()), pa.array(np.tile(fit["explained"], len(rows)), pa.float64()),
                 pa.array([fit["error"]] * len(many), pa.float64())],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def stepped(vector: Column) -> Column:
    """Entries as whole numbers of steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def fit_whitening(vectors: DataFrame, components: int = 4) -> dict[int, dict]:
    """Means and scaled directions for each length of the vectors ``x``.

    Every distinct vector counts once, however often it is there.
    """
    distinct = cut_lineage(vectors.select("x").where(F.size("x") > 0).distinct())
    sums = distinct.select(F.size("x").alias("length"), F.posexplode("x").alias("at", "v")).groupBy("length", "at").agg(
        F.sum("v").alias("sum"), F.count("*").alias("n"))
    fits: dict[int, dict] = {}
    for row in sums.orderBy("length", "at").collect():  # one row per vector entry
        fits.setdefault(row["length"], {"n": row["n"], "sums": []})["sums"].append(row["sum"])
    for fit in fits.values():
        fit["mean"] = np.array(fit["sums"]) / fit["n"]
    means = {length: fit["mean"] for length, fit in fits.items()}
    triangles, left = distinct.mapInArrow(lambda b: _triangles(b, means), "x array<double>"), distinct.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // MERGED)
        triangles = triangles.repartition(left).mapInArrow(lambda b: _triangles(b, None), "x array<double>")
    for row in triangles.collect():
        r = np.reshape(row["x"], (int(round(len(row["x"]) ** 0.5)), -1))
        fit = fits[len(r)]
        squares, directions = right_singular(r, components)
        fit["scaled"] = directions / np.sqrt(squares / fit["n"])
        fit["explained"] = squares / (r ** 2).sum() if len(squares) else squares
    products = distinct.mapInArrow(lambda b: _square(b, fits), "length int, at int, product double").groupBy("length", "at").agg(
        F.sum("product").alias("product"))
    errors: dict[int, float] = {}
    for row in products.collect():  # components squared for each length
        count = len(fits[row["length"]]["explained"])
        wanted = float(row["at"] % (count + 1) == 0)
        errors[row["length"]] = max(errors.get(row["length"], 0.0), abs(row["product"] / fits[row["length"]]["n"] - wanted))
    for length, fit in fits.items():
        fit["error"] = errors.get(length)
    return fits


def whiten(embeddings: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's whitened coordinates, one row per component.

    Entries are first rounded down to steps.  Components are numbered from 1 by falling
    variance, over all distinct vectors; over these, the coordinates have variance 1 and
    no correlation.

    Returns (id, component, n, deviation, whitened, explained, identity_error): ``n`` distinct
    vectors; ``deviation`` the exact sum of squares of n * x - sum, null beyond 64 bits;
    ``explained`` the component's share of all variance; ``identity_error`` the largest
    difference between the coordinates' covariance and the identity, measured over the vectors.

    Vectors that are null, or hold a null or non-finite entry, take no part.  Vectors of
    another length are whitened among their own.  Repeated rows each get their coordinates.
    Directions without variance give no rows, so equal vectors or an empty table give none.
    """
    usable = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(usable).select(F.col(id_col).alias("id"), stepped(F.col(vector_col)).alias("x"))
    fits = fit_whitening(rows, components)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.where(F.size("x") > 0).mapInArrow(
        lambda b: _apply(b, fits), f"id {kind}, component int, n long, deviation long, whitened double, explained double, "
                                   "identity_error double").withColumnRenamed("id", id_col)


def whitened_embeddings_query(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of all embeddings."""
    return whiten(read_table(spark, root, "embeddings"))


ship_by_value(__name__)
