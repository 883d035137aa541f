"""Whitening against a plain eigenvalue computation."""

import numpy as np
import pytest

from tabwright.llm import bidiagonal, whitening

COLUMNS = "vec_id long, embedding array<float>, x string, n int"


@pytest.mark.parametrize("kind", ["plain", "low rank", "equal values", "graded", "one column", "twin columns", "zero"])
def test_singular_vectors_of_small_matrices(kind):
    a = np.random.default_rng(4).normal(size=(40, 40))
    a = {"plain": a, "low rank": a[:, :6] @ a[:6], "equal values": np.eye(40), "graded": a * np.logspace(0, -8, 40),
         "one column": a[:1, :1], "twin columns": np.where(np.arange(40) == 1, a[:, :1], a), "zero": a * 0}[kind]
    squares, vectors = bidiagonal.right_singular(a, 40)
    true = np.linalg.svd(a, compute_uv=False) ** 2
    assert len(squares) == np.linalg.matrix_rank(a, tol=1e-12)
    assert np.allclose(squares, true[:len(squares)], rtol=1e-11, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-11)
    assert np.allclose(a.T @ (a @ vectors), vectors * squares, atol=1e-12 * max(true[0], 1))


def test_whitening_equals_a_plain_computation(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 12)) * np.arange(1, 13) / 9
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(vectors)]
    rows += [(i, vectors[7].tolist(), None, 1) for i in range(300, 400)]  # copies do not weigh
    rows += [(7, vectors[7].tolist(), None, 1), (500, None, "a", 1), (501, [None] * 12, "a", 1), (502, [float("nan")] * 12, "a", 1),
             (503, [float("-inf")] * 12, "a", 1), (504, [], "a", 1), (505, [1.0, 2.0], "a", 1)]
    got = whitening.whiten(spark.createDataFrame(rows, COLUMNS).repartition(9)).toPandas()
    x = np.floor(256 * vectors.astype("f4").astype(float)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes / np.sqrt(values)
    assert set(got.vec_id) == set(range(400)) and len(got) == 401 * 4 and set(got.n) == {n}
    assert got.identity_error.max() < 1e-10
    for c in range(4):
        mine = got[got.component == c + 1].drop_duplicates().set_index("vec_id").sort_index()
        sign = np.sign(mine.whitened.iloc[0] * white[0, c])
        assert np.allclose(mine.whitened[:300] * sign, white[:, c], atol=1e-9)
        assert np.allclose(mine.explained, values[c] / values.sum(), rtol=1e-12)
        assert mine.deviation[:300].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_deviations_are_exact_or_null():
    x = np.array([[2 ** 20, 0], [2 ** 40, 0]])
    assert whitening._exact_deviation(x, 2 ** 10, [1, 0]) == [(2 ** 30 - 1) ** 2, None]


def test_nothing_to_whiten(spark):
    rows = [(1, [1.0, 2.0], "a", 1), (2, [1.0, 2.0], "a", 1)]
    assert whitening.whiten(spark.createDataFrame(rows, COLUMNS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], COLUMNS)).count() == 0
