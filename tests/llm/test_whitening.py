"""Whitened embeddings against a dense eigenvalue solver."""

import math
import random

import numpy as np
import pytest

from seedledger.llm.feast import Inertia, leading
from seedledger.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, whitened string"


def test_whitening_matches_a_dense_solver(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 8)) * [3, 2, 1, .9, .5, .4, .3, .2] @ rng.standard_normal((8, 8)) + 5).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), None) for i in range(200)]
    got = whiten(spark.createDataFrame(rows, VECTORS)).orderBy("row.vec_id", "component").collect()
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    values, turns = np.linalg.eigh(np.cov(x.T, bias=True))
    values, turns = values[::-1][:4], turns[:, ::-1][:, :4]
    want = (x - x.mean(axis=0)) @ turns / np.sqrt(values)
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.allclose(found[:300] * np.sign((found[:300] * want).sum(axis=0)), want, atol=1e-9)
    assert np.array_equal(found[300:], np.repeat(found[:1], 200, axis=0)) and {r.n for r in got} == {300}
    assert [r.deviation for r in got[::4]][:300] == [sum(int(300 * a - s) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x]
    assert np.allclose([r.explained for r in got[:4]], values / np.trace(np.cov(x.T, bias=True)))
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9
    assert got[0].row.whitened == "x"


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(1, [0.0, 1.0], "x"), (1, [0.0, 1.0], "x"), (None, [1.0, 1.0], "x"), (3, None, "x"), (4, [nan, 1.0], "x"),
            (5, [1.0, -inf], "x"), (6, [None, 1.0], "x"), (7, [], "x"), (8, [1.0], "x")]
    got = whiten(spark.createDataFrame(rows, VECTORS)).collect()  # the vectors span one dimension
    assert sorted((r.row.vec_id or 0, r.component, r.n, round(abs(r.whitened), 9)) for r in got) == [
        (0, 1, 2, 1.0), (1, 1, 2, 1.0), (1, 1, 2, 1.0)]
    huge = [(i, [3e38 if i == j else 0.0 for j in range(2)], "x") for i in range(3)]
    assert whiten(spark.createDataFrame(huge, VECTORS)).count() == 6
    for few in ([], rows[:2], [(1, None, None)]):
        assert whiten(spark.createDataFrame(few, VECTORS)).collect() == []


@pytest.mark.parametrize("values", [[9, 4, 4, 4, 4, 1], [5, 5, 5], [7, 0, 0, 0, 0], [0, 0], [1e6, 1, .5, .1, .05, .01], [2]])
def test_leading_pairs_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    found, vectors = leading(matrix, 4)
    want = [v for v in sorted(values, reverse=True)[:4] if v]
    assert np.allclose(found, want) and np.allclose(matrix @ vectors, vectors * found, atol=1e-8)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)))


def test_inertia_counts_eigenvalues():
    rng = random.Random(3)
    a = np.array([[rng.gauss(0, 1) for _ in range(12)] for _ in range(12)])
    matrix, inertia = a + a.T, Inertia(a + a.T)
    for shift in (-5, -1, 0, 0.5, 3, 100):
        assert inertia.above(shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
