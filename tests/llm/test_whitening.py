"""Whitening against NumPy."""

import random

import numpy as np
import pytest

from convene.llm import whitening as W


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, ints int")


def test_whitened_vectors_equal_numpy(spark):
    pick = random.Random(1)
    rows = [(i, [pick.gauss(0, 1 + d) + 3 * (d > 4) * (i % 2) for d in range(7)], 0) for i in range(500)]
    rows += [(500, rows[0][1], 1), (None, rows[1][1], 1), (501, rows[2][1][:5], 1)]
    odd = [(600, None, 1), (601, [1.0, None], 1), (602, [float("nan")], 1), (603, [float("-inf")] * 7, 1)]
    vectors = W.fixed_point(_table(spark, rows + odd))
    fit = W.fit_whitening(vectors, components=4)
    x = np.array([[int(np.floor(64 * c)) for c in v] + [0] * (7 - len(v)) for _, v, _ in rows]) + W.ZERO
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :4]
    assert fit.n == len(rows) and fit.identity_error < 1e-9
    assert fit.explained == pytest.approx(variances[::-1][:4] / variances.sum(), rel=1e-9)
    got = sorted(W.whiten(vectors, fit).collect(), key=lambda r: (r["id"] is None, r["id"] or 0))
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    assert np.abs([r["whitened"] for r in got]) == pytest.approx(np.abs(want[order]), abs=1e-8)
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0), strict=True)) for i in order]
    assert [int(r["deviation"]) for r in got] == exact


@pytest.mark.parametrize("scale", [1, 1 << 20, 1 << 40, 1 << 70])
def test_sums_of_squares_are_exact(scale):
    pick = random.Random(scale)
    rows = [[pick.randint(-scale, scale) for _ in range(3)] for _ in range(200)]
    values = np.array(rows, dtype=object if scale > 1 << 62 else np.int64)
    assert W.square_sums(values) == [sum(r[i] ** 2 for r in rows) for i in range(3)]


def test_vectors_without_variance(spark):
    flat = W.fixed_point(_table(spark, [(i, [1.0, 2.0 * (i % 2)], 0) for i in range(4)]))
    fit = W.fit_whitening(flat)
    assert len(fit.variances) == 1 and {abs(r["whitened"][0]) for r in W.whiten(flat, fit).collect()} == {1.0}
    one = W.fixed_point(_table(spark, [(1, [1.0, 2.0], 0)]))
    assert [len(r["whitened"]) for r in W.whiten(one, W.fit_whitening(one)).collect()] == [0]
    assert W.fit_whitening(W.fixed_point(_table(spark, []))) is None
