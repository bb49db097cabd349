"""Whitening against plain linear algebra and exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from taxlot.llm.whitening import characteristic_polynomial, components, largest_roots, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, _x int"


def exact_polynomial(matrix):
    """Coefficients of the characteristic polynomial by the Faddeev-LeVerrier recurrence, in fractions."""
    d = len(matrix)
    m, c = [[Fraction(0)] * d for _ in range(d)], [Fraction(0)] * d + [Fraction(1)]
    a = [[Fraction(int(v)) for v in row] for row in matrix]
    times = lambda x, y: [[sum(x[i][k] * y[k][j] for k in range(d)) for j in range(d)] for i in range(d)]
    for k in range(1, d + 1):
        m = times(a, m)
        for i in range(d):
            m[i][i] += c[d - k + 1]
        c[d - k] = -sum(times(a, m)[i][i] for i in range(d)) / k
    return [int(v) for v in c]


def test_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    for rows, d in ((40, 7), (3, 6), (1, 3), (9, 1)):
        x = rng.integers(-(10**6), 10**6, (rows, d)).astype(object)
        x[:, 0] = 0 if d == 6 else x[:, 0]
        assert characteristic_polynomial(spark, x.T @ x) == exact_polynomial(x.T @ x)


def test_equal_and_close_eigenvalues(spark):
    """Two equal eigenvalues and two that differ in the twelfth digit still give directions at right angles."""
    q = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    for values in ((900, 500, 500, 3), (10**12 + 1, 10**12, 7, 0)):
        matrix = q.T @ np.diag(np.array(values, object)) @ q
        roots = largest_roots(characteristic_polynomial(spark, matrix), 3)
        assert [r / 2**96 for r in roots] == [4 * v for v in values[:3]]
        axes = components(matrix, roots)
        assert np.abs(axes @ axes.T - np.eye(3)).max() < 1e-15
        if values[1] != values[2]:
            assert np.abs(np.abs(axes @ q.T.astype(float)) - 2 * np.eye(4)[:3]).max() < 1e-14


def expected(vectors, count):
    x = np.floor(1024 * np.array(vectors, float)) + 100000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return centred @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / len(x)), x


def test_whitens_like_plain_linear_algebra(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(200, 10)) * np.linspace(1, 3, 10)).astype(np.float32).tolist()
    good += [good[0], good[0]]
    bad = [None, [], [1.0] * 9, [None] + [1.0] * 9, [math.nan] * 10, [math.inf] + [0.0] * 9]
    rows = [(i, v, "a", i) for i, v in enumerate(good)] + [(1000 + i, v, "b", 1) for i, v in enumerate(bad)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()
    places, shares, x = expected(good, 8)
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[range(len(good))].to_numpy()
    assert len(found) == 8 * len(good) and np.abs(got * np.sign((got * places).sum(axis=0)) - places).max() < 1e-9
    assert np.abs(found.explained[:8] - shares).max() < 1e-12 and found.identity_error.max() < 1e-12 and set(found.n) == {len(good)}
    whole = x.astype(np.int64).astype(object)
    deviation = ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert all(int(r.deviation) == deviation[r.vec_id] for r in found.itertuples())


def test_huge_entries_stay_exact(spark):
    rows = [(i, [float(2.0 ** (i * 12)), 1.0, float(i)], "", 0) for i in range(4)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).where("component = 1").collect()
    x = np.array([[1024 * int(v) for v in r[1]] for r in rows], object)
    deviation = ((4 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert {r.vec_id: int(r.deviation) for r in found} == dict(enumerate(deviation))


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]])
def test_vectors_without_variance_give_no_rows(spark, vectors):
    assert whiten(spark.createDataFrame([(1, v, "", 0) for v in vectors], SCHEMA)).count() == 0
