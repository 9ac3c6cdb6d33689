"""Whitening against plain linear algebra in 64-bit floats, and exact values against whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import whitening

SCHEMA = "id long, v array<double>, n long, component string"


def table(spark, vectors):
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], k, "x") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def check(spark, vectors, components, most=32):
    got = whitening.whiten(table(spark, vectors), "id", "v", most).collect()
    x = [[int(np.floor(64 * np.float64(e))) + 1000000 for e in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    assert len(got) == n * components
    white = np.zeros((n, components))
    for r in got:
        assert (r.n, r.deviation) == (n, sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums, strict=True)))
        white[r.vec_id, r.component - 1] = r.whitened
    centred = np.array(x, float) - np.array(sums, float) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1][:components]
    explained = {r.component: r.explained for r in got}
    assert np.allclose([explained[k + 1] for k in range(components)], values / np.trace(covariance), rtol=1e-9)
    assert np.allclose(white.T @ white / n, np.eye(components), atol=1e-9)
    # Undone, the projection is an eigenvector: covariance times it is its eigenvalue times it.
    vectors_back = centred.T @ white / n / np.sqrt(values)
    assert np.allclose(covariance @ vectors_back, vectors_back * values, atol=1e-7 * values[0])
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9
    return white


def test_whitened_vectors_match_plain_algebra(spark):
    draw = np.random.Generator(np.random.PCG64(2))
    check(spark, (draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20))).tolist(), 20)
    check(spark, draw.normal(size=(400, 40)).tolist(), 32)


def test_equal_variances_and_missing_ones(spark):
    # The corners of a square have two equal variances; the third entry never changes.
    check(spark, [[1, 1, 5], [1, -1, 5], [-1, 1, 5], [-1, -1, 5]] * 3, 2)
    check(spark, [[1, 2, 3, 4], [2, 4, 6, 8], [0, 0, 0, 0]], 1)


def test_large_entries_stay_exact():
    draw = np.random.Generator(np.random.PCG64(4))
    values = draw.integers(-(1 << 52), 1 << 52, (50, 3))
    assert (whitening.products(values) == values.astype(object).T.dot(values.astype(object))).all()


def test_polynomial_and_roots():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # roots 1, 3 and 3
    polynomial = whitening.characteristic_polynomial(matrix)
    assert polynomial == [-9, 15, -7, 1]
    assert [whitening.roots_above(polynomial, t) for t in (0, 1, 2, 3)] == [3, 2, 2, 0]
    roots, shift = whitening.largest_roots(polynomial, 3)
    assert roots == [(3 << shift, 2), (1 << shift, 1)]


def test_odd_and_empty_tables(spark):
    draw = np.random.Generator(np.random.PCG64(5))
    good = draw.normal(size=(30, 3)).tolist()
    odd = [None, [], [None, 1, 2], [float("nan"), 1, 2], [float("inf"), 1, 2], [1e300, 0, 0], [1, 2], [5, 6]]
    rows = whitening.whiten(table(spark, good + odd), "id", "v").collect()
    assert {r.vec_id for r in rows} == set(range(30)) and len(rows) == 90
    for few in ([], odd[:6], [[1, 2]], [[1, 2]] * 5):
        assert whitening.whiten(table(spark, few), "id", "v").count() == 0
    repeated = table(spark, good[:5]).union(table(spark, good[:5]))
    assert whitening.whiten(repeated, "id", "v").count() == 30


@pytest.mark.parametrize("length", [70])
def test_more_entries_than_rows(spark, length):
    draw = np.random.Generator(np.random.PCG64(6))
    check(spark, draw.normal(size=(10, length)).tolist(), 9)
