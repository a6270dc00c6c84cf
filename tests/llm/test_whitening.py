"""Whitening against plain versions on vectors that the tests make up."""

import math

import numpy as np
import pytest

from postflow.llm.whitening import count_above, leading_components, tridiagonal, whiten


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, 0.5, 0.1], [4, 4, 4, 2, 2, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 1e-3, 1e-7], [7, 0, 0, 0, 0, 0],
    list(np.geomspace(1e8, 1, 40)), [1] * 12, list(np.linspace(1, 2, 64)),
])
def test_components_diagonalise_the_covariance(values):
    rng = np.random.default_rng(1)
    values = np.array(values, float)
    basis, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    a = (basis * values) @ basis.T
    a = (a + a.T) / 2
    want = np.sort(values[values > 0])[::-1][:32]
    got, vectors = leading_components(a, 32)
    assert len(got) == len(want) and np.allclose(got, want, rtol=1e-7, atol=1e-13 * want[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(got))).max() < 1e-12
    assert np.abs(a @ vectors - vectors * got).max() < 1e-12 * values.max()


def test_counts_equal_the_eigenvalues_above_a_shift():
    rng = np.random.default_rng(2)
    a = rng.standard_normal((9, 9))
    a = a + a.T
    exact = np.linalg.eigvalsh(a)
    shifts = np.linspace(-9, 9, 101)
    assert count_above(*tridiagonal(a), shifts).tolist() == [(exact > s).sum() for s in shifts]


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((300, 6)) @ np.diag([3, 2, 1, 0.7, 0.4, 0.2]) @ rng.standard_normal((6, 6))
    rows = [(i, [float(c) for c in v], i) for i, v in enumerate(mixed)]
    rows += [rows[0], (None, rows[1][1], 0)]
    odd = [(900, None, 0), (901, [1.0] * 5 + [None], 0), (902, [1.0] * 5 + [math.nan], 0), (903, [math.inf] * 6, 0), (904, [], 0), (905, [1.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int")
    got = whiten(df, 4).collect()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    plain = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    sign = {}
    for r in got:
        i = 1 if r.vec_id is None else r.vec_id
        want = plain[i, r.component - 1]
        sign.setdefault(r.component, np.sign(want * r.whitened))
        assert abs(r.whitened - sign[r.component] * want) < 1e-9
        assert r.deviation == ((n * x[i] - sums) ** 2).sum()
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
        assert 0 <= r.identity_error < 1e-9


def test_nothing_to_whiten(spark):
    df = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    assert whiten(df).count() == whiten(df.limit(0)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(same).count() == 0
