"""Whitening against a dense eigensolver and its own definition, on small made-up vectors."""

import numpy as np
import pytest

from hearth.llm import whitening

RND = np.random.default_rng(3)


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1], [4, 4, 4, 4], [1e6, 1, 1e-6, 0, 0], [3.0], [1 + 1e-9, 1, 0.5], list(range(40))])
def test_eigenpairs_match_a_dense_solver(values):
    q, _ = np.linalg.qr(RND.standard_normal((len(values), len(values))))
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][: len(found)]
    assert len(found) == min(8, sum(v > 1e-13 * max(values) for v in values))
    assert np.allclose(found, want, rtol=0, atol=1e-13 * len(values) * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-11 * max(values)


def test_counts_of_eigenvalues():
    for _ in range(50):
        a = RND.integers(-3, 4, (7, 7)).astype(float)
        a += a.T
        values, shift = np.linalg.eigvalsh(a), RND.uniform(-5, 5)
        assert whitening.count_above(a, shift) == (values > shift).sum()
    assert whitening.count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1 and whitening.count_above(np.zeros((3, 3)), 0) == 0


def test_whitened_vectors_have_unit_covariance(spark):
    x = RND.standard_normal((500, 6)) @ RND.standard_normal((6, 6)) * 100
    x = x.astype(int) + 10**7
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<long>").repartition(5)
    model = whitening.fit(df, "x", 4)
    assert (model.n, model.sums) == (500, x.sum(0).tolist())
    out = whitening.whiten(df, "x", model)
    got = np.array([r.whitened for r in out.orderBy("id").collect()])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert whitening.identity_error(out, "whitened", 4) < 1e-9


def test_odd_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 2.0], [1.0, 2.0], [3.0, 1.0], None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [5.0]]
    df = spark.createDataFrame([(v, 1) for v in rows], "x array<double>, whitened int")
    model = whitening.fit(df, "x")
    assert model.n == 3 and len(model.eigenvalues) == 1  # all on one line
    got = [r.whitened for r in whitening.whiten(df, "x", model).collect()]
    assert np.allclose(np.abs([v for v in got if v]).ravel(), [0.5**0.5, 0.5**0.5, 2**0.5]) and got[3:] == [None] * 6
    for part in (df.where("false"), df.limit(2)):
        model = whitening.fit(part, "x")
        out = whitening.whiten(part, "x", model)
        assert len(model.eigenvalues) == 0 and all(not r.whitened for r in out.collect())
        assert whitening.identity_error(out, "whitened", 0) == 0
