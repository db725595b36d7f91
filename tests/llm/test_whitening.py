"""Whitening against numpy's eigenvectors, on small vectors that the tests make up."""

import numpy as np
import pytest

from hirelens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def grid(v):
    return [int(np.floor(np.float64(np.float32(c)) * 64)) + 1_000_000 for c in v]


def test_whitened_rows_equal_numpy(spark):
    r = np.random.default_rng(5)
    vectors = (r.standard_normal((400, 20)) @ r.standard_normal((20, 20))).astype(np.float32).tolist()
    odd = [None, [1.0] * 19 + [None], [float("nan")] * 20, [float("inf")] + [0.0] * 19, [], [1.0, 2.0]]
    rows = [*vectors, *vectors[:1] * 150, *odd]
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(rows)], SCHEMA).repartition(5)
    got = {(g.vec_id, g.component): g for g in whitening.whiten(table).collect()}
    assert len(got) == 550 * 16

    x = np.unique(np.array([grid(v) for v in vectors]), axis=0)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, basis = np.linalg.eigh(covariance)
    values, basis = values[::-1], basis[:, ::-1]
    for k in range(1, 17):
        want = (np.array([grid(v) for v in vectors]) - sums / n) @ basis[:, k - 1] / np.sqrt(values[k - 1])
        have = np.array([got[i, k].whitened for i in range(400)])
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-8)
        assert got[0, k].explained == pytest.approx(values[k - 1] / covariance.trace(), rel=1e-10)
        assert got[499, k].whitened == got[0, k].whitened
    g = got[3, 1]
    assert g.n == n and g.deviation == sum((n * e - int(s)) ** 2 for e, s in zip(grid(vectors[3]), sums))
    assert g.identity_error < 1e-9


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0, 1.0], [9.0, 9.0 - 1e-13, 3.0, 0.0], [2.0], [4.0, 1.0], [1e6, 1.0, 1e-3, 1e-6, 0.0]])
def test_close_and_equal_eigenvalues(values):
    basis, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))
    matrix = basis @ np.diag(values) @ basis.T
    for m in (matrix, np.diag(values)):
        found, vectors = whitening.leading_eigenvectors((m + m.T) / 2, len(values))
        assert np.allclose(found, values, atol=1e-12 * values[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
        assert np.allclose(m @ vectors, vectors * found, atol=1e-9 * values[0])


def test_tables_without_components(spark):
    def run(rows):
        return whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()

    assert run([]) == [] and run([(1, None, "", 0)]) == [] and run([(1, [], "", 0)]) == []
    assert run([(1, [1.0, 2.0], "", 0)] * 3) == []
    two = run([(None, [1.0, 2.0], "", 0), (1, [3.0, 2.0], "", 0)])
    assert {abs(round(r.whitened, 9)) for r in two} == {1.0} and {r.component for r in two} == {1}


def test_large_deviations_are_exact_or_null():
    x = np.array([[3_000_000_000, 0], [1, 1]])
    got = whitening._deviations(x, 2, np.array([3_000_000_001, 1]))
    assert got == [d if d < 2**63 else None for d in (2_999_999_999**2 + 1, (2 - 3_000_000_001) ** 2 + 1)]
    assert whitening._deviations(x, 4, np.array([0, 0]))[0] is None
