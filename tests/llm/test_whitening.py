import numpy as np
import pytest

from coldtrail.llm.whitening import leading_eigenpairs, minres, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def whitened(spark, rows, **options):
    return whiten(spark.createDataFrame([(i, e, 0, "own column") for i, e in rows], SCHEMA), **options).collect()


def test_equals_plain_eigenvectors(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((300, 12)) * np.linspace(3, 0.5, 12)).astype(np.float32)
    rows = [(i, row.tolist()) for i, row in enumerate(data)]
    rows += [(1000 + i, row.tolist()) for i, row in enumerate(data[:40])]       # copies don't count in the fit
    odd = [(5001, None), (5002, []), (5003, [None] + [0.5] * 11), (5004, [float("nan")] * 12),
           (5005, [float("-inf")] * 12), (5006, [1.0, 2.0]), (5007, [3e38] * 12)]
    got = whitened(spark, rows + odd + rows[:1], components=4)
    assert len(got) == 4 * 341

    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    for c in range(4):
        mine = {r.vec_id: r for r in got if r.component == c + 1}
        assert set(mine) == {i for i, _ in rows}
        sign = np.sign(mine[0].whitened * white[0, c])
        assert np.allclose([sign * mine[i].whitened for i in range(300)], white[:, c], atol=1e-8)
        assert mine[1005].whitened == pytest.approx(mine[5].whitened)
        assert mine[7].explained == pytest.approx(values[c] / values.sum(), rel=1e-12)
    assert all(r.n == n and r.deviation == int(((n * x[r.vec_id % 1000] - sums) ** 2).sum()) for r in got)
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-10


def test_few_rows(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, None)]) == []
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    two = whitened(spark, [(1, [1.0, 2.0, 3.0]), (2, [2.0, 2.0, 3.0])])          # variance along one direction only
    assert [(r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in two] == [(1, 1.0, 1.0)] * 2


@pytest.mark.parametrize("size, wanted", [(1, 1), (6, 6), (40, 7), (200, 5)])
def test_eigenpairs_to_double_precision(size, wanted):
    rng = np.random.default_rng(size)
    for matrix in (rng.standard_normal((3 * size, size)), np.diag(np.arange(size) // 3 + 1.0)):
        matrix = matrix.T @ matrix
        values, axes = leading_eigenpairs(lambda y: matrix @ y, size, wanted)
        scale = max(values[0], 1e-9)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], atol=1e-12 * scale)
        assert np.abs(matrix @ axes - axes * values).max() < 1e-12 * scale
        assert np.allclose(axes.T @ axes, np.eye(wanted), atol=1e-11)


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(2)
    matrix = np.diag([-3.0, -1, 2, 5, 9])
    right = rng.standard_normal((5, 3))
    right[:, 1] = 0
    assert np.allclose(matrix @ minres(lambda y: matrix @ y, right, 5), right)
