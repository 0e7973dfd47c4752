"""Whitening against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from seatflow.llm import whitening

TABLE = "vec_id bigint, embedding array<float>, n bigint, x string"


def test_whitening_equals_dense_eigenvectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 12)) * np.linspace(2, 1, 12) / 4).astype(np.float32)
    vectors[100:160] = vectors[100]
    odd = [None, [], [0.5], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [3e38] * 12]
    rows = [(i, v.tolist(), i, "x") for i, v in enumerate(vectors)] + [(900 + i, v, 0, None) for i, v in enumerate(odd)] + [(7, vectors[7].tolist(), 0, "twice"), (None, vectors[8].tolist(), 0, None)]
    got = whitening.whiten(spark.createDataFrame(rows, TABLE)).toPandas()

    x = np.floor(vectors.astype(float) * 256)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    want = (x - fit.mean(0)) @ axes / np.sqrt(values)
    assert len(got) == 402 * 4 and set(got.vec_id.dropna()) == set(range(400)) and (got.n == len(fit)).all()
    for k in range(4):
        mine = got[got.component == k + 1].dropna(subset="vec_id").drop_duplicates("vec_id").sort_values("vec_id")
        sign = np.sign(mine.whitened.iloc[0] * want[0, k])
        assert np.allclose(mine.whitened * sign, want[:, k], atol=1e-10)
        assert np.allclose(mine.explained, values[k] / np.trace(centred.T @ centred / len(fit)), rtol=1e-12)
    sums = [int(s) for s in fit.sum(0)]
    exact = {i: sum((len(fit) * int(c) - s) ** 2 for c, s in zip(x[i], sums, strict=True)) for i in range(400)}
    assert all(exact[i] == d for i, d in zip(got.vec_id, got.deviation, strict=True) if i == i)
    assert got.identity_error.max() < 1e-10


@pytest.mark.parametrize("vectors", [[], [[0.5, 0.25]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(vectors)], TABLE)).count() == 0


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [i / 8, 1.0, 2.0 - i / 8], 0, "") for i in range(9)]
    got = whitening.whiten(spark.createDataFrame(rows, TABLE)).toPandas()
    assert len(got) == 9 and got.explained.iloc[0] == pytest.approx(1)


@pytest.mark.parametrize("diagonal", [[3.0] * 4 + [1, 1], [0.0] * 5, [1e9, *[1.0] * 60], [float(i) for i in range(80)]])
def test_eigenpairs(diagonal):
    values, vectors = whitening.leading_eigenpairs(lambda b: np.array(diagonal)[:, None] * b, len(diagonal), 4)
    # Products of a matrix are exact to its largest eigenvalue only.
    assert np.allclose(values, sorted(diagonal)[::-1][:4], rtol=0, atol=1e-14 * max(1, *diagonal)) and np.allclose(vectors.T @ vectors, np.eye(4))
