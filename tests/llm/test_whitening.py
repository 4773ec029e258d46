"""Whitening against a decomposition by numpy."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.llm import symmetric, whitening
from blotter.session import Stages


@pytest.mark.parametrize("a", [
    np.diag([5.0, 5, 5, 1, 0]), np.ones((40, 40)), np.zeros((3, 3)), np.array([[7.0]]), np.array([[2.0, 1], [1, 2]]),
    np.cov(np.random.default_rng(1).normal(size=(64, 300)) * np.arange(1, 65)[:, None]), np.eye(30) * 1e-9,
])
def test_leading_eigenvectors(a):
    k = min(8, len(a))
    values, vectors = symmetric.leading(a, k)
    size = np.abs(a).max() or 1
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:k], atol=1e-13 * size * len(a), rtol=0)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * size * len(a), rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-9)


def _white(spark, vectors, k=3, **options):
    rows = [(i, v, 0.5) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double").repartition(3)
    return whitening.whiten(table, k, Stages(spark, "test"), **options)


def test_components_have_variance_one(spark):
    draw = np.random.default_rng(3)
    kept = (draw.normal(size=(200, 6)) * [1, 2, 3, 4, 5, 6]).astype(np.float32)
    kept[7] = kept[8]
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    found = _white(spark, kept.tolist() + odd).orderBy("vec_id", "component").toPandas()
    x = np.floor(1024 * kept.astype(float)).astype(np.int64) + 100_000
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:3], vectors[:, ::-1][:, :3]
    want = (x - x.mean(0)) @ vectors / np.sqrt(values)
    got = found["whitened"].to_numpy().reshape(n, 3)
    assert np.allclose(np.abs(got.T @ want / n), np.eye(3), atol=1e-9) and np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert found["vec_id"].tolist() == np.repeat(np.arange(n), 3).tolist() and set(found["n"]) == {n}
    assert [int(v) for v in found["deviation"][::3]] == [int(v) for v in ((n * x - x.sum(0)) ** 2).sum(1)]
    assert np.allclose(found["explained"][:3], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_deviations_beyond_64_bits_stay_exact(spark):
    x = [[3_000_000.0, 0.0], [-3_000_000.0, 1.0], [0.0, 5.0]]
    found = {r["vec_id"]: int(r["deviation"]) for r in _white(spark, x, k=1, scale=1 << 14).collect()}
    whole = [[int(v) << 14 for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    assert found == {i: sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(whole)}
    assert max(found.values()) > 1 << 63


def test_vectors_without_spread(spark):
    assert _white(spark, [None]).count() == 0
    assert _white(spark, [[1.0, 2.0]] * 4).count() == 0
    flat = _white(spark, [[1.0, 2.0], [2.0, 2.0], [3.0, 2.0]]).collect()
    assert {r["component"] for r in flat} == {1} and flat[0]["identity_error"] < 1e-9
    with pytest.raises(ValueError, match="1 to 2 entries"):
        _white(spark, [[1.0], [1.0, 2.0]])
    with pytest.raises(Exception, match="too large"):
        _white(spark, [[3e38], [1.0]])
