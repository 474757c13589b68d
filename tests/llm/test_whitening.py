"""Whitened vectors against a plain eigendecomposition in numpy."""

import numpy as np
import pytest

from tributary.llm import whitening
from tributary.llm.bidiagonal import principal_axes


@pytest.mark.parametrize("joined", [64, 2])
def test_whitened(spark, tmp_path, monkeypatch, joined):
    monkeypatch.setattr(whitening, "JOINED", joined)
    monkeypatch.setattr(whitening, "BLOCK", 50)
    rng = np.random.default_rng(1)
    good = np.floor(rng.normal(size=(700, 12)) * np.linspace(200, 30, 12)).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(good)]
    odd = [(1000, None, ""), (1001, [None, *[0] * 11], ""), (1002, [2**40] * 12, ""), (1003, [], ""), (1004, [1] * 5, "")]
    path = str(tmp_path / "vectors")
    spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<long>, n string").repartition(9).write.parquet(path)
    got = whitening.whitened(spark.read.parquet(path), 8).toPandas()

    whole = np.vstack([good, good[:3]])
    n, total = len(whole), whole.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert len(got) == n * 8 and set(got.n) == {n} and set(got.vec_id) == set(range(700))
    assert got.identity_error.max() < 1e-9
    for component, part in got.groupby("component"):
        part = part.drop_duplicates("vec_id").sort_values("vec_id")
        expected = (whole[:700] - total / n) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(expected @ part.whitened.to_numpy())
        np.testing.assert_allclose(sign * part.whitened, expected, atol=1e-8)
        np.testing.assert_allclose(part.explained, values[component - 1] / np.cov(whole.T, bias=True).trace())
        assert part.deviation.tolist() == ((n * whole[:700] - total) ** 2).sum(axis=1).tolist()


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<int>"
    assert whitening.whitened(spark.createDataFrame([], kind)).count() == 0
    alone = whitening.whitened(spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], kind)).collect()
    assert [(r.vec_id, r.component, r.deviation, r.whitened) for r in alone] == [
        (1, 1, 0, 0.0), (1, 2, 0, 0.0), (2, 1, 0, 0.0), (2, 2, 0, 0.0)]


@pytest.mark.parametrize("rows", [
    np.random.default_rng(0).normal(size=(90, 20)) * np.logspace(0, -7, 20), np.eye(6), np.diag([1.0, 1, 2, 2, 3]),
    np.hstack([np.random.default_rng(1).normal(size=(90, 5))] * 2), np.ones((9, 1)), np.zeros((4, 4))])
def test_principal_axes(rows):
    r = np.linalg.qr(rows, mode="r")
    values, axes = principal_axes(r)
    exact = np.linalg.svd(r, compute_uv=False) ** 2
    np.testing.assert_allclose(values, exact, rtol=1e-8, atol=1e-14 * exact[0])
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(r)), atol=1e-11)
    np.testing.assert_allclose(r.T @ (r @ axes), axes * values, atol=1e-12 * max(exact[0], 1))
