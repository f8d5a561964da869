"""Whitened vectors against plain integer sums and NumPy's own covariance."""

from __future__ import annotations

import os
from fractions import Fraction

import numpy as np
import pytest

from tests.conftest import data_root
from tidemark.llm import whitening

FIELDS = "vec_id bigint, embedding array<float>, whitened int, _steps string"


@pytest.mark.parametrize("top", [1, 300, 2**40, 2**62])
def test_products_of_bit_planes_are_exact(top):
    rnd = np.random.default_rng(top)
    rows = rnd.integers(-top, top, (131, 5), endpoint=True)
    rows[:, 3] = 7  # one constant column
    total = whitening.cross_products(rows)
    plain = [[int(v) for v in row] + [1] for row in rows]
    for i in range(6):
        for j in range(i, 6):
            assert total[i][j] == sum(row[i] * row[j] for row in plain)


def vectors(rows: int, size: int, seed: int) -> list[list[float]]:
    rnd = np.random.default_rng(seed)
    return (rnd.normal(size=(rows, size)) @ rnd.normal(size=(size, size)) + 3).astype(np.float32).tolist()


def test_whitened_vectors_are_white(spark):
    good = vectors(500, 6, 1)
    rows = list(enumerate(good + good[:1] * 200))
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, None, None) for i, v in rows + [(None, good[3])] + list(enumerate(odd, 900))], FIELDS)
    done, model = whitening.whiten(frame, components=6)
    x = np.unique(np.floor(np.array(good, float) * 256), axis=0)
    assert (model.n, model.sums) == (len(x), [int(v) for v in x.sum(0)])
    assert np.allclose(model.variances, np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1], rtol=1e-9)
    assert model.explained.sum() == pytest.approx(1)
    got = done.collect()
    assert done.columns == ["vec_id", "embedding", "whitened", "_steps", "deviation"] and len(got) == 701
    white = np.array([r.whitened for r in got if r.vec_id is not None and r.vec_id < 500])
    whole = np.floor(np.array([r.embedding for r in got if r.vec_id is not None and r.vec_id < 500]) * 256)
    assert np.allclose(np.abs((whole - x.mean(0)) @ model.components.T), np.abs(white) * np.sqrt(model.variances))
    for r, row in zip([r for r in got if r.vec_id is not None and r.vec_id < 500], whole):
        assert r.deviation == sum((model.n * int(v) - s) ** 2 for v, s in zip(row, model.sums))
    assert whitening.identity_error(done, model) < 1e-9


def test_huge_entries(spark):
    rows = [[1e30, 1.0], [-1e30, 2.0], [0.0, 3.0]]
    done, model = whitening.whiten(spark.createDataFrame([(i, v, None, None) for i, v in enumerate(rows)], FIELDS))
    assert [r.deviation for r in done.orderBy("vec_id").collect()][:2] == [None, None]
    assert model.n == 3 and np.isfinite(model.variances).all()


def test_vectors_without_variance(spark):
    one = spark.createDataFrame([(i, [0.5, 0.25], None, None) for i in range(3)], FIELDS)
    done, model = whitening.whiten(one)
    assert [(r.deviation, r.whitened) for r in done.collect()] == [(0, [0.0, 0.0])] * 3
    assert whitening.identity_error(done, model) == 0
    done, model = whitening.whiten(one.limit(0))
    assert model is None and done.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = [r for r in spark.read.parquet(f"{base}/embeddings.parquet").collect() if r.embedding is not None]
    x = np.array([np.floor(np.array(r.embedding, float) * 256) for r in rows]).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whitening.whitened_embeddings(spark, base).collect()
    assert len(got) == 4 * len(rows)
    deviation = {r.vec_id: int(((n * row - sums) ** 2).sum()) for r, row in zip(rows, x)}
    place = {r.vec_id: i for i, r in enumerate(rows)}
    signs: dict[int, set[int]] = {}
    for r in got:
        k = -r.component
        expected = (x[place[r.vec_id]] - sums / n) @ axes[:, k] / np.sqrt(values[k])
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-9)
        if abs(expected) > 1e-6:
            signs.setdefault(r.component, set()).add(int(np.sign(r.whitened * expected)))
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert r.explained == pytest.approx(float(Fraction(values[k]) / Fraction(values.sum())), rel=1e-6)
        assert 0 <= r.identity_error < 1e-4
    assert all(len(s) == 1 for s in signs.values()) and signs.keys() == {1, 2, 3, 4}
