"""Series that many tasks share: positions, fences and votes equal those of whole series."""

from __future__ import annotations

import random

import numpy as np
from tidemark.operators.anomaly import detect_anomalies
from tidemark.operators.isoforest import isolation_flags, isolation_flags_many, isolation_scores, isolation_votes
from tidemark.sources.tables import read_table


def _points(spark, sizes: dict[str, int]):
    rnd = random.Random(5)
    rows = []
    for name, n in sizes.items():
        level = 100.0
        for i in range(n):
            level += rnd.gauss(0, 1)
            rows.append((name, i, level * 5 if rnd.random() < 0.01 else 7.0 if name == "flat" else level))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "s string, at int, value double").repartition(7)


def test_a_sampled_forest_flags_about_the_share_asked_for():
    rnd = np.random.default_rng(1)
    points = rnd.normal(size=(20_000, 2))
    points[::2_000] += 12
    flags = isolation_votes(points[::4], points, 0.03)
    assert flags[::2_000].all() and 0.02 < flags.mean() < 0.04
    assert (isolation_votes(points[:200], points[:200], 0.03) == isolation_flags(points[:200], 0.03)).all()


def test_forest_finds_the_same_path_by_ranks_as_down_the_trees():
    rng = np.random.default_rng(5)
    for n, digits in ((2, 0), (90, 0), (256, 3), (700, 0), (900, 3)):
        x = np.round(rng.normal(0, 5, (n, 2)), digits)
        np.testing.assert_allclose(isolation_scores(x), isolation_scores(x, points=x), rtol=1e-12)
    level = np.column_stack([np.full(300, 7.0), np.zeros(300)])
    assert len(set(isolation_scores(level))) == 1 and not isolation_flags(level).any()


def test_equally_long_series_draw_random_numbers_once(monkeypatch):
    drawn, generator = [], np.random.default_rng
    xs = [generator(i).normal(0, 1, (777, 2)) for i in range(4)]
    monkeypatch.setattr(np.random, "default_rng", lambda seed: drawn.append(seed) or generator(seed))
    flags = isolation_flags_many(xs)
    assert len(drawn) == 1 and all((f == isolation_flags(x)).all() for f, x in zip(flags, xs))
