"""Level shifts against a search of all cuts, and the planted ones that they find."""

from __future__ import annotations

import datetime
import os
import random
from functools import cache

import numpy as np

from tests.conftest import data_root
from tests.helpers import START, series_frame
from tidemark.operators import level_shifts
from tidemark.plans import units
from tidemark.sources.tables import read_table


def test_cuts_are_the_cheapest():
    rnd = random.Random(7)
    for _ in range(150):
        x = [float(rnd.choice([0, 0, 1, 8]) + (i > 7) * rnd.choice([0, 9])) for i in range(rnd.randrange(3, 17))]

        @cache
        def best(start: int) -> tuple:
            if start == len(x):
                return 0.0, 0, ()
            ways = []
            for end in range(start + 3, len(x) + 1):
                if (rest := best(end)) is not None:
                    part = x[start:end]
                    away = sum(abs(v - float(np.median(part))) for v in part)
                    ways.append((round(away + 5 + rest[0], 9), rest[1] + 1, (end, *rest[2]) if end < len(x) else ()))
            return min(ways, default=None)

        assert level_shifts.cheapest_cuts(np.array(x), 5.0) == list(best(0)[2]), x


def test_few_stretches_of_a_steady_series_are_measured(monkeypatch):
    measured = []
    smallest = level_shifts.OrderStatistics.smallest
    monkeypatch.setattr(level_shifts.OrderStatistics, "smallest", lambda self, k, *a: measured.append(k.size) or smallest(self, k, *a))
    assert level_shifts.cheapest_cuts(np.random.default_rng(1).normal(0, 1, 1000), 5.0) == []
    assert sum(measured) < 100_000  # of half a million


def test_only_stretches_are_shifts(spark):
    day = lambda i: START + datetime.timedelta(i)
    flat = [0.0] * 60
    week = [10.0 * (i % 7) for i in range(70)]
    values = {
        "stretch": flat[:30] + [100.0] * 5 + flat[:25], "point": flat[:30] + [100.0] + flat[:29], "flat": flat, "short": [1.0, 9.0, 1.0],
        "weekly": [v + 300 * (i >= 40) for i, v in enumerate(week)], "gaps": [None, *flat[:5], None, *[50.0] * 5],
    }
    found = level_shifts.level_shifts(series_frame(spark, values), ["unit_id", "metric"]).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        ("gaps", day(7), day(11), 5, 50.0), ("stretch", day(30), day(34), 5, 100.0), ("stretch", day(35), day(59), 25, -100.0),
        ("weekly", day(40), day(69), 30, 300.0),
    ]


def test_planted_shifts_are_found(spark):
    base = os.path.join(data_root(), "sf0.01")
    planted = read_table(spark, base, "kpi_anomaly_labels").where("kind like 'level_shift%'").collect()
    found = {(r.unit_id, r.metric, r.start_date) for r in units.level_shifts(spark, base).collect()}
    near = lambda p: any((p.unit_id, p.metric, p.date + datetime.timedelta(d)) in found for d in (-1, 0, 1))
    assert sum(map(near, planted)) >= 0.8 * len(planted)
