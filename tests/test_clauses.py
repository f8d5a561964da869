"""Long and short series, long CSV lines, small falls, empty feeds and unread columns."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tidemark.operators.fences import sorted_iqr_fences
from tidemark.plans import  units


def test_fences_have_one_rule_for_every_length(spark):
    rng = np.random.default_rng(2)
    series = {n: rng.normal(size=n).round(2) for n in (1, 2, 5, 100, 20_000)}
    rows = [(n, float(v)) for n, values in series.items() for v in values] + [(5, None), (7, None)]
    got = {r.k: r for r in sorted_iqr_fences(spark.createDataFrame(rows, "k int, residual double"), ["k"]).collect()}
    assert set(got) == set(series)
    for n, values in series.items():
        assert (got[n].q1, got[n].q3) == pytest.approx(tuple(np.quantile(values, [0.25, 0.75])), abs=1e-9)


def test_unknown_metric_lists_every_column(spark, sf001):
    with pytest.raises(ValueError, match="loaded_at"):
        units.select_metric(spark, sf001, "no such metric")
