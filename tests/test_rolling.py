"""Rolling windows of any width against plain frames, and requests for many widths in one pass."""

from __future__ import annotations

import time

import numpy as np
import pytest
from tidemark.operators import rolling
from tidemark.operators.anomaly import detect_anomalies
from tidemark.operators.windows import min_count


@pytest.mark.parametrize("window", [3, 4, 14, 61, 500])
def test_frames_of_any_width(window):
    rnd = np.random.default_rng(window)
    values = rnd.normal(size=200).round(1)
    values[rnd.random(200) < 0.2] = np.nan
    values[120:150] = 4.2
    medians, deviations = rolling.rolling_medians(values, window), rolling.rolling_deviations(values, window)
    for t in range(200):
        centred = values[max(0, t - window // 2) : t + (window - 1) // 2 + 1]
        trailing = values[max(0, t - window + 1) : t + 1]
        for got, frame, measure in ((medians[t], centred, np.median), (deviations[t], trailing, lambda v: np.std(v, ddof=1))):
            known = frame[~np.isnan(frame)]
            assert got == pytest.approx(measure(known) if len(known) >= min_count(window) else np.nan, abs=1e-12, nan_ok=True)
    if window == 14:
        assert deviations[140] == 0  # exactly, as a zero deviation is replaced


def test_time_hardly_depends_on_the_width():
    values = np.random.default_rng(1).normal(size=100_000)

    def seconds(window: int) -> float:
        start = time.perf_counter()
        rolling.score(values, window)
        return time.perf_counter() - start

    seconds(14)
    assert min(seconds(20_000) for _ in range(3)) < 5 * min(seconds(14) for _ in range(3))
