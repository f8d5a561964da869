"""Unit-KPI jobs against their reference SQL, on the small tables and on the dirty ones."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches, duckdb_frame
from tidemark.plans import units

CASES = [
    ("to_series", units.to_series, units.TO_SERIES_SQL, ["unit_id", "date", "metric"]),
    ("select_metric", units.select_metric, units.SELECT_METRIC_SQL, ["unit_id", "date"]),
    ("series_index", units.series_index, units.SERIES_INDEX_SQL, ["unit_id", "date"]),
    ("dataset_profile", units.dataset_profile, units.DATASET_PROFILE_SQL, ["unit_id"]),
    ("metric_stats", units.metric_stats, units.METRIC_STATS_SQL, ["unit_id", "metric"]),
    ("last_value", units.last_value, units.LAST_VALUE_SQL, ["unit_id", "metric"]),
    ("period_change", units.period_change, units.PERIOD_CHANGE_SQL, ["unit_id", "metric"]),
    ("metric_summary", units.metric_summary, units.METRIC_SUMMARY_SQL, ["unit_id", "metric"]),
    ("recent_average", units.recent_average, units.RECENT_AVERAGE_SQL, ["unit_id", "metric"]),
    ("rolling_median", units.rolling_median, units.ROLLING_MEDIAN_SQL, ["unit_id", "metric", "date"]),
    ("fill_missing", units.fill_missing, units.FILL_MISSING_SQL, ["unit_id", "metric", "date"]),
    ("detrend", units.detrend, units.DETREND_SQL, ["unit_id", "metric", "date"]),
    ("rolling_std", units.rolling_std, units.ROLLING_STD_SQL, ["unit_id", "metric", "date"]),
    ("safe_scale", units.safe_scale, units.SAFE_SCALE_SQL, ["unit_id", "metric", "date"]),
    ("zscore_flags", units.zscore_flags, units.ZSCORE_FLAGS_SQL, ["unit_id", "metric", "date"]),
    ("iqr_fences", units.iqr_fences, units.IQR_FENCES_SQL, ["unit_id", "metric"]),
    ("iqr_flags", units.iqr_flags, units.IQR_FLAGS_SQL, ["unit_id", "metric", "date"]),
    ("linear_trend_fit", units.linear_trend_fit, units.LINEAR_TREND_FIT_SQL, ["unit_id", "metric"]),
    ("linear_forecast", units.linear_forecast, units.LINEAR_FORECAST_SQL, ["unit_id", "metric", "step"]),
    ("forecast_change", units.forecast_change, units.FORECAST_CHANGE_SQL, ["unit_id", "metric"]),
    ("inject_spike", units.inject_spike, units.INJECT_SPIKE_SQL, ["unit_id", "metric", "date"]),
    ("inject_level_shift", units.inject_level_shift, units.INJECT_LEVEL_SHIFT_SQL, ["unit_id", "metric", "date"]),
    ("injection_labels", units.injection_labels, units.INJECTION_LABELS_SQL, ["unit_id", "date", "metric", "kind"]),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_unit_job_matches_sql(spark, request, which, name, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), duckdb_frame(base, sql), keys, rel=1e-7, abs_=1e-6)
