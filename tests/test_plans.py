"""Plan shape: one exchange per series pipeline, Python only in the two model stages."""

from __future__ import annotations

import re

from tidemark.plans import units


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(pattern: str, plan: str) -> int:
    return len(re.findall(pattern, plan))


def test_detector_uses_one_exchange_and_one_python_stage(spark, sf001):
    plan = _plan(units.detect_anomalies(spark, sf001))
    assert _count(r"Exchange hashpartitioning", plan) == 1
    assert _count(r"MapInPandas|FlatMapGroupsInPandas|ArrowEvalPython|BatchEvalPython", plan) == 1


def test_profile_and_rolling_jobs_stay_in_the_jvm(spark, sf001):
    for job in (units.metric_summary, units.rolling_std, units.iqr_fences, units.linear_forecast):
        plan = _plan(job(spark, sf001))
        assert _count(r"Exchange hashpartitioning", plan) == 1, job.__name__
        assert _count(r"Python|InPandas", plan) == 0, job.__name__


def test_forecast_has_one_python_stage(spark, sf001):
    plan = _plan(units.seasonal_forecast(spark, sf001))
    assert _count(r"MapInArrow", plan) == 1
    assert _count(r"InPandas|ArrowEvalPython|BatchEvalPython|Union", plan) == 0
    assert _count(r"Exchange hashpartitioning", plan) == 1


def test_series_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    df = units.to_series(spark, sf001).where(F.col("unit_id") == 1)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(unit_id), EqualTo(unit_id,1)]" in plan


def test_detector_passes_values_alone_to_python(spark, sf001):
    plan = units.detect_anomalies(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert _count(r"MapInPandas", plan) == 0 and _count(r"ArrowEvalPython \[score\(_rows#\d+\.value\)", plan) == 1
    # The one window numbers the days; no detector evaluates frames row by row.
    assert _count(r"Window \[", plan) == 1
