"""Behaviour of the forecast, profile and detector operators on series the tests build."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import by_metric, series_frame
from tidemark.functions.numeric import pct_change, rint_round, round_half_even, trend_direction
from tidemark.operators import anomaly, forecast, profile, windows

S = ["unit_id", "metric"]


def test_short_line_falls_back_to_the_line(spark):
    df = series_frame(spark, {"m": [100, 105, 110, 115, 120]})
    fc = forecast.seasonal_forecast(df, S, horizon=3, season=7).collect()[0]
    assert fc["method"] == "linear_trend_fallback"
    assert fc["forecast_values"] == [125.0, 130.0, 135.0]
    assert fc["lower_bound_95"] == fc["forecast_values"] == fc["upper_bound_95"]
    assert fc["recent_avg"] == 110.0
    assert fc["pct_change_vs_recent"] == 18.18
    assert fc["trend_direction"] == "up"
    assert fc["history_points"] == 5 and fc["forecast_horizon"] == 3


def test_ramp_is_up_and_continued(spark):
    df = series_frame(spark, {"m": [100 + 10 * t for t in range(50)]})
    fc = forecast.seasonal_forecast(df, S, horizon=5, season=7).collect()[0]
    assert fc["method"] == "holt_winters"
    assert fc["trend_direction"] == "up"
    assert fc["forecast_values"] == pytest.approx([600, 610, 620, 630, 640], abs=0.02)
    assert fc["recent_avg"] == 560.0


def test_fourteen_points_fall_back_and_fifteen_fit_the_season(spark):
    vals = [100 + t + (5 if t % 7 == 0 else 0) for t in range(15)]
    df = series_frame(spark, {"a": vals[:14], "b": vals})
    got = {r["metric"]: r["method"] for r in forecast.seasonal_forecast(df, S).collect()}
    assert got == {"a": "linear_trend_fallback", "b": "holt_winters"}


def test_noiseless_trend_and_season_is_recovered(spark):
    pattern = [5, -3, 0, 2, -4, 1, -1]
    vals = [100 + 2 * t + pattern[t % 7] for t in range(60)]
    df = series_frame(spark, {"m": vals})
    fc = forecast.seasonal_forecast(df, S, horizon=14, season=7, digits=None).collect()[0]
    expected = [100 + 2 * t + pattern[t % 7] for t in range(60, 74)]
    assert fc["method"] == "holt_winters"
    assert fc["forecast_values"] == pytest.approx(expected, abs=1e-4)
    widths = np.array(fc["upper_bound_95"]) - np.array(fc["lower_bound_95"])
    assert widths.max() < 1e-4


def test_band_brackets_forecast_and_is_equally_wide(spark):
    rng = np.random.default_rng(7)
    t = np.arange(365)
    vals = 12000 + 18 * t + 1500 * np.sin(2 * np.pi * t / 7 - 1.2) + rng.normal(0, 500, 365)
    df = series_frame(spark, {"revenue": list(vals)})
    fc = forecast.seasonal_forecast(df, S, horizon=10, digits=None).collect()[0]
    assert len(fc["forecast_values"]) == len(fc["lower_bound_95"]) == len(fc["upper_bound_95"]) == 10
    lo, mid, hi = (np.array(fc[c]) for c in ["lower_bound_95", "forecast_values", "upper_bound_95"])
    assert np.all(lo <= mid) and np.all(mid <= hi)
    assert np.allclose(hi - lo, (hi - lo)[0])
    assert fc["trend_direction"] in {"up", "down", "flat"}


def test_holt_winters_reports_recomputable_fit(spark):
    from tidemark.operators.holtwinters import run_holt_winters
    from tidemark.operators.trend import present_points

    rng = np.random.default_rng(3)
    t = np.arange(120)
    vals = 50 + 0.3 * t + 8 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 2, 120)
    df = series_frame(spark, {"m": list(vals)})
    row = forecast.holt_winters(present_points(df, S), S).collect()[0]
    a, b, g = row["alpha"], row["beta"], row["gamma"]
    assert 0 <= b <= a <= 1 and 0 <= g <= 1 - a + 1e-12
    fitted, fc = run_holt_winters(
        vals, 7, a, b, g, row["initial_level"], row["initial_trend"],
        np.array(row["initial_season"]), 14,
    )
    assert row["sse"] == pytest.approx(float(np.sum((vals - fitted) ** 2)), rel=1e-9)
    assert row["forecast"] == pytest.approx(list(fc), rel=1e-9)
    # No random parameter set (with its best initial states) does more than 1% better.
    from tidemark.operators.holtwinters import _concentrated, _params

    z = (vals - vals.mean()) / vals.std()
    cube = np.random.default_rng(0).random((3000, 3))
    sse, _ = _concentrated(z[None, :], np.ones((1, len(z)), bool), 7, _params(cube)[None])
    assert sse.min() * vals.std() ** 2 >= row["sse"] * 0.99


def test_negative_base_and_zero_base(spark):
    df = spark.createDataFrame(
        [(-90.0, -100.0), (1.0, 0.0), (101.0, 100.0), (101.004, 100.0)], "new double, base double"
    )
    rows = df.select(
        pct_change(F.col("new"), F.col("base")).alias("p"),
        trend_direction(pct_change(F.col("new"), F.col("base"))).alias("d"),
    ).collect()
    assert rows[0]["p"] == pytest.approx(-10.0) and rows[0]["d"] == "down"
    assert rows[1]["p"] == 0.0 and rows[1]["d"] == "flat"
    assert rows[2]["d"] == "flat"
    assert rows[3]["d"] == "up"


def test_rounding_rules_match_python_and_numpy(spark):
    vals = [round(x * 0.001, 3) for x in range(-50000, 50000, 7)] + [2.675, 0.025, -0.0, 1e-12]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select("x", round_half_even("x").alias("p"), rint_round("x").alias("n")).collect()
    for r in got:
        assert r["p"] == round(r["x"], 2) + 0.0
        assert r["n"] == float(np.rint(r["x"] * 100) / 100) + 0.0
    one = {r["x"]: (r["p"], r["n"]) for r in got}
    assert one[2.675] == (2.67, 2.68) and one[0.025] == (0.03, 0.02)


def test_period_change_counts_rows(spark):
    df = series_frame(spark, {"a": list(range(1, 10)), "b": [10, 20, 30], "c": [0, 5]})
    got = {r["metric"]: r["pct_change_7d"] for r in profile.period_change(df, S).collect()}
    assert got == {"a": 350.0, "b": 200.0, "c": 0.0}


def test_one_point_series(spark):
    df = series_frame(spark, {"m": [42.0]})
    stats = profile.metric_summary(df, S).collect()[0]
    assert stats["std"] is None and stats["mean"] == 42.0
    fc = forecast.seasonal_forecast(df, S, horizon=3).collect()[0]
    assert fc["forecast_values"] == [42.0, 42.0, 42.0] and fc["trend_direction"] == "flat"


def test_last_value_keeps_a_missing_last_row(spark):
    df = series_frame(spark, {"m": [1.0, 2.0, None]})
    row = profile.last_value(df, S).collect()[0]
    assert row["last_value"] is None


def test_rolling_median_edges(spark):
    df = series_frame(spark, {"m": list(range(20))})
    med = [r["rolling_median"] for r in by_metric(windows.rolling_median(df, S, 14))["m"]]
    assert med[0] == 3 and med[10] == 9.5 and med[19] == 15.5


def test_fill_backward_then_forward(spark):
    df = series_frame(spark, {"m": [None, 1.0, None, 3.0, None]})
    filled = df.withColumn("f", windows.fill_column("value", S))
    assert [r["f"] for r in by_metric(filled)["m"]] == [1.0, 1.0, 3.0, 3.0, 3.0]


def test_lone_spike_in_zeros(spark):
    vals = [0.0] * 60
    vals[30] = 100.0
    df = series_frame(spark, {"m": vals})
    scored = by_metric(anomaly.detect_anomalies(df, S))["m"]
    assert scored[30]["z_score"] == 3.74
    assert [i for i, r in enumerate(scored) if r["is_anomaly"]] == [30]
    fences = windows.detrend(df, S)
    from tidemark.operators.fences import iqr_fences

    f = iqr_fences(fences, S).collect()[0]
    assert f["lower_fence"] == 0.0 and f["upper_fence"] == 0.0


def test_constant_series(spark):
    df = series_frame(spark, {"m": [5.0] * 30})
    scored = by_metric(anomaly.detect_anomalies(df, S))["m"]
    assert all(r["residual"] == 0 and r["z_score"] == 0 and not r["is_anomaly"] for r in scored)
    scale = windows.safe_scale(windows.rolling_std(windows.detrend(df, S), S), S)
    assert {r["scale"] for r in scale.collect()} == {1.0}
    assert forecast.seasonal_forecast(df, S).collect()[0]["trend_direction"] == "flat"


def test_short_series_gets_no_votes(spark):
    df = series_frame(spark, {"m": [10.0, 20.0, 30.0]})
    scored = anomaly.detect_anomalies(df, S).collect()
    assert all(r["z_score"] is None and r["votes"] == 0 for r in scored)


def test_spike_is_flagged_and_quiet_series_is_not(spark):
    spike = 100 + np.random.default_rng(0).normal(0, 2, 60)
    spike[30] = 200
    quiet = 100 + np.random.default_rng(1).normal(0, 1, 60)
    df = series_frame(spark, {"spike": list(spike), "quiet": list(quiet)})
    scored = by_metric(anomaly.detect_anomalies(df, S))
    assert scored["spike"][30]["is_anomaly"]
    assert sum(r["is_anomaly"] for r in scored["quiet"]) <= 2


def test_detector_laws_and_forest_budget(spark, sf001):
    from tidemark.plans import units

    out = units.unit_scores(spark, sf001)
    rows = out.groupBy("unit_id", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("flag_iso").alias("iso"),
        F.count_if(F.col("flag_iso") & (F.col("value").isNull() | F.col("residual_raw").isNull())).alias("bad"),
        F.count_if(F.col("flag_z") & F.col("flag_iqr") & ~F.col("is_anomaly")).alias("missed"),
        F.count_if(~F.col("flag_z") & ~F.col("flag_iqr") & F.col("is_anomaly")).alias("extra"),
    ).collect()
    for r in rows:
        assert r["iso"] <= math.ceil(0.03 * r["n"])
        assert r["bad"] == 0 and r["missed"] == 0 and r["extra"] == 0


def test_results_ignore_row_order_and_partitioning(spark):
    rng = np.random.default_rng(5)
    data = {f"m{i}": list(100 + rng.normal(0, 5, 40)) for i in range(6)}
    df = series_frame(spark, data)
    a = anomaly.detect_anomalies(df, S).select(*S, "date", "votes", "residual").collect()
    shuffled = df.repartition(5).orderBy(F.rand(1))
    b = anomaly.detect_anomalies(shuffled, S).select(*S, "date", "votes", "residual").collect()
    assert sorted(a) == sorted(b)


def test_calendar_gaps_do_not_change_numbers(spark):
    vals = [100 + t * 2 + (t % 7) for t in range(30)]
    plain = forecast.seasonal_forecast(series_frame(spark, {"m": vals}), S).collect()[0]
    gapped = forecast.seasonal_forecast(series_frame(spark, {"m": vals}, gaps=True), S).collect()[0]
    assert plain["forecast_values"] == gapped["forecast_values"]
    assert gapped["last_date"].isoformat() == "2025-03-29"  # 29 gaps of 3 days


def test_adding_a_constant_shifts_the_forecast(spark):
    rng = np.random.default_rng(9)
    vals = 20 + np.arange(40) * 0.5 + rng.normal(0, 1, 40)
    a = forecast.seasonal_forecast(series_frame(spark, {"m": list(vals)}), S, digits=None).collect()[0]
    b = forecast.seasonal_forecast(series_frame(spark, {"m": list(vals + 1000)}), S, digits=None).collect()[0]
    assert np.array(b["forecast_values"]) - np.array(a["forecast_values"]) == pytest.approx(
        [1000.0] * 14, abs=1e-3
    )


def test_smoothing_of_unequal_series_together_matches_the_plain_recursion():
    from tidemark.operators.holtwinters import _concentrated, _concentrated_fast, _params, fit_holt_winters, fit_holt_winters_many

    rng = np.random.default_rng(8)
    for m in (2, 7, 12):
        lengths = np.array([90, 61, 2 * m + 1])
        y = rng.normal(size=(3, 90)) + np.sin(np.arange(90) * 2 * np.pi / m)
        params = _params(rng.random((3 * 20, 3))).reshape(3, 20, 3)
        sse, x = _concentrated_fast(y, m, params, lengths)
        plain_sse, plain_x = _concentrated(y, np.arange(90) < lengths[:, None], m, params)
        np.testing.assert_allclose(sse, plain_sse, rtol=1e-5, atol=1e-6)
        np.testing.assert_allclose(x[:2], plain_x[:2], rtol=1e-3, atol=1e-4)
    series = [y[0], y[1][:61], y[2][:70]]
    for alone, together in zip(series, fit_holt_winters_many(series, 12, 5)):
        assert together["forecast"] == pytest.approx(fit_holt_winters(alone, 12, 5)["forecast"], rel=1e-6)
