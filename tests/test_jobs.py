"""Jobs without reference SQL, checked against brute-force computations or their stated bounds."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_frame
from tidemark.plans import  samples, units
from tidemark.sources.synthetic import synthetic_metrics as generate


def test_synthetic_noise_has_the_stated_spread(spark, sf001):
    df = samples.synthetic_metrics(spark, sf001).toPandas()
    t = (pd.to_datetime(df["date"]) - pd.Timestamp("2025-01-01")).dt.days.to_numpy()
    expected = {
        "revenue": (12000 + 18 * t + 1500 * np.sin(2 * np.pi * t / 7 - 1.2), 500.0),
        "active_customers": (4000 + 3.2 * t, 40.0),
    }
    for shop, idx in df.groupby("shop_id").groups.items():
        for col, (base, sd) in expected.items():
            noise = df.loc[idx, col].to_numpy() - base[idx]
            assert abs(noise.mean()) <= 4 * sd / math.sqrt(len(noise))
            assert abs(noise.std(ddof=1) / sd - 1) <= 0.15
    assert df.isna().sum().sum() == 0
    assert (df["churn_rate"] >= 0.001).all()


def test_synthetic_table_ignores_partitioning(spark, sf001):
    shops = spark.read.parquet(os.path.join(sf001, "shops.parquet"))
    a = generate(shops.repartition(1), "shop_id").orderBy("shop_id", "date").collect()
    b = generate(shops.repartition(7), "shop_id").orderBy("shop_id", "date").collect()
    assert a == b


def test_labelled_metrics_plant_the_five_anomalies(spark, sf001):
    shops = spark.read.parquet(os.path.join(sf001, "shops.parquet"))
    metrics, labels = samples.labelled_metrics(shops)
    got = {(r["date"].isoformat(), r["metric"], r["kind"]) for r in labels.collect()}
    assert got == {
        ("2025-04-11", "revenue", "spike"),
        ("2025-05-31", "units_sold", "spike"),
        ("2025-07-30", "revenue", "drop"),
        ("2025-09-18", "churn_rate", "level_shift x5d"),
        ("2025-11-17", "active_customers", "drop"),
    }
    assert labels.count() == 5 * shops.count()
    plain = samples.synthetic_metrics(spark, sf001)
    joined = metrics.alias("m").join(plain.alias("p"), ["shop_id", "date"])
    spike = joined.where(F.col("date") == "2025-04-11").select(
        (F.col("m.revenue") / F.col("p.revenue")).alias("r")
    )
    assert all(abs(r["r"] - 2.4) < 1e-9 for r in spike.collect())


def test_injected_revenue_anomalies_are_found(spark, sf001):
    from tidemark.operators import anomaly, series

    shops = spark.read.parquet(os.path.join(sf001, "shops.parquet"))
    metrics, _ = samples.labelled_metrics(shops)
    long = series.with_position(
        series.to_series(metrics, ["shop_id"], "date", ["revenue"]), ["shop_id", "metric"]
    )
    flagged = anomaly.detect_anomalies(long, ["shop_id", "metric"]).where("is_anomaly")
    per_shop = {}
    for r in flagged.collect():
        per_shop.setdefault(r["shop_id"], set()).add(r["date"].isoformat())
    assert per_shop
    for dates in per_shop.values():
        assert {"2025-04-11", "2025-07-30"} <= dates


def test_approximate_fences_stay_within_quantile_bounds(spark, sf001):
    resid = duckdb_frame(sf001, units.DETREND_SQL)
    approx = units.approx_residual_fences(spark, sf001).toPandas()
    for r in approx.itertuples():
        x = resid[(resid.unit_id == r.unit_id) & (resid.metric == r.metric)]["residual"].dropna()
        for p, q in [(0.25, r.q1), (0.75, r.q3)]:
            lo, hi = np.quantile(x, max(0.0, p - 0.01)), np.quantile(x, min(1.0, p + 0.01))
            assert lo - 1e-9 <= q <= hi + 1e-9
        assert r.lower_fence == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1), rel=1e-9, abs=1e-12)


def test_anomaly_counts_roll_up(spark, sf001):
    counts = units.anomaly_counts(spark, sf001).toPandas()
    series_rows = counts[counts.level == "series"]
    for uid, grp in series_rows.groupby("unit_id"):
        unit = counts[(counts.level == "unit") & (counts.unit_id == uid)].iloc[0]
        assert unit.points_checked == grp.points_checked.sum()
        assert unit.anomalies_found == grp.anomalies_found.sum()
    total = counts[counts.level == "all"].iloc[0]
    assert total.points_checked == series_rows.points_checked.sum()


def test_anomaly_documents_agree_with_the_list(spark, sf001):
    flagged = units.flagged_anomalies(spark, sf001).toPandas()
    docs = units.anomalies_json(spark, sf001).collect()
    assert docs
    for r in docs:
        doc = json.loads(r["document"])
        mine = flagged[(flagged.unit_id == r["unit_id"]) & (flagged.metric == r["metric"])]
        assert doc["column"] == r["metric"]
        assert doc["anomalies_found"] == len(doc["anomalies"]) == len(mine)
        assert [a["date"] for a in doc["anomalies"]] == sorted(mine.date)


def test_timeline_has_history_then_forecast(spark, sf001):
    tl = units.timeline(spark, sf001)
    kinds = {r["kind"]: r["n"] for r in tl.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds["history"] == units.to_series(spark, sf001).count()
    assert kinds["forecast"] == 14 * units.seasonal_forecast(spark, sf001).count()


def test_detection_recall_matches_a_join(spark, sf001):
    got = units.detection_recall(spark, sf001).toPandas()
    scored = units.detect_anomalies(spark, sf001).toPandas()
    labels = duckdb_frame(sf001, "SELECT DISTINCT * FROM kpi_anomaly_labels")
    hits = scored[scored.is_anomaly][["unit_id", "metric", "date"]]
    hits = hits.assign(date=pd.to_datetime(hits.date), hit=True)
    labels = labels.assign(date=pd.to_datetime(labels.date))
    merged = labels.merge(hits, on=["unit_id", "metric", "date"], how="left")
    merged["group"] = merged.kind.where(~merged.kind.str.startswith("level_shift"), "level_shift")
    for r in got.itertuples():
        g = merged[(merged.metric == r.metric) & (merged.group == r.kind_group)]
        assert r.labels == len(g)
        assert r.found == int(g.hit.fillna(False).astype(bool).sum())
        assert r.flagged == int(scored[(scored.metric == r.metric)].is_anomaly.sum())


def test_detection_recall_scores_series_once(spark, sf001):
    plan = units.detection_recall(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_kpi_tiles_text(spark, sf001):
    tiles = units.kpi_tiles(spark, sf001).toPandas()
    for r in tiles.itertuples():
        assert r.label == r.metric.replace("_", " ").title()
        if r.last_value is not None and not pd.isna(r.last_value):
            assert r.value_text == f"{r.last_value:,.2f}"
        arrow = {"up": "▲", "down": "▼", "flat": "▬"}[r.trend_direction]
        assert r.delta_text.startswith(arrow + " ") and r.delta_text.endswith("% forecast")


def test_digest_lists_each_anomaly(spark, sf001):
    digests = units.metric_digest(spark, sf001).collect()
    flagged = units.flagged_anomalies(spark, sf001).toPandas()
    assert digests
    for r in digests:
        heading, *lines = r["digest"].split("\n")
        mine = flagged[(flagged.unit_id == r["unit_id"]) & (flagged.metric == r["metric"])]
        assert r["anomalies_found"] == len(mine) == len(lines)
        assert heading.startswith(f"unit_id {r['unit_id']}, ") and heading.endswith(f" {len(mine)} unusual days")
        assert [ln[2:12] for ln in lines] == sorted(mine.date)


def test_dated_forecast_follows_the_last_date(spark, sf001):
    import datetime

    dated = units.dated_forecast(spark, sf001).toPandas()
    docs = units.unit_forecast(spark, sf001).toPandas().set_index(["unit_id", "metric"])
    assert len(dated) == 14 * len(docs)
    for r in dated.itertuples():
        doc = docs.loc[(r.unit_id, r.metric)]
        assert r.date == doc.last_date + datetime.timedelta(days=int(r.step))
        assert r.forecast == doc.forecast_values[r.step - 1]
        assert r.lower_95 == doc.lower_bound_95[r.step - 1]
        assert r.method == doc.method
