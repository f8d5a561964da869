"""Jobs over the daily KPI feed of reporting units (``unit_kpis``).

Every job takes ``(spark, base)`` where ``base`` is the folder holding the tables, reads the
current figures (latest load per unit and day), and returns a DataFrame. The series key is
``(unit_id, metric)``; current figures are hash-partitioned on ``unit_id`` once, and every later
window, aggregate and grouped model reuses that partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import anomaly as anom
from tidemark.operators import backtest, fences, forecast, inject, profile, report, series, trend, windows
from tidemark.operators import level_shifts as shifts
from tidemark.sources.kpis import KPI_VERSION, current_figures, read_unit_kpis
from tidemark.sources.sinks import write_outputs
from tidemark.sources.tables import read_table

KEYS = ["unit_id"]
SERIES = ["unit_id", "metric"]
NON_METRIC = ["unit_id", "date", KPI_VERSION]

WINDOW = 14
Z_THRESH = 3.0
CONTAMINATION = 0.03
HORIZON = 14
SEASON = 7


def unit_current(spark: SparkSession, base: str, cutoff: str | None = None) -> DataFrame:
    return current_figures(read_unit_kpis(spark, base), cutoff)


def unit_metrics(current: DataFrame) -> list[str]:
    return series.metric_columns(current, NON_METRIC)


def unit_series(current: DataFrame) -> DataFrame:
    """Long rows ``unit_id, date, metric, value`` with position ``t`` per unit."""
    long = series.to_series(current, KEYS, "date", unit_metrics(current))
    return series.with_position(long, SERIES)


def _long(spark: SparkSession, base: str) -> DataFrame:
    return unit_series(unit_current(spark, base))


# Series, positions and profile ---------------------------------------------------------------


def to_series(spark: SparkSession, base: str) -> DataFrame:
    """Wide current figures to long rows, one per unit, day and metric (nulls kept)."""
    return _long(spark, base).select("unit_id", "date", "metric", "value")


def select_metric(spark: SparkSession, base: str, name: str = "churn_rate") -> DataFrame:
    """One named metric of the current figures; an unknown name raises with the columns."""
    cur = unit_current(spark, base)
    return series.select_metric(cur, name, KEYS)


def series_index(spark: SparkSession, base: str) -> DataFrame:
    """Position ``t`` of each unit's current dates, 0..n-1 without holes."""
    return series.series_index(unit_current(spark, base), KEYS)


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    cur = unit_current(spark, base)
    return profile.dataset_profile(cur, KEYS, unit_metrics(cur))


def metric_stats(spark: SparkSession, base: str) -> DataFrame:
    return profile.metric_stats(_long(spark, base), SERIES)


def last_value(spark: SparkSession, base: str) -> DataFrame:
    return profile.last_value(_long(spark, base), SERIES)


def period_change(spark: SparkSession, base: str) -> DataFrame:
    out = profile.period_change(_long(spark, base), SERIES)
    return out.select(*SERIES, "base", "last", "pct_change_7d")


def metric_summary(spark: SparkSession, base: str) -> DataFrame:
    return profile.metric_summary(_long(spark, base), SERIES)


def summary_json(spark: SparkSession, base: str) -> DataFrame:
    cur = unit_current(spark, base)
    prof = profile.dataset_profile(cur, KEYS, unit_metrics(cur))
    summ = profile.metric_summary(unit_series(cur), SERIES)
    return profile.summary_document(prof, summ, KEYS)


def recent_average(spark: SparkSession, base: str, season: int = SEASON) -> DataFrame:
    pts = trend.present_points(_long(spark, base), SERIES)
    return pts.groupBy(*SERIES).agg(
        trend.recent_count(season).cast("int").alias("points"),
        trend.recent_mean(season).alias("recent_avg"),
    )


# Rolling detectors ---------------------------------------------------------------------------


def rolling_median(spark: SparkSession, base: str, window: int = WINDOW) -> DataFrame:
    out = windows.rolling_median(_long(spark, base), SERIES, window)
    return out.select(*SERIES, "date", "rolling_median")


def fill_missing(spark: SparkSession, base: str, window: int = WINDOW) -> DataFrame:
    out = windows.baseline(_long(spark, base), SERIES, window)
    return out.select(*SERIES, "date", "baseline")


def detrend(spark: SparkSession, base: str, window: int = WINDOW) -> DataFrame:
    out = windows.detrend(_long(spark, base), SERIES, window)
    return out.select(*SERIES, "date", "value", "residual")


def rolling_std(spark: SparkSession, base: str, window: int = WINDOW) -> DataFrame:
    resid = windows.detrend(_long(spark, base), SERIES, window)
    return windows.rolling_std(resid, SERIES, window).select(*SERIES, "date", "rolling_std")


def safe_scale(spark: SparkSession, base: str, window: int = WINDOW) -> DataFrame:
    resid = windows.detrend(_long(spark, base), SERIES, window)
    out = windows.safe_scale(windows.rolling_std(resid, SERIES, window), SERIES)
    return out.select(*SERIES, "date", "scale")


def zscore_flags(
    spark: SparkSession, base: str, window: int = WINDOW, z_thresh: float = Z_THRESH
) -> DataFrame:
    out = windows.score_z(_long(spark, base), SERIES, window, z_thresh)
    return out.select(*SERIES, "date", "z", "flag_z")


def iqr_fences(spark: SparkSession, base: str, window: int = WINDOW) -> DataFrame:
    resid = windows.detrend(_long(spark, base), SERIES, window)
    return fences.iqr_fences(resid, SERIES)


def approx_residual_fences(spark: SparkSession, base: str, window: int = WINDOW) -> DataFrame:
    resid = windows.detrend(_long(spark, base), SERIES, window)
    return fences.approx_iqr_fences(resid, SERIES)


def iqr_flags(spark: SparkSession, base: str, window: int = WINDOW) -> DataFrame:
    resid = windows.detrend(_long(spark, base), SERIES, window)
    return fences.iqr_flags(resid, SERIES).select(*SERIES, "date", "residual", "flag_iqr")


def unit_scores(
    spark: SparkSession,
    base: str,
    window: int = WINDOW,
    z_thresh: float = Z_THRESH,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """The full detector output for every unit series (raw flags included)."""
    return anom.detect_anomalies(
        _long(spark, base), SERIES, window, z_thresh, contamination, partitioned=True
    )


def isolation_forest_flags(spark: SparkSession, base: str) -> DataFrame:
    """The forest vote per series row, with the unrounded residual it was trained on."""
    out = unit_scores(spark, base)
    return out.select(
        *SERIES, "date", "value", F.col("residual_raw").alias("residual"), "flag_iso"
    )


def detect_anomalies(spark: SparkSession, base: str) -> DataFrame:
    out = unit_scores(spark, base)
    return out.select(*SERIES, "date", *anom.SCORED_COLUMNS)


def flagged_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return anom.flagged_anomalies(unit_scores(spark, base), SERIES)


def level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of every numeric series that lie apart from what came before, lasting or short."""
    return shifts.level_shifts(_long(spark, base).where("metric != 'promo_day'"), SERIES)


def anomaly_counts(spark: SparkSession, base: str) -> DataFrame:
    return anom.anomaly_counts(unit_scores(spark, base), KEYS)


def anomalies_json(spark: SparkSession, base: str) -> DataFrame:
    return anom.anomalies_document(unit_scores(spark, base), SERIES)


# Forecasts -----------------------------------------------------------------------------------


def linear_trend_fit(spark: SparkSession, base: str) -> DataFrame:
    pts = trend.present_points(_long(spark, base), SERIES)
    return trend.linear_fit(pts, SERIES).select(*SERIES, "n", "slope", "intercept", "sigma")


def linear_forecast(spark: SparkSession, base: str, horizon: int = HORIZON) -> DataFrame:
    trend.check_horizon(horizon)
    pts = trend.present_points(_long(spark, base), SERIES)
    fc = trend.linear_forecast_arrays(trend.linear_fit(pts, SERIES), horizon)
    steps = trend.explode_steps(fc, SERIES, ["forecast", "lower", "upper"])
    return steps.select(
        *SERIES,
        "step",
        "date",
        "forecast",
        F.col("lower").alias("lower_95"),
        F.col("upper").alias("upper_95"),
    )


def holt_winters_forecast(
    spark: SparkSession, base: str, horizon: int = HORIZON, season: int = SEASON
) -> DataFrame:
    pts = trend.present_points(_long(spark, base), SERIES)
    return forecast.holt_winters(pts, SERIES, horizon, season)


def unit_forecast(
    spark: SparkSession, base: str, horizon: int = HORIZON, season: int = SEASON
) -> DataFrame:
    return forecast.seasonal_forecast(_long(spark, base), SERIES, horizon, season, partitioned=True)


def seasonal_forecast(spark: SparkSession, base: str) -> DataFrame:
    return unit_forecast(spark, base).drop("last_date")


def forecast_change(
    spark: SparkSession, base: str, horizon: int = HORIZON, season: int = SEASON
) -> DataFrame:
    pts = trend.present_points(_long(spark, base), SERIES)
    fit = trend.linear_fit(pts, SERIES, extra=[trend.recent_mean(season).alias("recent_avg")])
    fc = trend.forecast_change(trend.linear_forecast_arrays(fit, horizon))
    return fc.select(*SERIES, "recent_avg", "forecast_avg", "pct_change", "trend_direction")


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How far six past forecasts of every series were off, each made from earlier values only."""
    return backtest.rolling_origin(_long(spark, base), SERIES, HORIZON, SEASON, partitioned=True)


def forecast_range(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_range(unit_forecast(spark, base), SERIES)


def dated_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast.dated_forecast(unit_forecast(spark, base), SERIES)


def forecast_json(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_document(unit_forecast(spark, base), SERIES)


# Combined outputs ----------------------------------------------------------------------------


def kpi_tiles(spark: SparkSession, base: str) -> DataFrame:
    long = _long(spark, base)
    summ = profile.metric_summary(long, SERIES)
    fc = forecast.seasonal_forecast(long, SERIES, HORIZON, SEASON, partitioned=True)
    return report.kpi_tiles(summ, fc, SERIES)


def timeline(spark: SparkSession, base: str) -> DataFrame:
    long = _long(spark, base)
    scored = anom.detect_anomalies(long, SERIES, WINDOW, Z_THRESH, CONTAMINATION, partitioned=True)
    fc = forecast.seasonal_forecast(long, SERIES, HORIZON, SEASON, partitioned=True)
    return report.timeline(scored, fc, SERIES)


def metric_digest(spark: SparkSession, base: str) -> DataFrame:
    long = _long(spark, base)
    scored = anom.detect_anomalies(long, SERIES, WINDOW, Z_THRESH, CONTAMINATION, partitioned=True)
    fc = forecast.seasonal_forecast(long, SERIES, HORIZON, SEASON, partitioned=True)
    return report.metric_digest(fc, scored, SERIES)


def analysis_bundle_of(cur: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per unit of current figures: the summary document, forecasts and anomaly lists by metric.

    The anomaly entries carry date, value, z-score and votes (no residual), as a narrator is
    given them. Everything else is what the separate jobs compute.
    """
    long = unit_series(cur)
    prof = profile.dataset_profile(cur, KEYS, unit_metrics(cur))
    summ = profile.summary_document(prof, profile.metric_summary(long, SERIES), KEYS)
    fc = forecast.forecast_document(forecast.seasonal_forecast(long, SERIES, horizon, SEASON, partitioned=True), SERIES)
    scored = anom.detect_anomalies(long, SERIES, WINDOW, Z_THRESH, CONTAMINATION, partitioned=True)
    an = anom.anomalies_document(scored, SERIES, with_residual=False)
    fc_map = fc.groupBy(*KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "document"))).alias("forecasts")
    )
    an_map = an.groupBy(*KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "document"))).alias("anomalies")
    )
    return (
        summ.withColumnRenamed("document", "summary")
        .join(fc_map, KEYS, "left")
        .join(an_map, KEYS, "left")
    )


def analysis_bundle(spark: SparkSession, base: str) -> DataFrame:
    """The analysis bundle of every unit over its current figures."""
    return analysis_bundle_of(unit_current(spark, base))


def run_series(
    long: DataFrame, keys: list[str], job: str, horizon: int = HORIZON, order: tuple[str, ...] = ("date",)
) -> DataFrame:
    """Analyse every series of ``long``, hash-partitioned on (a prefix of) ``keys``, and write it all out.

    Writes dated forecasts, flagged anomalies and a text digest per series, and returns the results
    per series (method, trend, change, forecast mean, anomaly count). The series rows are kept
    (spilling to disk) for the run, the forecast documents are written first and read back, and the
    scored rows are kept while the anomaly list, counts and digests are derived from them, so the
    source is read once and no model is fitted twice.
    """
    spark = long.sparkSession
    long = long.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fc = forecast.seasonal_forecast(long, keys, horizon, SEASON, order=order, partitioned=True)
        fc = write_outputs(spark, job, {"forecasts": fc})["forecasts"]
        scored = anom.detect_anomalies(
            long, keys, WINDOW, Z_THRESH, CONTAMINATION, partitioned=True
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            anomalous = scored.where(F.col("is_anomaly"))
            counts = scored.groupBy(*keys).agg(
                F.count_if("is_anomaly").alias("anomalies_found")
            )
            results = forecast.join_series(fc, counts, keys, "left").select(
                *keys,
                "method",
                "history_points",
                "trend_direction",
                "pct_change_vs_recent",
                "forecast_avg",
                F.coalesce("anomalies_found", F.lit(0)).cast("bigint").alias("anomalies_found"),
            )
            written = write_outputs(
                spark,
                job,
                {
                    "dated_forecasts": forecast.dated_forecast(fc, keys),
                    "anomalies": anom.flagged_anomalies(anomalous, keys),
                    "digest": report.metric_digest(fc, anomalous, keys),
                    "results": results,
                },
            )
        finally:
            scored.unpersist()
    finally:
        long.unpersist()
    return written["results"]


def deterministic_run(spark: SparkSession, base: str, horizon: int = HORIZON) -> DataFrame:
    """The unnarrated run over the current figures: see :func:`run_series` for what it writes."""
    return run_series(_long(spark, base), SERIES, "deterministic_run", horizon)


def detection_recall(spark: SparkSession, base: str) -> DataFrame:
    """How many planted anomaly labels of each metric and kind the detector finds.

    A label is found when its unit, metric and first date is an anomalous point of the current
    figures. ``flagged`` counts every anomalous point of the metric, labelled or not.
    """
    labels = read_table(spark, base, "kpi_anomaly_labels").distinct()
    kind_group = F.when(F.col("kind").startswith("level_shift"), F.lit("level_shift")).otherwise(
        F.col("kind")
    )
    kinds = labels.groupBy("unit_id", "metric", "date").agg(F.collect_list(F.struct(kind_group.alias("kind_group"))).alias("kinds"))
    anomalous = unit_scores(spark, base).where("is_anomaly").select(*SERIES, "date", F.lit(True).alias("anomalous"))
    # A point counts once for each of its labels and, as a null, once for itself: one pass of the detector serves both.
    counted = F.explode(F.concat(F.coalesce("kinds", F.array()), F.array(F.lit(None)))).alias("label")
    points = kinds.join(anomalous, [*SERIES, "date"], "full").select("metric", "anomalous", counted)
    per_kind = points.groupBy("metric", F.col("label").isNull().alias("_all"), "label.kind_group").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if("anomalous").alias("found")
    )
    flagged = F.max(F.when(F.col("_all"), F.col("found"))).over(Window.partitionBy("metric"))
    out = per_kind.withColumn("flagged", flagged).where(~F.col("_all"))
    return out.select(
        "metric",
        "kind_group",
        F.col("labels").cast("bigint"),
        F.col("found").cast("bigint"),
        F.col("flagged").cast("bigint"),
    )


# Labelled test data --------------------------------------------------------------------------


def inject_spike(
    spark: SparkSession, base: str, metric: str = "revenue", position: int = 100, factor: float = 2.4
) -> DataFrame:
    out = inject.inject(_long(spark, base), KEYS, [inject.Spike(metric, position, factor)])
    return out.select(*SERIES, "date", "value")


def inject_level_shift(
    spark: SparkSession,
    base: str,
    metric: str = "churn_rate",
    first: int = 260,
    last: int = 264,
    delta: float = 0.02,
) -> DataFrame:
    out = inject.inject(_long(spark, base), KEYS, [inject.LevelShift(metric, first, last, delta)])
    return out.select(*SERIES, "date", "value")


def injection_labels(spark: SparkSession, base: str) -> DataFrame:
    idx = series.series_index(unit_current(spark, base), KEYS)
    return inject.injection_labels(idx, KEYS)


# Reference SQL (DuckDB, tables registered as views under their names) ------------------------
# Each constant states what the job of the same name returns; the tests compare the two.

CURRENT_FIGURES_SQL = """
cur AS (
  SELECT * FROM unit_kpis
  QUALIFY row_number() OVER (PARTITION BY unit_id, date ORDER BY loaded_at DESC) = 1
)"""

UNIT_SERIES_SQL = (
    "WITH"
    + CURRENT_FIGURES_SQL
    + """,
long AS (
  SELECT unit_id, date, 'revenue' AS metric,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS value FROM cur
  UNION ALL SELECT unit_id, date, 'units_sold', CAST(units_sold AS DOUBLE) FROM cur
  UNION ALL SELECT unit_id, date, 'active_customers', CAST(active_customers AS DOUBLE) FROM cur
  UNION ALL SELECT unit_id, date, 'churn_rate',
         CASE WHEN isnan(churn_rate) THEN NULL ELSE churn_rate END FROM cur
  UNION ALL SELECT unit_id, date, 'promo_day', CAST(promo_day AS DOUBLE) FROM cur
),
pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY unit_id, metric ORDER BY date) - 1 AS INTEGER) AS t,
         count(*) OVER (PARTITION BY unit_id, metric) AS n
  FROM long
)"""
)

DETECTOR_SQL = (
    UNIT_SERIES_SQL
    + """,
rm AS (
  SELECT *, CASE WHEN count(value) OVER w >= 4 THEN median(value) OVER w END AS rolling_median
  FROM pos
  WINDOW w AS (PARTITION BY unit_id, metric ORDER BY t ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING)
),
bl AS (
  SELECT *, coalesce(rolling_median,
      last_value(rolling_median IGNORE NULLS) OVER (PARTITION BY unit_id, metric ORDER BY t DESC
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      last_value(rolling_median IGNORE NULLS) OVER (PARTITION BY unit_id, metric ORDER BY t
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS baseline
  FROM rm
),
res AS (SELECT *, value - baseline AS residual FROM bl),
rs AS (
  SELECT *, CASE WHEN count(residual) OVER w >= 4 THEN stddev_samp(residual) OVER w END AS raw_std
  FROM res
  WINDOW w AS (PARTITION BY unit_id, metric ORDER BY t ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
sd AS (
  SELECT *, coalesce(raw_std,
      last_value(raw_std IGNORE NULLS) OVER (PARTITION BY unit_id, metric ORDER BY t DESC
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      last_value(raw_std IGNORE NULLS) OVER (PARTITION BY unit_id, metric ORDER BY t
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS rolling_std,
      stddev_samp(residual) OVER (PARTITION BY unit_id, metric) AS overall
  FROM rs
),
sc AS (
  SELECT *, CASE WHEN rolling_std = 0 THEN (CASE WHEN overall = 0 THEN 1.0 ELSE overall END)
                 ELSE rolling_std END AS scale
  FROM sd
),
zs AS (
  SELECT *, residual / scale AS z, coalesce(abs(residual / scale) > 3.0, false) AS flag_z FROM sc
),
fences AS (
  SELECT unit_id, metric,
         quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.75) AS q3
  FROM res GROUP BY unit_id, metric
)"""
)

PRESENT_SQL = (
    UNIT_SERIES_SQL
    + """,
pts AS (
  SELECT unit_id, metric, date, value,
         max(date) OVER (PARTITION BY unit_id, metric) AS series_last
  FROM pos
),
present AS (
  SELECT *, row_number() OVER (PARTITION BY unit_id, metric ORDER BY date) - 1 AS p,
         count(*) OVER (PARTITION BY unit_id, metric) AS np
  FROM pts WHERE value IS NOT NULL
),
fit AS (
  SELECT unit_id, metric, count(*) AS n,
         coalesce(regr_slope(value, p), 0.0) AS slope,
         coalesce(regr_intercept(value, p), avg(value)) AS intercept,
         max(series_last) AS last_date,
         avg(CASE WHEN p >= np - 7 THEN value END) AS recent_avg
  FROM present GROUP BY unit_id, metric
),
fit_sigma AS (
  SELECT f.*, sqrt(avg(power(x.value - (f.intercept + f.slope * x.p), 2)) -
                   power(avg(x.value - (f.intercept + f.slope * x.p)), 2)) AS sigma
  FROM fit f JOIN present x USING (unit_id, metric)
  GROUP BY ALL
)"""
)

TO_SERIES_SQL = UNIT_SERIES_SQL + "\nSELECT unit_id, date, metric, value FROM pos"

SELECT_METRIC_SQL = (
    "WITH"
    + CURRENT_FIGURES_SQL
    + "\nSELECT unit_id, date, CASE WHEN isnan(churn_rate) THEN NULL ELSE churn_rate END AS value FROM cur"
)

SERIES_INDEX_SQL = (
    "WITH"
    + CURRENT_FIGURES_SQL
    + "\nSELECT unit_id, date, CAST(row_number() OVER (PARTITION BY unit_id ORDER BY date) - 1 AS INTEGER) AS t FROM cur"
)

DATASET_PROFILE_SQL = (
    "WITH"
    + CURRENT_FIGURES_SQL
    + """
SELECT unit_id, count(*) AS row_count, strftime(min(date), '%Y-%m-%d') AS start_date,
       strftime(max(date), '%Y-%m-%d') AS end_date,
       ['revenue', 'units_sold', 'active_customers', 'churn_rate', 'promo_day'] AS numeric_columns
FROM cur GROUP BY unit_id"""
)

METRIC_STATS_SQL = (
    UNIT_SERIES_SQL
    + """
SELECT unit_id, metric, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max
FROM pos GROUP BY unit_id, metric"""
)

LAST_VALUE_SQL = (
    UNIT_SERIES_SQL
    + """
SELECT unit_id, metric, date AS last_date, value AS last_value FROM pos WHERE t = n - 1"""
)

PERIOD_CHANGE_SQL = (
    UNIT_SERIES_SQL
    + """,
pc AS (
  SELECT unit_id, metric,
         max(CASE WHEN t = (CASE WHEN n >= 8 THEN n - 8 ELSE 0 END) THEN value END) AS base,
         max(CASE WHEN t = n - 1 THEN value END) AS last
  FROM pos GROUP BY unit_id, metric
)
SELECT unit_id, metric, base, last,
       CASE WHEN base IS NULL OR last IS NULL THEN NULL WHEN base = 0 THEN 0.0
            ELSE (last - base) / base * 100 END AS pct_change_7d
FROM pc"""
)

METRIC_SUMMARY_SQL = (
    UNIT_SERIES_SQL
    + """,
agg AS (
  SELECT unit_id, metric, avg(value) AS mean, stddev_samp(value) AS std,
         min(value) AS min, max(value) AS max,
         max(CASE WHEN t = (CASE WHEN n >= 8 THEN n - 8 ELSE 0 END) THEN value END) AS base,
         max(CASE WHEN t = n - 1 THEN value END) AS last
  FROM pos GROUP BY unit_id, metric
),
fig AS (
  SELECT unit_id, metric, mean, std, min, max, last AS last_value,
         CASE WHEN base IS NULL OR last IS NULL THEN NULL WHEN base = 0 THEN 0.0
              ELSE (last - base) / base * 100 END AS pct_change_7d
  FROM agg
)
SELECT unit_id, metric,
       printf('%.2f', mean)::DOUBLE + 0.0 AS mean, printf('%.2f', std)::DOUBLE + 0.0 AS std,
       printf('%.2f', min)::DOUBLE + 0.0 AS min, printf('%.2f', max)::DOUBLE + 0.0 AS max,
       printf('%.2f', last_value)::DOUBLE + 0.0 AS last_value,
       printf('%.2f', pct_change_7d)::DOUBLE + 0.0 AS pct_change_7d
FROM fig"""
)

RECENT_AVERAGE_SQL = (
    PRESENT_SQL
    + """
SELECT unit_id, metric, CAST(count(CASE WHEN p >= np - 7 THEN 1 END) AS INTEGER) AS points,
       avg(CASE WHEN p >= np - 7 THEN value END) AS recent_avg
FROM present GROUP BY unit_id, metric"""
)

ROLLING_MEDIAN_SQL = DETECTOR_SQL + "\nSELECT unit_id, metric, date, rolling_median FROM rm"
FILL_MISSING_SQL = DETECTOR_SQL + "\nSELECT unit_id, metric, date, baseline FROM bl"
DETREND_SQL = DETECTOR_SQL + "\nSELECT unit_id, metric, date, value, residual FROM res"
ROLLING_STD_SQL = DETECTOR_SQL + "\nSELECT unit_id, metric, date, rolling_std FROM sd"
SAFE_SCALE_SQL = DETECTOR_SQL + "\nSELECT unit_id, metric, date, scale FROM sc"
ZSCORE_FLAGS_SQL = DETECTOR_SQL + "\nSELECT unit_id, metric, date, z, flag_z FROM zs"
IQR_FENCES_SQL = (
    DETECTOR_SQL
    + """
SELECT unit_id, metric, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM fences"""
)
IQR_FLAGS_SQL = (
    DETECTOR_SQL
    + """
SELECT r.unit_id, r.metric, r.date, r.residual,
       coalesce(r.residual < f.q1 - 1.5 * (f.q3 - f.q1) OR r.residual > f.q3 + 1.5 * (f.q3 - f.q1), false)
         AS flag_iqr
FROM res r JOIN fences f USING (unit_id, metric)"""
)

LINEAR_TREND_FIT_SQL = (
    PRESENT_SQL + "\nSELECT unit_id, metric, n, slope, intercept, sigma FROM fit_sigma"
)

LINEAR_FORECAST_SQL = (
    PRESENT_SQL
    + """
SELECT unit_id, metric, CAST(k AS INTEGER) AS step, CAST(last_date + CAST(k AS INTEGER) AS DATE) AS date,
       intercept + slope * (n - 1 + k) AS forecast,
       intercept + slope * (n - 1 + k) - 1.96 * sigma AS lower_95,
       intercept + slope * (n - 1 + k) + 1.96 * sigma AS upper_95
FROM fit_sigma, range(1, 15) AS r(k)"""
)

FORECAST_CHANGE_SQL = (
    PRESENT_SQL
    + """,
chg AS (
  SELECT unit_id, metric, recent_avg,
         intercept + slope * (n - 1 + 7.5) AS forecast_avg
  FROM fit_sigma
)
SELECT unit_id, metric, recent_avg, forecast_avg,
       CASE WHEN recent_avg = 0 THEN 0.0 ELSE (forecast_avg - recent_avg) / recent_avg * 100 END
         AS pct_change,
       CASE WHEN recent_avg = 0 THEN 'flat'
            WHEN (forecast_avg - recent_avg) / recent_avg * 100 > 1 THEN 'up'
            WHEN (forecast_avg - recent_avg) / recent_avg * 100 < -1 THEN 'down' ELSE 'flat' END
         AS trend_direction
FROM chg"""
)

INJECT_SPIKE_SQL = (
    UNIT_SERIES_SQL
    + """
SELECT unit_id, metric, date,
       CASE WHEN metric = 'revenue' AND t = least(100, n - 1) THEN value * 2.4 ELSE value END AS value
FROM pos"""
)

INJECT_LEVEL_SHIFT_SQL = (
    UNIT_SERIES_SQL
    + """,
b AS (SELECT *, least(260, greatest(0, n - 6)) AS s FROM pos)
SELECT unit_id, metric, date,
       CASE WHEN metric = 'churn_rate' AND t BETWEEN s AND least(s + 4, n - 1) THEN value + 0.02
            ELSE value END AS value
FROM b"""
)

INJECTION_LABELS_SQL = (
    "WITH"
    + CURRENT_FIGURES_SQL
    + """,
idx AS (
  SELECT unit_id, date, row_number() OVER (PARTITION BY unit_id ORDER BY date) - 1 AS t,
         count(*) OVER (PARTITION BY unit_id) AS n
  FROM cur
),
spec AS (
  SELECT * FROM (VALUES ('revenue', 100, 'spike'), ('units_sold', 150, 'spike'),
                        ('revenue', 210, 'drop'), ('active_customers', 320, 'drop'))
         AS s(metric, p, kind)
)
SELECT i.unit_id, i.date, s.metric, s.kind FROM idx i JOIN spec s ON i.t = least(s.p, i.n - 1)
UNION ALL
SELECT unit_id, date, 'churn_rate',
       'level_shift x' || CAST(least(least(260, greatest(0, n - 6)) + 4, n - 1)
                               - least(260, greatest(0, n - 6)) + 1 AS VARCHAR) || 'd'
FROM idx WHERE t = least(260, greatest(0, n - 6))"""
)
