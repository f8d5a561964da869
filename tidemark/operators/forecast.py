"""Seasonal forecast per series: Holt-Winters when the series is long enough, else the line.

Plan: windows number the present values of each series and add its least-squares line, and one
aggregate on the same partitioning makes a row of each series. Series with ``n >= 2m + 1`` (and
``m >= 2``) carry their values in that row, and the NumPy Holt-Winters kernel fits those of equal
length together. A fit with non-finite forecasts falls back to the line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numeric import (
    mean_of_array,
    pct_change,
    round_array,
    round_half_even,
    trend_direction,
)
from tidemark.operators.holtwinters import fit_holt_winters_many
from tidemark.operators.partitioning import spread
from tidemark.operators.trend import (
    BAND_Z,
    check_horizon,
    check_season,
    explode_steps,
    linear_fit,
    linear_forecast_arrays,
    present_points,
    recent_mean,
)

HOLT_WINTERS = "holt_winters"
LINEAR = "linear_trend_fallback"

HW_FIELDS = [
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("initial_level", T.DoubleType()),
    T.StructField("initial_trend", T.DoubleType()),
    T.StructField("initial_season", T.ArrayType(T.DoubleType())),
    T.StructField("sse", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
]


def _param(p: int | str, check) -> Column:
    if isinstance(p, str):
        return F.col(p).cast("int")
    check(p)
    return F.lit(int(p))


def join_series(left: DataFrame, right: DataFrame, series: Sequence[str], how: str) -> DataFrame:
    """Join two per-series frames on the series columns, treating null keys as equal."""
    series = list(series)
    renamed = right
    for i, k in enumerate(series):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
    cond = [left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(series)]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_rk{i}" for i in range(len(series))])


def _seasonal_values() -> Column:
    """Aggregate: the values of a series in order if it is long enough for its season, else none."""
    long_enough = (F.col("_m") >= 2) & (F.col("n") >= 2 * F.col("_m") + 1)
    placed = F.array_sort(F.collect_list(F.when(long_enough, F.struct("pos", "value"))))
    return F.transform(placed, lambda p: p["value"])


def _with_fits(rows: DataFrame) -> DataFrame:
    """One row per series with ``_values, _m, _h``: replace the first two by its ``_fit``, null without one."""
    kept = [f for f in rows.schema.fields if f.name not in ("_values", "_m")]
    schema = T.StructType([*kept, T.StructField("_fit", T.StructType(HW_FIELDS))])
    lists = [f.name for f in HW_FIELDS if isinstance(f.dataType, T.ArrayType)]
    names = [f.name for f in HW_FIELDS]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit_type = pa.struct([(c, pa.list_(pa.float64()) if c in lists else pa.float64()) for c in names])
        for batch in batches:
            fits: list[dict | None] = [None] * batch.num_rows
            alike: dict[tuple[int, int], list[int]] = {}
            for i, params in enumerate(zip(batch.column("_m").to_pylist(), batch.column("_h").to_pylist())):
                alike.setdefault(params, []).append(i)
            for (m, h), members in alike.items():
                values = [batch.column("_values")[i].values.to_numpy() for i in members]
                for i, found in zip(members, fit_holt_winters_many(values, m, h)):
                    fits[i] = found
            columns = [*[batch.column(f.name) for f in kept], pa.array(fits, fit_type)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(fit, schema)


def holt_winters(
    points: DataFrame, series: Sequence[str], horizon: int | str = 14, season: int | str = 7
) -> DataFrame:
    """Fit every series of :func:`present_points` with ``n >= 2m + 1`` and ``m >= 2``.

    One row per fitted series with the smoothing parameters, initial states, SSE, residual
    deviation (about the residual mean) and the forecast array. Series whose fit is not finite are
    absent.
    """
    h = _param(horizon, check_horizon)
    m = _param(season, check_season)
    rows = points.withColumn("_h", h).withColumn("_m", m).groupBy(*series).agg(
        F.first("_h").alias("_h"), F.first("_m").alias("_m"), _seasonal_values().alias("_values")
    )
    return _with_fits(rows.where(F.size("_values") > 0)).where("_fit is not null").select(*series, "_fit.*")


def seasonal_forecast(
    long: DataFrame,
    series: Sequence[str],
    horizon: int | str = 14,
    season: int | str = 7,
    digits: int | None = 2,
    order: Sequence[str] = ("date",),
    partitioned: bool = False,
) -> DataFrame:
    """The forecast document of every series with at least one present value.

    Columns: ``method, history_points, forecast_horizon, forecast_values, lower_bound_95,
    upper_bound_95, recent_avg, forecast_avg, pct_change_vs_recent, trend_direction`` and
    ``last_date``. Doubles are rounded to ``digits`` decimals (halves of the exact binary value
    to even) after the change and label are computed from unrounded numbers. Unless
    ``partitioned`` says the rows are already hash-partitioned on (a prefix of) the series key,
    they are spread on it first (see ``partitioning``).
    """
    series = list(series)
    h = _param(horizon, check_horizon)
    m = _param(season, check_season)
    if not partitioned:
        long = spread(long, series)
    points = present_points(long, series, order).withColumn("_h", h).withColumn("_m", m)
    gathered = [
        recent_mean(F.col("_m")).alias("recent_avg"), F.first("_h").alias("_h"), F.first("_m").alias("_m"),
        _seasonal_values().alias("_values"),
    ]
    lin = linear_forecast_arrays(_with_fits(linear_fit(points, series, gathered)), F.col("_h"))
    use_hw = F.col("_fit").isNotNull()
    seasonal = F.col("_fit.forecast")
    band = F.lit(BAND_Z) * F.col("_fit.sigma")
    fc = F.when(use_hw, seasonal).otherwise(F.col("forecast"))
    lower = F.when(use_hw, F.transform(seasonal, lambda v: v - band)).otherwise(F.col("lower"))
    upper = F.when(use_hw, F.transform(seasonal, lambda v: v + band)).otherwise(F.col("upper"))
    out = lin.select(
        *series,
        F.when(use_hw, F.lit(HOLT_WINTERS)).otherwise(F.lit(LINEAR)).alias("method"),
        F.col("n").cast("bigint").alias("history_points"),
        F.col("_h").cast("int").alias("forecast_horizon"),
        fc.alias("forecast_values"),
        lower.alias("lower_bound_95"),
        upper.alias("upper_bound_95"),
        F.col("recent_avg"),
        "last_date",
    )
    out = out.withColumn("forecast_avg", mean_of_array(F.col("forecast_values"))).withColumn(
        "pct_change_vs_recent", pct_change(F.col("forecast_avg"), F.col("recent_avg"))
    )
    out = out.withColumn("trend_direction", trend_direction(F.col("pct_change_vs_recent")))
    if digits is not None:
        for c in ["forecast_values", "lower_bound_95", "upper_bound_95"]:
            out = out.withColumn(c, round_array(c, digits))
        for c in ["recent_avg", "forecast_avg", "pct_change_vs_recent"]:
            out = out.withColumn(c, round_half_even(c, digits))
    return out.select(*series, *FORECAST_COLUMNS, "last_date")


FORECAST_COLUMNS = [
    "method",
    "history_points",
    "forecast_horizon",
    "forecast_values",
    "lower_bound_95",
    "upper_bound_95",
    "recent_avg",
    "forecast_avg",
    "pct_change_vs_recent",
    "trend_direction",
]


def dated_forecast(fc: DataFrame, series: Sequence[str]) -> DataFrame:
    """One row per series and step: date (last date + step days), forecast and band."""
    renamed = fc.select(
        *series,
        "method",
        "last_date",
        F.col("forecast_values").alias("forecast"),
        F.col("lower_bound_95").alias("lower_95"),
        F.col("upper_bound_95").alias("upper_95"),
    )
    steps = explode_steps(renamed, [*series, "method"], ["forecast", "lower_95", "upper_95"])
    return steps.select(*series, "step", "date", "method", "forecast", "lower_95", "upper_95")


def forecast_range(fc: DataFrame, series: Sequence[str]) -> DataFrame:
    """Lowest and highest (rounded) forecast value over the horizon."""
    return fc.select(
        *series,
        "method",
        F.array_min("forecast_values").alias("forecast_min"),
        F.array_max("forecast_values").alias("forecast_max"),
    )


def forecast_document(fc: DataFrame, series: Sequence[str], metric: str = "metric") -> DataFrame:
    """Per series, the forecast as JSON with the metric name (``column``) and ``last_date``."""
    doc = F.struct(
        *[F.col(c) for c in FORECAST_COLUMNS],
        F.col(metric).alias("column"),
        F.date_format("last_date", "yyyy-MM-dd").alias("last_date"),
    )
    return fc.select(*series, F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))
