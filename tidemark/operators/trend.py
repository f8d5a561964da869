"""Least-squares trend lines, recent averages and the linear fallback forecast.

Series here have null values removed and are renumbered ``0..n-1`` in date order (column ``pos``).
Horizon and season may be per-series columns (``horizon``, ``season``) so one plan can answer
requests with different parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import mean_of_array, pct_change, trend_direction

BAND_Z = 1.96


def check_horizon(h: int) -> None:
    if h < 1:
        raise ValueError(f"horizon must be at least 1, got {h}")


def check_season(m: int) -> None:
    if m < 1:
        raise ValueError(f"season length must be at least 1, got {m}")


def present_points(
    long: DataFrame, series: Sequence[str], order: Sequence[str] = ("date",)
) -> DataFrame:
    """Rows with a value, renumbered ``pos = 0..n-1`` per series, with the length ``n``.

    ``series_last`` keeps the last date of the whole series, null values included, which is the
    date forecasts are counted from.
    """
    series = list(series)
    whole = Window.partitionBy(*series)
    rows = long.withColumn("series_last", F.max("date").over(whole)).where(
        F.col("value").isNotNull()
    )
    w = Window.partitionBy(*series).orderBy(*order)
    return rows.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*series))
    )


def linear_fit(points: DataFrame, series: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per series: ``n, slope, intercept, sigma`` and the last date, from :func:`present_points`.

    The line is fitted over the whole series (window aggregates, computed once per series); sigma
    is the population deviation of the residuals ``value - fitted``. With one point the slope is 0
    and the intercept that value.
    """
    series = list(series)
    whole = Window.partitionBy(*series)
    slope = F.coalesce(F.regr_slope("value", "pos").over(whole), F.lit(0.0))
    lined = points.withColumn("_slope", slope).withColumn(
        "_intercept",
        F.coalesce(F.regr_intercept("value", "pos").over(whole), F.avg("value").over(whole)),
    )
    resid = F.col("value") - (F.col("_intercept") + F.col("_slope") * F.col("pos"))
    return lined.groupBy(*series).agg(
        F.first("n").cast("bigint").alias("n"),
        F.first("_slope").alias("slope"),
        F.first("_intercept").alias("intercept"),
        F.stddev_pop(resid).alias("sigma"),
        F.max("series_last").alias("last_date"),
        *extra,
    )


def recent_mean(season: Column | int) -> Column:
    """Aggregate: mean of the last ``season`` present values (all of them if fewer)."""
    m = season if isinstance(season, Column) else F.lit(season)
    return F.avg(F.when(F.col("pos") >= F.col("n") - m, F.col("value")))


def recent_count(season: Column | int) -> Column:
    m = season if isinstance(season, Column) else F.lit(season)
    return F.count(F.when(F.col("pos") >= F.col("n") - m, F.col("value")))


def linear_forecast_arrays(fit: DataFrame, horizon: Column | int) -> DataFrame:
    """Add ``forecast``, ``lower``, ``upper`` arrays: the line at ``n - 1 + k``, ``k = 1..h``."""
    h = horizon if isinstance(horizon, Column) else F.lit(horizon)
    steps = F.sequence(F.lit(1), h.cast("int"))
    fc = F.transform(
        steps,
        lambda k: F.col("intercept") + F.col("slope") * (F.col("n") - 1 + k).cast("double"),
    )
    band = F.lit(BAND_Z) * F.col("sigma")
    return (
        fit.withColumn("forecast", fc)
        .withColumn("lower", F.transform(F.col("forecast"), lambda v: v - band))
        .withColumn("upper", F.transform(F.col("forecast"), lambda v: v + band))
    )


def explode_steps(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per step from parallel forecast arrays; ``date`` is the last date plus ``step`` days."""
    zipped = F.arrays_zip(*[F.col(c) for c in cols])
    out = df.select(*keys, "last_date", F.posexplode(zipped).alias("_i", "_z"))
    return out.select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("step"),
        F.date_add(F.col("last_date"), (F.col("_i") + 1).cast("int")).alias("date"),
        *[F.col(f"_z.{c}").alias(c) for c in cols],
    )


def forecast_change(fc: DataFrame) -> DataFrame:
    """Add ``forecast_avg``, ``pct_change`` (vs ``recent_avg``) and ``trend_direction``."""
    return (
        fc.withColumn("forecast_avg", mean_of_array(F.col("forecast")))
        .withColumn("pct_change", pct_change(F.col("forecast_avg"), F.col("recent_avg")))
        .withColumn("trend_direction", trend_direction(F.col("pct_change")))
    )
