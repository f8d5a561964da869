"""Rolling-origin backtest: forecast past stretches of a series from earlier values only.

Every series fans out to one shorter series per fold, so all folds are fitted by the same stage as
ordinary forecasts, and no fold can see the values that it is tested on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import mean_of_array, round_half_even
from tidemark.operators.forecast import seasonal_forecast
from tidemark.operators.partitioning import spread
from tidemark.operators.trend import present_points

# A value this little outside the band still counts as covered.
BAND_SLACK = 1e-6


def rolling_origin(
    long: DataFrame, series: Sequence[str], horizon: int = 14, season: int = 7, folds: int = 6, partitioned: bool = False
) -> DataFrame:
    """One row per series and fold: how far the forecasts of ``horizon`` past values were off.

    Fold ``k`` tests the values from position ``n - horizon * k`` on and learns from those before;
    folds without any are absent. ``mae`` is the mean absolute error, ``baseline_mae`` that of the
    recent average taken as every forecast, ``covered`` how many tested values lie in the band.
    """
    series = list(series)
    keys = [*series, "fold"]
    if not partitioned:
        long = spread(long, series)
    points = present_points(long, series)
    before = F.col("n") - horizon * F.col("fold")
    known = points.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds)))).where(F.col("pos") < before)
    fc = seasonal_forecast(known.select(*keys, "date", "value"), keys, horizon, season, digits=None, partitioned=True)
    tested = points.withColumn("fold", F.ceil((F.col("n") - F.col("pos")) / horizon).cast("int"))
    tested = tested.where((F.col("fold") <= folds) & (before >= 1)).groupBy(*keys).agg(
        F.first(before).cast("bigint").alias("train_points"),
        F.min("date").alias("test_start"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda p: p["value"]).alias("_values"),
    )
    off = lambda forecast: round_half_even(mean_of_array(forecast), 9)
    pairs = F.arrays_zip(F.col("_values").alias("v"), F.col("lower_bound_95").alias("lo"), F.col("upper_bound_95").alias("hi"))
    inside = F.filter(pairs, lambda p: (p["v"] >= p["lo"] - BAND_SLACK) & (p["v"] <= p["hi"] + BAND_SLACK))
    return tested.join(fc, keys).select(
        *keys, "train_points", "test_start", "method",
        off(F.zip_with("_values", "forecast_values", lambda v, f: F.abs(v - f))).alias("mae"),
        off(F.transform("_values", lambda v: F.abs(v - F.col("recent_avg")))).alias("baseline_mae"),
        F.size(inside).alias("covered"),
    )
