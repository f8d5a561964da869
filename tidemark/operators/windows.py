"""Rolling-window detectors over series rows, all as Spark window functions on one partitioning.

Every window is partitioned by the series columns and ordered by position ``t``, with *row*
frames (one row per day is assumed, calendar gaps are not filled). Catalyst plans them with a
single exchange on the series columns; only the sort order changes between steps.

Frames, for window ``w`` and minimum count ``max(3, w // 3)`` of non-null values:

* rolling median: centred, ``t - w//2 .. t + (w-1)//2`` (7 before and 6 after at 14);
* rolling deviation: trailing, ``t - w + 1 .. t``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def min_count(window: int) -> int:
    return max(3, window // 3)


def check_window(window: int) -> None:
    if window < 3:
        raise ValueError(f"window must be at least 3, got {window}")


def _ordered(series: Sequence[str], order: str = "t"):
    return Window.partitionBy(*series).orderBy(order)


def fill_column(c: str, series: Sequence[str], order: str = "t") -> Column:
    """Fill nulls backward (nearest later non-null) first, then forward (nearest earlier).

    Both fills are running ``last(ignorenulls)`` frames: the backward one over a descending order.
    A frame reaching to ``unboundedFollowing`` would be quadratic in the series length.
    """
    upto = Window.unboundedPreceding, Window.currentRow
    later = F.last(c, ignorenulls=True).over(
        Window.partitionBy(*series).orderBy(F.col(order).desc()).rowsBetween(*upto)
    )
    earlier = F.last(c, ignorenulls=True).over(_ordered(series, order).rowsBetween(*upto))
    return F.coalesce(F.col(c), later, earlier)


def rolling_median(
    long: DataFrame, series: Sequence[str], window: int = 14, out: str = "rolling_median"
) -> DataFrame:
    """Centred median of non-null values; null when the frame holds too few of them."""
    check_window(window)
    frame = _ordered(series).rowsBetween(-(window // 2), (window - 1) // 2)
    med = F.percentile(F.col("value"), F.lit(0.5)).over(frame)
    cnt = F.count("value").over(frame)
    return long.withColumn(out, F.when(cnt >= min_count(window), med))


def baseline(long: DataFrame, series: Sequence[str], window: int = 14) -> DataFrame:
    """Rolling median filled backward then forward within each series (column ``baseline``)."""
    med = rolling_median(long, series, window, out="_rolling_median")
    return med.withColumn("baseline", fill_column("_rolling_median", series)).drop(
        "_rolling_median"
    )


def detrend(long: DataFrame, series: Sequence[str], window: int = 14) -> DataFrame:
    """``residual = value - baseline`` (null when either is null); keeps ``baseline``."""
    return baseline(long, series, window).withColumn(
        "residual", F.col("value") - F.col("baseline")
    )


def rolling_std(
    resid: DataFrame, series: Sequence[str], window: int = 14, out: str = "rolling_std"
) -> DataFrame:
    """Trailing sample deviation of residuals, filled like the baseline at the series edges."""
    check_window(window)
    frame = _ordered(series).rowsBetween(-(window - 1), 0)
    raw = F.when(
        F.count("residual").over(frame) >= min_count(window),
        F.stddev_samp("residual").over(frame),
    )
    return (
        resid.withColumn("_raw_std", raw)
        .withColumn(out, fill_column("_raw_std", series))
        .drop("_raw_std")
    )


def safe_scale(scaled: DataFrame, series: Sequence[str], overall: Column | None = None) -> DataFrame:
    """Replace a rolling deviation of exactly 0 by the series' residual deviation, or 1.0.

    The series deviation is the sample deviation of all non-null residuals (null under 2), unless
    ``overall`` already holds it. A null rolling deviation stays null.
    """
    if overall is None:
        overall = F.stddev_samp("residual").over(Window.partitionBy(*series))
    rs = F.col("rolling_std")
    replacement = F.when(overall == 0, F.lit(1.0)).otherwise(overall)
    return scaled.withColumn("scale", F.when(rs == 0, replacement).otherwise(rs))


def zscore(scaled: DataFrame, z_thresh: float | Column = 3.0) -> DataFrame:
    """``z = residual / scale`` and ``flag_z = |z| > z_thresh`` (false when z is null)."""
    thresh = z_thresh if isinstance(z_thresh, Column) else F.lit(float(z_thresh))
    z = F.try_divide(F.col("residual"), F.col("scale"))
    return scaled.withColumn("z", z).withColumn(
        "flag_z", F.coalesce(F.abs(F.col("z")) > thresh, F.lit(False))
    )


def score_z(
    long: DataFrame, series: Sequence[str], window: int = 14, z_thresh: float | Column = 3.0
) -> DataFrame:
    """Residual, scale and z-score vote for every row, in one partitioning."""
    resid = detrend(long, series, window)
    return zscore(safe_scale(rolling_std(resid, series, window), series), z_thresh)
