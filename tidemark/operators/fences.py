"""Tukey fences on residuals: quartiles over a whole series, 1.5 interquartile ranges beyond."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.numbering import number_rows

FENCE_K = 1.5
# Size of a quantile sketch: with it, ranks are off by about 0.15%.
SKETCH_K = 2_000
SHORT = 400


def _fences(q) -> list:
    q1, q3 = q[0], q[1]
    iqr = q3 - q1
    return [
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - F.lit(FENCE_K) * iqr).alias("lower_fence"),
        (q3 + F.lit(FENCE_K) * iqr).alias("upper_fence"),
    ]


def iqr_fences(resid: DataFrame, series: Sequence[str]) -> DataFrame:
    """Exact, linearly interpolated quartiles of non-null residuals per series (null if none)."""
    q = F.percentile(F.col("residual"), F.array(F.lit(0.25), F.lit(0.75)))
    out = resid.groupBy(*series).agg(q.alias("_q"))
    return out.select(*series, *_fences(F.col("_q")))


def approx_iqr_fences(resid: DataFrame, series: Sequence[str]) -> DataFrame:
    """The same fences from a quantile sketch per series, which needs no sort and little memory.

    Partial sketches are merged, so a series of any length is summed up where its rows lie. A
    sketch answers with one of the values, a hundredth of the ranks off at most. In a short series
    neighbours lie further apart than that, so quartiles of up to :data:`SHORT` rows (by position
    ``t``) are interpolated exactly. Series without a non-null residual are left out.
    """
    quartiles = F.array(F.lit(0.25), F.lit(0.75))
    short = F.percentile(F.when(F.col("t") < SHORT, F.col("residual")), quartiles)
    long = F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double("residual", F.lit(SKETCH_K)), quartiles)
    q = resid.where(F.col("residual").isNotNull()).groupBy(*series).agg(
        F.when(F.max("t") < SHORT, short).otherwise(long).alias("_q")
    )
    return q.select(*series, *_fences(F.col("_q")))


def sorted_iqr_fences(resid: DataFrame, series: Sequence[str]) -> DataFrame:
    """The exact fences for series of any length, from residuals numbered in value order.

    A long series is sorted by many tasks. Each quartile is interpolated between its two neighbours,
    so only four rows of a series meet. Series without a non-null residual are left out.
    """
    series = list(series)
    rows = resid.where(F.col("residual").isNotNull()).select(*series, "residual")
    # Equal residuals are told apart, so that many of them are still spread over tasks.
    placed = number_rows(rows.withColumn("_tie", F.monotonically_increasing_id()), series, ["residual", "_tie"], "_at", "_n")

    def weight(share: float):
        return F.greatest(F.lit(0.0), 1 - F.abs(F.col("_at") - (F.col("_n") - 1) * F.lit(share)))

    near = placed.withColumn("_w1", weight(0.25)).withColumn("_w3", weight(0.75)).where("_w1 > 0 or _w3 > 0")
    quartile = lambda w: F.sum(F.when(F.col(w) > 0, F.col("residual") * F.col(w)))
    q = near.groupBy(*series).agg(F.array(quartile("_w1"), quartile("_w3")).alias("_q"))
    return q.select(*series, *_fences(F.col("_q")))


def iqr_flags(resid: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add ``lower_fence``, ``upper_fence`` and ``flag_iqr`` (strictly outside; null is false).

    The quartiles are a whole-series window aggregate, computed once per series on the partitioning
    the rolling windows already use.
    """
    whole = Window.partitionBy(*series)
    q = F.percentile(F.col("residual"), F.array(F.lit(0.25), F.lit(0.75))).over(whole)
    out = resid.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    lo, hi = q1 - F.lit(FENCE_K) * iqr, q3 + F.lit(FENCE_K) * iqr
    r = F.col("residual")
    return (
        out.withColumn("lower_fence", lo)
        .withColumn("upper_fence", hi)
        .withColumn("flag_iqr", F.coalesce((r < lo) | (r > hi), F.lit(False)))
        .drop("_q")
    )


def outside_fences(residual: np.ndarray) -> np.ndarray:
    """The flags of :func:`iqr_flags` for one series in memory, where NaN stands for a missing residual."""
    known = np.sort(residual[~np.isnan(residual)])
    if not len(known):
        return np.zeros(len(residual), dtype=bool)

    def quartile(share: float) -> float:
        at = (len(known) - 1) * share
        low, high = int(np.floor(at)), int(np.ceil(at))
        return known[low] if low == high else (high - at) * known[low] + (at - low) * known[high]

    q1, q3 = quartile(0.25), quartile(0.75)
    reach = FENCE_K * (q3 - q1)
    return (residual < q1 - reach) | (residual > q3 + reach)
