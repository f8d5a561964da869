"""Generated daily business metrics for any set of entities, as a distributed source.

For entity ``e`` and day ``t = 0..n-1`` (``date = start + t``)::

    revenue          = 12000 + 18 t + 1500 sin(2 pi t / 7 - 1.2) + N(0, 500)        (2 decimals)
    units_sold       = round(unrounded revenue / 45 + N(0, 15))
    active_customers = round(4000 + 3.2 t + N(0, 40))
    churn_rate       = max(0.001, 0.02 + 0.004 sin(2 pi t / 30) + N(0, 0.0015))      (4 decimals)

Noise is standard normal by the Box-Muller transform of two uniforms, each derived from a 64-bit
hash of ``(seed, entity, t, stream)``. Every value is a pure function of its coordinates, so the
table is the same at any partitioning or executor count (``randn`` would not be).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import round_half_even
from tidemark.operators.inject import STANDARD_INJECTIONS

TWO_POW_53 = float(2**53)


def _uniform(seed: int, key: Column, t: Column, stream: int) -> Column:
    h = F.xxhash64(F.lit(seed), key, t, F.lit(stream))
    bits = F.pmod(h, F.lit(2**53).cast("bigint")).cast("double")
    return (bits + F.lit(0.5)) / F.lit(TWO_POW_53)


def normal_noise(seed: int, key: Column, t: Column, stream: int) -> Column:
    """A standard normal draw fixed by ``(seed, key, t, stream)``."""
    u1 = _uniform(seed, key, t, 2 * stream)
    u2 = _uniform(seed, key, t, 2 * stream + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def synthetic_metrics(
    entities: DataFrame,
    key: str,
    n_days: int = 365,
    start: str = "2025-01-01",
    seed: int = 42,
    unrounded: bool = False,
) -> DataFrame:
    """``(key, date, t, revenue, units_sold, active_customers, churn_rate)`` for every entity.

    With ``unrounded`` the count metrics stay unrounded doubles (for injection before rounding).
    """
    if n_days < 1:
        raise ValueError(f"n_days must be at least 1, got {n_days}")
    base = entities.select(key).distinct()
    rows = base.select(key, F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("t"))
    t = F.col("t").cast("double")
    k = F.col(key)
    two_pi = 2.0 * math.pi
    revenue_raw = (
        F.lit(12000.0)
        + F.lit(18.0) * t
        + F.lit(1500.0) * F.sin(F.lit(two_pi) * t / 7.0 - F.lit(1.2))
        + F.lit(500.0) * normal_noise(seed, k, F.col("t"), 0)
    )
    units_raw = revenue_raw / F.lit(45.0) + F.lit(15.0) * normal_noise(seed, k, F.col("t"), 1)
    customers_raw = F.lit(4000.0) + F.lit(3.2) * t + F.lit(40.0) * normal_noise(seed, k, F.col("t"), 2)
    churn_raw = F.greatest(
        F.lit(0.001),
        F.lit(0.02)
        + F.lit(0.004) * F.sin(F.lit(two_pi) * t / 30.0)
        + F.lit(0.0015) * normal_noise(seed, k, F.col("t"), 3),
    )
    out = rows.select(
        key,
        F.date_add(F.to_date(F.lit(start)), F.col("t")).alias("date"),
        "t",
        round_half_even(revenue_raw, 2).alias("revenue"),
        units_raw.alias("units_sold"),
        customers_raw.alias("active_customers"),
        round_half_even(churn_raw, 4).alias("churn_rate"),
    )
    if unrounded:
        return out
    return round_counts(out)


def round_counts(df: DataFrame) -> DataFrame:
    """Round the count metrics to integers (halves to even)."""
    return df.withColumn("units_sold", F.rint("units_sold").cast("bigint")).withColumn(
        "active_customers", F.rint("active_customers").cast("bigint")
    )


def inject_wide(df: DataFrame, n_days: int, injections=STANDARD_INJECTIONS) -> DataFrame:
    """Apply injections to a wide generated table (positions ``t`` of ``n_days`` days)."""
    n = F.lit(n_days)
    out = df
    for inj in injections:
        hit = F.col("t").between(inj.start(n), inj.end(n))
        out = out.withColumn(
            inj.metric, F.when(hit, inj.apply(F.col(inj.metric))).otherwise(F.col(inj.metric))
        )
    return out


def injection_label_rows(
    entities: DataFrame, key: str, n_days: int, start: str, injections=STANDARD_INJECTIONS
) -> DataFrame:
    """One label per entity and injection: first date, metric and kind."""
    n = F.lit(n_days)
    specs = F.array(
        *[
            F.struct(
                inj.start(n).alias("start"),
                F.lit(inj.metric).alias("metric"),
                inj.kind(n).alias("kind"),
            )
            for inj in injections
        ]
    )
    base = entities.select(key).distinct().select(key, F.explode(specs).alias("_l"))
    return base.select(
        key,
        F.date_add(F.to_date(F.lit(start)), F.col("_l.start").cast("int")).alias("date"),
        F.col("_l.metric").alias("metric"),
        F.col("_l.kind").alias("kind"),
    )
