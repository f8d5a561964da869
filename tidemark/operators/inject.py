"""Planting labelled anomalies in series, for testing detectors against known answers.

Positions are per entity (``t`` and the entity's row count ``n``), so each injection lands in
every entity's own series without any join: the injected row is chosen by comparing ``t`` with a
position computed from ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Spike:
    """Multiply ``metric`` at position ``min(position, n - 1)`` by ``factor``."""

    metric: str
    position: int
    factor: float

    def start(self, n: Column) -> Column:
        return F.least(F.lit(self.position), n - 1)

    def end(self, n: Column) -> Column:
        return self.start(n)

    def kind(self, n: Column) -> Column:
        return F.lit("spike" if self.factor > 1 else "drop")

    def apply(self, value: Column) -> Column:
        return value * F.lit(self.factor)


@dataclass(frozen=True)
class LevelShift:
    """Add ``delta`` to ``metric`` over positions ``s .. e`` (both included).

    ``s = min(start, max(0, n - L - 1))`` and ``e = min(s + L - 1, n - 1)`` with
    ``L = end - start + 1``, so a short series still gets the shift near its end.
    """

    metric: str
    first: int
    last: int
    delta: float

    @property
    def length(self) -> int:
        return self.last - self.first + 1

    def start(self, n: Column) -> Column:
        return F.least(F.lit(self.first), F.greatest(F.lit(0), n - self.length - 1))

    def end(self, n: Column) -> Column:
        return F.least(self.start(n) + self.length - 1, n - 1)

    def kind(self, n: Column) -> Column:
        return F.format_string("level_shift x%dd", self.end(n) - self.start(n) + 1)

    def apply(self, value: Column) -> Column:
        return value + F.lit(self.delta)


# The five standard injections: a flash-sale revenue spike, a revenue crash, a five-day churn
# level shift, a drop in active customers and a units spike without a revenue spike.
STANDARD_INJECTIONS = (
    Spike("revenue", 100, 2.4),
    Spike("units_sold", 150, 1.9),
    Spike("revenue", 210, 0.35),
    LevelShift("churn_rate", 260, 264, 0.02),
    Spike("active_customers", 320, 0.85),
)


def with_entity_length(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_n``: the entity's row count for the metric (equal for all metrics of an entity)."""
    return long.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys, "metric")))


def inject(long: DataFrame, keys: Sequence[str], injections: Sequence) -> DataFrame:
    """Apply injections to ``(*keys, metric, date, value, t)`` rows; null values stay null.

    Injections apply in the given order, so overlapping ones compound.
    """
    out = with_entity_length(long, keys)
    n = F.col("_n")
    value = F.col("value")
    for inj in injections:
        hit = (F.col("metric") == inj.metric) & F.col("t").between(inj.start(n), inj.end(n))
        value = F.when(hit, inj.apply(value)).otherwise(value)
    return out.withColumn("value", value).drop("_n")


def injection_labels(
    positions: DataFrame, keys: Sequence[str], injections: Sequence = STANDARD_INJECTIONS
) -> DataFrame:
    """One label per entity and injection: the date of its first position, metric and kind.

    ``positions`` has one row per entity and date with ``t`` (see ``series_index``).
    """
    keys = list(keys)
    framed = positions.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    n = F.col("_n")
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
    hits = F.filter(specs, lambda s: s["start"] == F.col("t"))
    out = framed.select(*keys, "date", F.explode(hits).alias("_l"))
    return out.select(*keys, "date", F.col("_l.metric").alias("metric"), F.col("_l.kind").alias("kind"))
