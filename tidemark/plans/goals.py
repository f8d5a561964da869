"""Whether units will reach their monthly goals, given the figures so far and the forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.forecast import seasonal_forecast
from tidemark.plans.units import SEASON, SERIES, unit_series

# Metrics of which more is better, so that a goal can be reached.
GOAL_METRICS = ["revenue", "units_sold", "active_customers"]


def running_month(current: DataFrame) -> DataFrame:
    """Series rows of the goal metrics with ``month``: the first of the month after the unit's last day.

    ``days_left`` counts the days from the one after the last to the end of that month.
    """
    long = unit_series(current).where(F.col("metric").isin(*GOAL_METRICS))
    last = current.groupBy("unit_id").agg(F.date_add(F.max("date"), 1).alias("_next"))
    return long.join(last, "unit_id").select(
        *long.columns, F.trunc("_next", "month").alias("month"),
        (F.datediff(F.last_day("_next"), "_next") + 1).alias("days_left"),
    )


def goal_outlook(current: DataFrame, goals: DataFrame) -> DataFrame:
    """Per unit and metric, the expected daily average of the running month against its goal.

    ``current`` holds current figures, hash-partitioned on ``unit_id``; ``goals`` has ``unit_id,
    metric, month, goal`` (a daily average), at most one row for each. The expected average is that
    of the month's known values and the forecasts for its other days. Without a goal, ``gap`` and
    ``reached`` are null; a series without any value is left out.
    """
    long = running_month(current)
    fc = seasonal_forecast(long, SERIES, horizon="days_left", season=SEASON, digits=None)
    known = F.when(F.col("date") >= F.col("month"), F.col("value"))
    so_far = long.groupBy(*SERIES, "month").agg(
        F.count(known).cast("int").alias("known_days"), F.coalesce(F.sum(known), F.lit(0.0)).alias("_sum")
    )
    total = F.col("_sum") + F.aggregate("forecast_values", F.lit(0.0), lambda a, v: a + v)
    expected = so_far.join(fc, SERIES).withColumn("expected", total / (F.col("known_days") + F.size("forecast_values")))
    return expected.join(goals.select(*SERIES, "month", "goal"), [*SERIES, "month"], "left").select(
        *SERIES, "month", "known_days", "method", "expected", "goal", (F.col("expected") - F.col("goal")).alias("gap"),
        (F.col("expected") >= F.col("goal")).alias("reached"),
    )
