"""Profile of every series: mean, deviation, range, last value and seven-row change.

Input is the long frame with positions (``*series, date, value, t``); every figure comes from one
window pass (for the series length) and one grouped aggregation on the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import pct_change, round_half_even

STAT_FIELDS = ["mean", "std", "min", "max", "last_value", "pct_change_7d"]


def metric_stats(long: DataFrame, series: Sequence[str]) -> DataFrame:
    """Mean, sample standard deviation (null under 2 values), min and max of non-null values."""
    return long.groupBy(*series).agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _with_length(long: DataFrame, series: Sequence[str]) -> DataFrame:
    return long.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*series)))


def _last_and_base(lag: int):
    base_t = F.when(F.col("_n") > lag, F.col("_n") - (lag + 1)).otherwise(F.lit(0))
    last = F.max(F.when(F.col("t") == F.col("_n") - 1, F.col("value"))).alias("last")
    base = F.max(F.when(F.col("t") == base_t, F.col("value"))).alias("base")
    return last, base


def last_value(long: DataFrame, series: Sequence[str]) -> DataFrame:
    """The value at the latest date of each series, null if missing there (no earlier value)."""
    return long.groupBy(*series).agg(
        F.max("date").alias("last_date"),
        F.max_by(F.col("value"), F.col("t")).alias("last_value"),
    )


def period_change(long: DataFrame, series: Sequence[str], lag: int = 7) -> DataFrame:
    """Percent change of the last value from ``lag`` rows earlier, or from the first row if shorter.

    Rows are counted, not days. 0.0 when the base is 0, null when either value is null.
    """
    last, base = _last_and_base(lag)
    out = _with_length(long, series).groupBy(*series).agg(base, last)
    return out.withColumn("pct_change_7d", pct_change(F.col("last"), F.col("base")))


def metric_summary(
    long: DataFrame, series: Sequence[str], digits: int | None = 2, lag: int = 7
) -> DataFrame:
    """All profile figures per series in one aggregation, rounded to ``digits`` at the end."""
    last, base = _last_and_base(lag)
    out = (
        _with_length(long, series)
        .groupBy(*series)
        .agg(
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            last,
            base,
        )
        .withColumn("last_value", F.col("last"))
        .withColumn("pct_change_7d", pct_change(F.col("last"), F.col("base")))
    )
    cols = [F.col(c) if digits is None else round_half_even(c, digits).alias(c) for c in STAT_FIELDS]
    return out.select(*series, *cols)


def dataset_profile(
    current: DataFrame, keys: Sequence[str], metrics: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Per entity: row count, first and last date as text, and the metric columns found."""
    return current.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.date_format(F.min(date_col), "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.max(date_col), "yyyy-MM-dd").alias("end_date"),
    ).withColumn(
        "numeric_columns", F.array(*[F.lit(m) for m in metrics]).cast("array<string>")
    )


def summary_document(
    profile: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Per entity, the dataset summary as one JSON document (nulls written, never dropped).

    ``summary`` is :func:`metric_summary` output (one row per entity and metric), which is folded
    into a map from metric name to its figures.
    """
    keys = list(keys)
    stats = summary.groupBy(*keys).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("metric"), F.struct(*STAT_FIELDS)))
        ).alias("column_stats")
    )
    joined = profile.join(stats, keys, "left")
    doc = F.struct(
        *[F.col(k) for k in keys],
        F.col("row_count"),
        F.struct(F.col("start_date").alias("start"), F.col("end_date").alias("end")).alias(
            "date_range"
        ),
        F.col("numeric_columns"),
        F.coalesce(F.col("column_stats"), F.create_map().cast("map<string,struct<mean:double,std:double,min:double,max:double,last_value:double,pct_change_7d:double>>")).alias("column_stats"),
    )
    return joined.select(*keys, F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))
