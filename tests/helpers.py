"""Small series built by the tests themselves."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.series import with_position

START = datetime.date(2025, 1, 1)


def series_frame(
    spark: SparkSession, values: dict[str, list], unit: int = 1, gaps: bool = False
) -> DataFrame:
    """Long rows ``unit_id, metric, date, value, t`` for one unit; ``gaps`` skips every 3rd day."""
    rows = []
    for metric, vals in values.items():
        day = START
        for v in vals:
            rows.append((unit, metric, day, None if v is None else float(v)))
            day += datetime.timedelta(days=3 if gaps else 1)
    df = spark.createDataFrame(rows, "unit_id bigint, metric string, date date, value double")
    return with_position(df, ["unit_id", "metric"])


def by_metric(df: DataFrame, order: str = "date") -> dict[str, list]:
    out: dict[str, list] = {}
    for r in df.orderBy("metric", order).collect():
        out.setdefault(r["metric"], []).append(r)
    return out
