"""The daily KPI feed of reporting units: loads, restatements, and the current figures.

``unit_kpis`` holds one row per load of one unit's figures for one day. The analysis reads the
*current figures*: per ``(unit_id, date)`` the row with the greatest ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import latest_version, read_table

UNIT_KEY = "unit_id"
KPI_KEYS = ["unit_id", "date"]
KPI_VERSION = "loaded_at"


def read_unit_kpis(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "unit_kpis")


def current_figures(
    kpis: DataFrame, cutoff: str | None = None, partition_by_unit: bool = True
) -> DataFrame:
    """Per ``(unit_id, date)`` the latest load, columns unchanged (NaN and nulls kept).

    With ``cutoff`` only loads with ``loaded_at <= cutoff`` count (the figures as they stood then);
    the filter is pushed into the parquet scan. ``partition_by_unit`` hash-partitions on
    ``unit_id`` before merging so every later per-series window runs without another shuffle; a
    unit's history is bounded by its number of days, so this cannot create a hot partition.
    """
    if cutoff is not None:
        kpis = kpis.where(F.col(KPI_VERSION) <= F.lit(cutoff).cast(kpis.schema[KPI_VERSION].dataType))
    return latest_version(
        kpis, KPI_KEYS, KPI_VERSION, pre_partition=[UNIT_KEY] if partition_by_unit else None
    )
