"""Streaming jobs that keep stored tables current as the KPI and order feeds arrive.

No watermark is used: loads for old dates and order versions that arrive weeks late must still
replace stored rows, so nothing may be dropped as late. State lives in keyed stores on shared
storage (see :class:`~tidemark.sources.store.KeyedStore`), not in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import anomaly as anom
from tidemark.operators import forecast
from tidemark.plans import units as unit_jobs
from tidemark.session import table_dir
from tidemark.sources.kpis import KPI_KEYS, KPI_VERSION
from tidemark.sources.orders import ORDER_KEY, ORDER_VERSION, daily_rollup
from tidemark.sources.store import KeyedStore
from tidemark.streaming.feeds import run_to_end, stream_source


def _empty(spark: SparkSession, like: DataFrame) -> DataFrame:
    return spark.createDataFrame([], like.schema)


def _kpi_paths(spark: SparkSession, job: str, base: str) -> tuple[str, str]:
    source = f"{base.rstrip('/')}/unit_kpis.parquet"
    return source, table_dir(spark, job, source)


def _figures_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, f"{root}/figures", KPI_KEYS, KPI_VERSION)


def kpi_stream_upsert(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Upsert every micro-batch of the KPI feed into the stored current table; return it."""
    source, root = _kpi_paths(spark, "kpi_stream_upsert", base)
    store = _figures_store(spark, root)
    stream = stream_source(spark, source, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    run_to_end(stream, apply, f"{root}/checkpoint", "kpi_stream_upsert")
    table = store.read()
    return _empty(spark, stream) if table is None else table.select(*stream.columns)


def _rescoring_job(
    spark: SparkSession,
    base: str,
    job: str,
    result_keys: list[str],
    compute,
    max_files: int | None = None,
) -> DataFrame:
    """Shared loop: merge the batch, recompute ``compute(current figures)`` for changed units."""
    source, root = _kpi_paths(spark, job, base)
    figures = _figures_store(spark, root)
    results = KeyedStore(spark, f"{root}/results", result_keys, "_batch", owner=["unit_id"])
    stream = stream_source(spark, source, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        figures.merge(batch)
        changed = batch.select("unit_id").distinct()
        number = F.lit(batch_id).cast("bigint")
        found = compute(figures.read_matching(changed))
        # A unit whose figures were all restated to null has no results any more.
        results.merge(found.withColumn("_batch", number), replaced=changed.withColumn("_batch", number))

    run_to_end(stream, apply, f"{root}/checkpoint", job)
    return results.read_or(compute(spark.read.parquet(source).limit(0)))


def stream_anomaly_rescore(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Keep anomaly scores current: every series of a unit with new rows is rescored whole."""

    def compute(current: DataFrame) -> DataFrame:
        long = unit_jobs.unit_series(current)
        scored = anom.detect_anomalies(long, unit_jobs.SERIES)
        return scored.select(*unit_jobs.SERIES, "date", *anom.SCORED_COLUMNS)

    out = _rescoring_job(
        spark, base, "stream_anomaly_rescore", [*unit_jobs.SERIES, "date"], compute, max_files
    )
    return out


def stream_forecast_refresh(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Keep forecasts current: every series of a unit with new rows is refitted whole."""

    def compute(current: DataFrame) -> DataFrame:
        long = unit_jobs.unit_series(current)
        return forecast.seasonal_forecast(long, unit_jobs.SERIES).drop("last_date")

    out = _rescoring_job(
        spark, base, "stream_forecast_refresh", unit_jobs.SERIES, compute, max_files
    )
    return out


def orders_stream_daily_rollup(
    spark: SparkSession, base: str, max_files: int | None = None
) -> DataFrame:
    """Maintain daily shop metrics from the order feed, revising days when late versions arrive.

    Only the days a batch touches are recomputed: those of its orders, and those where earlier
    versions of these orders stood, as a new version may move an order to another shop or day. A
    day that is left without orders disappears.
    """
    source = f"{base.rstrip('/')}/shop_orders.parquet"
    root = table_dir(spark, "orders_stream_daily_rollup", source)
    orders = KeyedStore(spark, f"{root}/orders", [ORDER_KEY], ORDER_VERSION)
    daily = KeyedStore(spark, f"{root}/daily", ["shop_id", "date"], "_batch", owner=["shop_id", "date"])
    stream = stream_source(spark, source, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        orders.merge(batch.withColumn("_day", F.to_date("ordered_at")))
        touched = orders.versions(batch.select(ORDER_KEY)).select("shop_id", "_day").distinct()
        days = daily_rollup(orders.read_matching(touched).drop("_day"), ["shop_id"])
        number = F.lit(batch_id).cast("bigint")
        replaced = touched.select("shop_id", F.col("_day").alias("date"), number.alias("_batch"))
        daily.merge(days.withColumn("_batch", number), replaced=replaced)

    run_to_end(stream, apply, f"{root}/checkpoint", "orders_stream_daily_rollup")
    return daily.read_or(daily_rollup(spark.read.parquet(source).limit(0), ["shop_id"]))
