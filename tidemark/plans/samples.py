"""Generated stand-in metrics for every shop, optionally with planted, labelled anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_dir
from tidemark.sources.synthetic import (
    inject_wide,
    injection_label_rows,
    round_counts,
)
from tidemark.sources.synthetic import synthetic_metrics as generate
from tidemark.sources.tables import read_table

START = "2025-01-01"
DAYS = 365
SEED = 42


def synthetic_metrics(
    spark: SparkSession, base: str, n_days: int = DAYS, start: str = START, seed: int = SEED
) -> DataFrame:
    """A year of four daily metrics per shop of ``shops``, the same at any partitioning."""
    shops = read_table(spark, base, "shops")
    return generate(shops, "shop_id", n_days, start, seed).drop("t")


def labelled_metrics(
    shops: DataFrame, n_days: int = DAYS, start: str = START, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Generated metrics with the five standard injections applied, and their label table.

    Injections apply before the count metrics are rounded, as they would to raw figures.
    """
    raw = generate(shops, "shop_id", n_days, start, seed, unrounded=True)
    metrics = round_counts(inject_wide(raw, n_days)).drop("t")
    labels = injection_label_rows(shops, "shop_id", n_days, start)
    return metrics, labels


def labelled_synthetic_metrics(
    spark: SparkSession, base: str, n_days: int = DAYS, start: str = START, seed: int = SEED
) -> DataFrame:
    """Write the injected metrics table and the label table; return the labels as written."""
    metrics, labels = labelled_metrics(read_table(spark, base, "shops"), n_days, start, seed)
    out = run_dir(spark, "labelled_synthetic_metrics")
    metrics.write.mode("errorifexists").parquet(f"{out}/metrics")
    labels.write.mode("errorifexists").parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")
