"""Partitioning of series rows for per-series work.

Per-series stages (row-frame windows and the grouped Python models) are CPU-heavy on little data,
so adaptive execution would merge their small shuffle partitions into a few tasks and serialise
the models. Series rows are therefore hash-partitioned once, on the series key, into an explicit
partition count (which adaptive execution keeps); every later window and grouped call on that key
reuses the partitioning without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


TASKS_PER_CORE = 4


def partition_count(df: DataFrame) -> int:
    """The shuffle partition count, but at least ``TASKS_PER_CORE`` tasks per core.

    Series differ widely in cost (a long series fits a model many times slower than a short one),
    so several tasks per core keep every core busy until the end of the stage.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into ``partitions`` (default: shuffle partitions)."""
    return df.repartition(partitions or partition_count(df), *keys)
