"""Reading the input tables and merging versioned feeds into current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.partitioning import spread


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def latest_version(
    df: DataFrame, keys: Sequence[str], version: str, pre_partition: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the greatest ``version`` column, all columns unchanged.

    Expressed as one ``max_by`` per column: Spark combines repeats before the shuffle (exact repeats
    and older versions collapse early), and columns that nothing uses later are never read. Rows equal in keys and version must
    be identical, so there are no ties. ``pre_partition`` hash-partitions on a prefix of the keys
    first, so that later per-entity windows reuse the same partitioning with no second shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    src = spread(df, pre_partition) if pre_partition else df
    return src.groupBy(*keys).agg(*[F.max_by(c, version).alias(c) for c in rest]).select(*df.columns)
