"""Bounds on the text that one Python call holds."""

from __future__ import annotations

from pyspark.sql import SparkSession

# One Arrow batch holds at most this much, however long its texts are (one text is never cut).
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by size, not only by rows: some documents are thousands of times longer."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
