"""Session settings and the shared storage folder for stored tables and stream checkpoints."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

# Settings every tidemark job relies on: UTC dates, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`DEFAULT_CONF` to an existing session (runtime-settable keys only)."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables (current figures, merged orders, stream state) live below it, so that they
    survive the loss of any executor. The setting is read from the session and never invented.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: tidemark needs a shared folder for stored tables"
        )
    return root.rstrip("/")


def table_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job's stored output over one source path."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{storage_root(spark)}/tidemark/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job's written outputs (never reused, never cleared)."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/tidemark/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
