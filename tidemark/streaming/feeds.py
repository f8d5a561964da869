"""Streaming sources over stored tables and the micro-batch runner.

A feed is read with the file stream source: new files in the table's folder become new
micro-batches, and progress is checkpointed under the shared storage folder so a stopped job
resumes where it left off. Each job applies its micro-batches with ``foreachBatch`` to keyed
stores whose merge is idempotent, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_source(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Read a parquet table (a folder of files, or one file) as a stream with its own schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> None:
    """Process everything available now in micro-batches, then stop (a scheduled run)."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
