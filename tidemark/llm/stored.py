"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read again.

    Later steps then start from files that survive lost executors, and Spark knows the table's
    real size, by which it chooses between a broadcast and a shuffle.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
