"""Small invented documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, spans string, found int"
EMPTY: list[tuple] = []


def words(n: int, seed: int, vocabulary: int = 500) -> list[str]:
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Nulls in each column, empty and blank texts, a repeated row, a repeated id, a very long text."""
    long = " ".join(words(30_000, 1))
    return [
        (1, "one two three", None, None), (1, "one two three", None, None), (2, None, "x", 1), (3, "", "x", 1),
        (4, " \t\n ", None, None), (None, "one two three", None, None), (5, "first text", None, None),
        (5, "second text", None, None), (6, long, None, None), (7, "x" * 50_000, None, None), (8, "日本 é 😀", None, None),
    ]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with two more columns, named as operators might name their own."""
    return spark.createDataFrame([tuple(r) + (None,) * (4 - len(r)) for r in rows], SCHEMA)
