"""A text corpus made ready for training, in stages that each read what the last one wrote.

Every stage takes ``(spark, docs, base)``, where ``docs`` has the columns of ``documents`` and
``base`` is the folder of the input tables, and works on all rows of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontaminate, neardup, quality, secrets
from tidemark.llm.stored import stored
from tidemark.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, base, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return neardup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to.

    The environment variable ``TOKENIZER_DIR`` names the folder of the vocabulary.
    """
    return bpe.encode_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


STAGES = [
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The encoded corpus: all stages, applied in order to the ``documents`` table."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
