"""Find benchmark passages in training documents by a prefix-filtered join of word windows.

Every benchmark item is cut into windows of ten words. A document can only hold a window if it
holds the window's rarest word, so each window is posted under that word alone, with rarity counted
over all documents. Where a document has a posted word, the word's place in the window and the
window's length fix the only span that could match, and that span is compared word for word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.llm.stored import free_name, stored
from tidemark.sources.tables import read_table

WINDOW = 10
# Windows that go to the Python workers at a time; a larger benchmark is taken in blocks.
BLOCK = 100_000

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def folded_words(text: str | None) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8").translate(_FOLD).split()


def _words(texts: pa.Array) -> pa.Array:
    return pa.array([folded_words(t.as_py()) for t in texts], pa.list_(pa.binary()))


def item_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct ``window`` word sequences with the ``items`` (ids as text) that hold them."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), F.arrow_udf(_words, "array<binary>")("text").alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    cut = words.select("item", F.explode(F.transform(starts, lambda s: F.slice("w", s, size))).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item").alias("items"))


def _count_words(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(filter(vocabulary.__contains__, folded_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.collect()}  # no more rows than the block has words


# Rarest word -> (its place in the window, the window's length) -> window -> items.
Postings = dict[bytes, dict[tuple[int, int], dict[tuple[bytes, ...], list[str]]]]


def post_by_rarest(windows: list[tuple[tuple[bytes, ...], list[str]]], frequency: dict[bytes, int]) -> Postings:
    postings: Postings = {}
    for window, items in windows:
        place = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
        postings.setdefault(window[place], {}).setdefault((place, len(window)), {})[window] = items
    return postings


def find_windows(words: list[bytes], postings: Postings, hit: bytearray, items: set[str]) -> None:
    """Mark in ``hit`` the words inside any posted window, and add the items of those windows."""
    for at in [i for i, w in enumerate(words) if w in postings]:
        for (place, size), windows in postings[words[at]].items():
            start = at - place
            if start >= 0 and start + size <= len(words):
                found = windows.get(tuple(words[start : start + size]))
                if found is not None:
                    hit[start : start + size] = b"1" * size
                    items.update(found)


def _finder(postings: Postings) -> Callable[..., Column]:
    @F.arrow_udf("struct<hit:string,items:array<string>>")
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, prior in zip(texts, before):
            words, prior = folded_words(text.as_py()), prior.as_py()
            hit, items = (prior["hit"].encode(), set(prior["items"])) if prior else (b"0" * len(words), set())
            hit = bytearray(hit)
            find_windows(words, postings, hit, items)
            out.append({"hit": hit.decode(), "items": sorted(items)})
        return pa.array(out, pa.struct([("hit", pa.string()), ("items", pa.list_(pa.string()))]))

    return find


def with_contamination(docs: DataFrame, benchmark: DataFrame, into: str, size: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """All columns of ``docs``, and ``into``: ``hit`` (for each word 1 if inside a window, else 0) and ``items``.

    An item of fewer words than ``size`` is one window; without words it is none. A null text has
    no words. Repeated items count once; a null ``item_id`` marks words but is not listed. Repeated
    documents stay repeated. An empty benchmark marks nothing.
    """
    bound_batches(docs.sparkSession)
    windows = stored(item_windows(benchmark, size), "benchmark-windows")
    blocks = -(-windows.count() // block)
    marked = docs.withColumn(into, F.lit(None).cast("struct<hit:string,items:array<string>>"))
    for b in range(max(1, blocks)):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(max(1, blocks))) == b).collect()
        rows = [(tuple(map(bytes, r.window)), r["items"]) for r in part]
        frequency = _count_words(docs, frozenset(w for window, _ in rows for w in window)) if rows else {}
        marked = marked.withColumn(into, _finder(post_by_rarest(rows, frequency))("text", into))
        if b + 1 < blocks:
            marked = stored(marked, "benchmark-marks")  # so that one block at a time is in memory
    return marked


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with their columns unchanged."""
    found = free_name(docs, "_found")
    return with_contamination(docs, benchmark, found).where(~F.contains(F.col(found)["hit"], F.lit("1"))).drop(found)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of how many items."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = with_contamination(docs, read_table(spark, base, "benchmark"), "found")
    hits = F.length(F.replace(F.col("found.hit"), F.lit("0"), F.lit("")))
    return found.select(
        "doc_id",
        F.length("found.hit").cast("long").alias("n_words"),
        hits.cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
