"""Remove passages that already occur in an earlier document, by recompression.

Recompression shortens a word sequence in rounds: runs of one word, then pairs of neighbouring
symbols, get a new name that depends on their content alone. Which pairs are named follows from a
coin toss on each symbol, so equal passages get equal symbols inside, whatever surrounds them. Each
window of 13 words is filed under the highest symbol that its own words determine. Only windows
under a shared symbol can be equal, and a 64-bit hash of all their words tells them apart there.
Neighbouring windows mostly share their symbol, so little more than that hash is shuffled for each.
The windows of a very common symbol are dealt out by their hash, so that many tasks compare them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.llm.words import WordNumbers, factors, mix, windows
from tidemark.sources.tables import read_table

WINDOW = 13
ROUNDS = 3
# Words that one step of a task works on, unless a single document has more.
STEP_WORDS = 500_000
# Bytes of text whose windows one bucket holds on average, at most; one task compares a bucket at a time.
BUCKET_TEXT = 32 << 20
# Bytes of text in which common symbols are counted: at least, and for each bucket.
COUNTED_TEXT, COUNTED_TEXT_OF_A_BUCKET = 8 << 20, 4 << 10

_FILED = "bucket int, symbol array<int>, doc array<bigint>, tag array<int>, at array<int>, n array<int>, checks array<bigint>"
_HITS = "doc_id bigint, tag int, at int, n int"


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where any of ``columns`` has another value than just before."""
    changed = np.ones(len(columns[0]), bool)
    if len(changed):
        changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(changed)


def filing_symbols(words: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """For every window of ``size`` words, the highest symbol that the words in it determine.

    ``lo`` and ``hi`` bound the words that a symbol depends on: those it stands for, and those that
    kept its parts from being named otherwise. Equal windows so choose among equal symbols.
    """
    count = max(0, len(words) - size + 1)
    low_bits = np.uint64(4)
    best = np.zeros(count, np.uint64)
    for i in range(size):  # single words, for windows that determine nothing higher
        np.maximum(best, words[i : i + count] >> low_bits, out=best)
    start = _begins(words)
    end = np.append(start[1:], len(words))
    length = (end - start).astype(np.uint64)
    symbol = np.where(length > 1, mix(words[start] + length), words[start])
    lo, hi = start - 1, end + 1
    for level, factor in enumerate(factors(ROUNDS, seed=13), 1):
        second = mix(symbol ^ factor) >> np.uint64(63) == 1
        joined = np.flatnonzero(~second[:-1] & second[1:])
        alone = np.ones(len(symbol), bool)
        alone[joined] = alone[joined + 1] = False
        # A symbol left alone depends on the neighbour that it could have been joined with.
        new_lo = np.where(alone & second, np.minimum(lo, np.append(-1, lo[:-1])), lo)
        new_hi = np.where(alone & ~second, np.maximum(hi, np.append(hi[1:], len(words) + 1)), hi)
        pair = mix(symbol[joined] * factor + symbol[joined + 1])
        pair_lo, pair_hi = np.minimum(lo[joined], lo[joined + 1]), np.maximum(hi[joined], hi[joined + 1])
        value = pair >> low_bits | np.uint64(level << 60)
        for back in range(size):
            at = pair_lo - back
            fits = (at >= pair_hi - size) & (at >= 0) & (at < count)
            np.maximum.at(best, at[fits], value[fits])
        symbol[joined], new_lo[joined], new_hi[joined] = pair, pair_lo, pair_hi
        kept = np.ones(len(symbol), bool)
        kept[joined + 1] = False
        symbol, lo, hi = symbol[kept], new_lo[kept], new_hi[kept]
    return best


def _later(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries have a ``key`` that also occurs with a smaller ``doc``."""
    order = np.lexsort((doc, key))
    first = _begins(key[order])
    least = np.repeat(doc[order][first], np.diff(np.append(first, len(key))))
    later = np.empty(len(key), bool)
    later[order] = doc[order] > least
    return later


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive ``at`` with equal ``same`` begin, and their lengths."""
    begin = _begins(at - np.arange(len(at)), *same)
    return begin, np.diff(np.append(begin, len(at)))


@cache
def _numbers() -> WordNumbers:
    return WordNumbers()


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _counted(docs: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    """How many windows have each symbol, and under null how many there are."""
    symbols, n = np.unique(np.concatenate([filing_symbols(w) for _, _, w in docs]), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array([*symbols.view(np.int64).tolist(), None], pa.int64()), pa.array(np.append(n, n.sum()))], ["symbol", "n"])


def _filed(docs: list[tuple[int, int, np.ndarray]], buckets: int, common: Sequence[int] | np.ndarray = ()) -> pa.RecordBatch:
    """The windows of some documents, filed under their symbols: one row for each bucket in use.

    The symbol alone decides on the bucket, but for ``common`` symbols the window's hash does.
    A window that an earlier one of these documents has is settled here and not compared further;
    those go into a last row without symbols. However common a passage, a step files it once.
    """
    sizes = np.array([len(w) for _, _, w in docs])
    words = np.concatenate([w for _, _, w in docs])
    number = np.repeat(np.arange(len(docs)), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbol, full = filing_symbols(words), windows(words, WINDOW, seed=13)
    inside = np.flatnonzero(number[: len(full)] == number[WINDOW - 1 :])
    ids = np.array([d for d, _, _ in docs], np.int64)
    tags = np.array([t for _, t, _ in docs], np.int32)
    symbol, full, number, place = symbol[inside], full[inside], number[inside], place[inside].astype(np.int32)
    settled = _later(full, ids[number])
    columns, counts = [], []
    for chosen in (~settled, settled):
        s, n, p, f = symbol[chosen], number[chosen], place[chosen], full[chosen]
        route = np.where(np.isin(s, np.asarray(common, np.uint64)), f, s)
        begin, length = _runs(p, n) if chosen is settled else _runs(p, n, s, route)
        if chosen is settled:
            columns.append([s[:0], ids[n[begin]], tags[n[begin]], p[begin], length.astype(np.int32), f[:0]])
            counts.append((np.array([0]), np.array([len(begin)]), np.array([0])))
        else:
            bucket = (mix(route[begin]) % np.uint64(buckets)).astype(int)
            order = np.argsort(bucket, kind="stable")
            checks = np.argsort(np.repeat(bucket, length), kind="stable")
            per = np.bincount(bucket, minlength=buckets)
            begin, size = begin[order], length[order]
            columns.append([s[begin], ids[n[begin]], tags[n[begin]], p[begin], size.astype(np.int32), f[checks]])
            counts.append((per, per, np.bincount(bucket, weights=length, minlength=buckets).astype(int)))
    ends = [np.append(0, np.cumsum(np.concatenate(c))) for c in zip(*counts)]
    used = np.flatnonzero(np.diff(ends[1]))
    ends = [e[np.append(used, buckets + 1)] for e in ends]
    symbols, doc, tag, at, n, checks = (np.concatenate(c) for c in zip(*columns))
    spread = int(ids[0]) % buckets  # settled windows need no certain bucket
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.append(np.arange(buckets), spread)[used], pa.int32()),
            _lists(ends[0], symbols.astype(np.uint32).view(np.int32)), _lists(ends[1], doc), _lists(ends[1], tag), _lists(ends[1], at),
            _lists(ends[1], n), _lists(ends[2], checks.view(np.int64)),
        ],
        ["bucket", "symbol", "doc", "tag", "at", "n", "checks"],
    )


def _compare(table: pa.Table) -> pa.Table:
    """Runs of windows in one bucket that a smaller document has too."""
    settled = pc.equal(pc.list_value_length(table["symbol"]), 0)
    open_, done = table.filter(pc.invert(settled)), table.filter(settled)
    flat = lambda t, c: pc.list_flatten(t[c]).to_numpy()
    symbol, doc, tag, at, n = (flat(open_, c) for c in ("symbol", "doc", "tag", "at", "n"))
    checks, first = flat(open_, "checks"), np.cumsum(n) - n
    _, which, uses = np.unique(symbol, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(uses[which] > 1)
    each = np.repeat(shared, n[shared])
    step = np.arange(len(each)) - np.repeat(np.cumsum(n[shared]) - n[shared], n[shared])
    key = checks[first[each] + step]
    hit = _later(key, doc[each]) if len(each) else np.zeros(0, bool)
    doc, tag, at = doc[each][hit], tag[each][hit], (at[each] + step)[hit]
    order = np.lexsort((at, tag, doc))
    doc, tag, at = doc[order], tag[order], at[order]
    begin, length = _runs(at, doc, tag)
    found = {"doc": doc[begin], "tag": tag[begin], "at": at[begin].astype(np.int32), "n": length.astype(np.int32)}
    return pa.table({c: np.concatenate([x, flat(done, c)]) for c, x in found.items()}).rename_columns(["doc_id", "tag", "at", "n"])


def _in_steps(work: Callable[[list], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on the words of ``doc_id, tag, text`` rows, for some documents at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, tag, text in zip(*(batch.column(i) for i in range(3))):
                words = text.as_py().encode("utf-8").split()
                if len(words) < WINDOW:
                    continue
                held.append((doc.as_py(), tag.as_py(), _numbers().of(words)))
                size += len(words)
                if size >= STEP_WORDS:
                    yield work(held)
                    held, size = [], 0
        if held:
            yield work(held)

    return run


def _common_symbols(told: DataFrame, size: int, buckets: int) -> np.ndarray:
    """Symbols with as many windows as an average bucket, judged by a sample of the texts.

    They only decide where windows are compared, so results do not depend on the sample.
    """
    part = min(1.0, max(COUNTED_TEXT, COUNTED_TEXT_OF_A_BUCKET * buckets) / max(size, 1))
    counts = told.sample(part, seed=13).mapInArrow(_in_steps(_counted), "symbol bigint, n bigint").groupBy("symbol").agg(F.sum("n").alias("n"))
    # No more than ``buckets`` symbols can be that common; the count of all windows comes with them.
    top = counts.orderBy(F.desc("n"), F.col("symbol").asc_nulls_first()).limit(buckets + 1).collect()
    return np.array([r.symbol for r in top if r.symbol is not None and r.n * buckets >= top[0].n], np.int64).view(np.uint64)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, tag, at, n``: windows that start in a document with a smaller id too.

    ``n`` consecutive windows start at the words from ``at`` on; ``tag`` is the hash of the text and tells apart rows that share a ``doc_id``.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_TEXT))

    told = docs.where("doc_id is not null and text is not null").select("doc_id", F.hash("text").alias("tag"), "text")
    common = _common_symbols(told, size, buckets)
    return told.mapInArrow(_in_steps(lambda held: _filed(held, buckets, common)), _FILED).groupBy("bucket").applyInArrow(_compare, _HITS)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans):
        words = (text.as_py() or "").encode("utf-8").split()
        removed = bytearray(len(words))
        for run in found.as_py() or []:
            length = run["n"] + WINDOW - 1
            removed[run["at"] : run["at"] + length] = b"\1" * length
        kept = b" ".join(w for w, r in zip(words, removed) if not r)
        out.append({"n_words": len(words), "n_removed": sum(removed), "kept": kept.decode("utf-8")})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``docs`` (``doc_id bigint, text``).

    Words lie between ASCII white space. A word goes if a window of 13 words over it also starts in
    a document with a smaller ``doc_id``; windows are judged on the full texts. ``kept`` holds the
    other words, joined by spaces. A null text has no words. Repeated rows share their id, so none
    removes the other's words; a row without ``doc_id`` loses nothing and takes nothing. Other
    columns are ignored.
    """
    bound_batches(docs.sparkSession)
    hits = repeated_spans(docs).groupBy("doc_id", "tag").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    rows = docs.select("doc_id", F.hash("text").alias("tag"), "text")
    cut = F.arrow_udf(_cut, "struct<n_words:bigint,n_removed:bigint,kept:string>")("text", "spans")
    return rows.join(hits.hint("shuffle_hash"), ["doc_id", "tag"], "left").select("doc_id", cut.alias("c")).select("doc_id", "c.*")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
