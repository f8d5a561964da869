"""Groups of near-duplicate documents by a Hamming join of MinHash signatures.

A document's set of five-word shingles is summed up by a signature of MinHash values, 16 bits of
each. Two sets with a Jaccard similarity of t agree in a share of about t of the values. The
signature is split into chunks. If two signatures differ in fewer than two values per chunk on
average, some chunk differs in one value at most (pigeonhole), and then leaving out the right value
makes that chunk equal. So every document is posted under each chunk with each one of its values
left out, and no pair within the distance is missed. What shares a posting is then compared by full
shingle sets.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.llm.components import connected_components
from tidemark.llm.stored import stored
from tidemark.llm.words import WordNumbers, factors, mix, windows
from tidemark.sources.tables import read_table

SHINGLE = 5
CHUNK = 5
# The chance that a pair just at the threshold shares no posting stays below this.
MISSED = 1e-6
# Shingles that are compared in one task, at most about twice this.
BLOCK_SHINGLES = 1_000_000

_LINKS = "a bigint, b bigint"


def chunks_for(percent: int) -> int:
    """How many chunks make a miss at a similarity of ``percent`` rarer than :data:`MISSED`."""
    t = percent / 100
    agrees = t**CHUNK + CHUNK * t ** (CHUNK - 1) * (1 - t)
    return max(1, int(np.ceil(np.log(MISSED) / np.log(1 - agrees)))) if agrees < 1 else 1


@cache
def _numbers() -> WordNumbers:
    return WordNumbers()


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct five-word shingles of a text, A-Z lower-cased; fewer words are one shingle."""
    words = (text or "").encode("utf-8").lower().split()
    size = min(SHINGLE, len(words))
    return np.unique(windows(_numbers().of(words), size, seed=100 + size)) if size else np.zeros(0, np.uint64)


def signature(shingled: np.ndarray, values: int) -> np.ndarray:
    """For each of ``values`` orders of all shingles, 16 bits of the first shingle in that order."""
    order = factors(values, seed=7)[:, None]
    first = np.full(values, np.iinfo(np.uint64).max)
    for i in range(0, len(shingled), 4096):
        first = np.minimum(first, (order * shingled[None, i : i + 4096]).min(1))
    return (mix(first) >> np.uint64(48)).astype(np.uint16)


def _sketcher(values: int):
    fields = [("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())]

    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            s = shingles(text.as_py())
            digest, signed = (xxhash.xxh3_128_digest(s.tobytes()), signature(s, values).tobytes()) if len(s) else (None, None)
            out.append({"n_shingles": len(s), "digest": digest, "signature": signed})
        return pa.array(out, pa.struct(fields))

    return F.arrow_udf(sketch, "struct<n_shingles:bigint,digest:binary,signature:binary>")


def posting_keys(signed: np.ndarray) -> np.ndarray:
    """For each row of 16-bit values, a key for each chunk and each value of it left out."""
    keys = []
    for chunk in range(0, signed.shape[1], CHUNK):
        for out in range(chunk, chunk + CHUNK):
            rest = [i for i in range(chunk, chunk + CHUNK) if i != out]
            packed = np.zeros(len(signed), np.uint64)
            for i in rest:
                packed = packed << np.uint64(16) | signed[:, i].astype(np.uint64)
            keys.append(mix(packed + factors(signed.shape[1], seed=8)[out]))
    return np.stack(keys, 1).view(np.int64)


def _keys(signatures: pa.Array) -> pa.Array:
    if not len(signatures):
        return pa.array([], pa.list_(pa.int64()))
    signed = np.stack([np.frombuffer(s.as_py(), np.uint16) for s in signatures])
    return pa.array(list(posting_keys(signed)), pa.list_(pa.int64()))


def _shared_prefixes(sizes: np.ndarray, shingle: np.ndarray, percent: int) -> list[np.ndarray]:
    """Groups of places of sets, in order; any two sets as similar as ``percent`` are in one together.

    ``shingle`` has the numbers of the shingles of one set after the other. With all shingles in one
    order, the rarest first, two such sets have one in common among the few that each could lack in
    the other and one more.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    uses = np.bincount(shingle)
    rarest_first = np.lexsort((shingle, uses[shingle], owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = rarest_first[place <= np.repeat(sizes - -(-percent * sizes // 100), sizes)]
    first = first[uses[shingle[first]] > 1]
    first = first[np.argsort(shingle[first], kind="stable")]
    return [g for g in np.split(owner[first], np.flatnonzero(np.diff(shingle[first])) + 1) if len(g) > 1]


def _in_common(x: int, others: np.ndarray, ends: np.ndarray, shingle: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How many shingles set ``x`` shares with each of some others, none of them empty.

    Set ``i`` has the numbers ``shingle[ends[i] : ends[i + 1]]``; ``marks`` has a False for each number.
    """
    own = shingle[ends[x] : ends[x + 1]]
    marks[own] = True
    sizes = ends[others + 1] - ends[others]
    start = np.cumsum(sizes) - sizes
    theirs = shingle[np.arange(sizes.sum()) + np.repeat(ends[others] - start, sizes)]
    shared = np.add.reduceat(marks[theirs], start, dtype=np.int64)
    marks[own] = False
    return shared


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets: not all, but enough to connect all that are connected.

    Only sets that share one of their rarest shingles are compared, and no two that are connected
    already, so many near copies take few comparisons. Each set is compared once, with all later ones
    that it must be compared with together, so many texts of one template take little time for each pair.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) < 2 or not sizes.any():
        return []
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    groups = _shared_prefixes(sizes, shingle, percent)
    groups_of: list[list[int]] = [[] for _ in sets]
    for g, together in enumerate(groups):
        for x in together.tolist():
            groups_of[x].append(g)

    links = []
    component = np.arange(len(sets))
    members = {i: [i] for i in range(len(sets))}
    ends, marks = np.append(0, np.cumsum(sizes)), np.zeros(len(shingle), bool)
    for x, of_x in enumerate(groups_of):
        # A group shrinks to the sets after x, and to none once these are all connected.
        for g in of_x:
            groups[g] = groups[g][1:]
        later = [groups[g] for g in of_x if len(groups[g])]
        if not later:
            continue
        others = np.unique(np.concatenate(later))
        small, large = np.minimum(sizes[others], sizes[x]), np.maximum(sizes[others], sizes[x])
        others = others[(component[others] != component[x]) & (100 * small >= percent * large)]
        if len(others):
            shared = _in_common(x, others, ends, shingle, marks)
            for y in others[100 * shared >= percent * (sizes[x] + sizes[others] - shared)].tolist():
                if component[y] == component[x]:
                    continue
                links.append((int(ids[x]), int(ids[y])))
                into, gone = sorted((int(component[x]), int(component[y])), key=lambda c: -len(members[c]))
                component[members[gone]] = into
                members[into] += members.pop(gone)
        for g in of_x:
            if len(groups[g]) and (component[groups[g]] == component[groups[g][0]]).all():
                groups[g] = groups[g][:0]
    return links


def _confirmed_links(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links within candidate classes (``node, class, n_shingles``), confirmed on full shingle sets.

    A class is cut into blocks by its number of shingles, and each task compares two blocks, so
    that every pair meets however large the class is, and no task holds more than two blocks.
    """
    blocks = classes.groupBy("class").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = classes.join(blocks, "class").select("node", "class", own.alias("own"), F.sequence(F.lit(0), F.col("blocks") - 1).alias("other"))
    # Of repeated rows one is enough; the join has already brought them together.
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members.hint("shuffle_hash"), "node").dropDuplicates(["node", "text"])
    paired = texts.select("node", "text", "class", "own", F.explode("other").alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        found = link_sets(table["node"].to_numpy(), [shingles(t.as_py()) for t in table["text"]], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    pair = ("class", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return paired.select("node", "text", *pair).groupBy("class", "low", "high").applyInArrow(compare, _LINKS)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id bigint, text``).

    Documents are linked if their sets of distinct five-word shingles have a Jaccard similarity of
    at least ``percent``; the component is the least ``doc_id`` that links lead to. A text without
    words, or null, is linked with nothing. Rows that share a ``doc_id`` are one document; a null
    ``doc_id`` has a null component. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    values = CHUNK * chunks_for(percent)
    sketched = stored(docs.select("doc_id", _sketcher(values)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    # Equal sets become one node, named by its least document.
    filled = sketched.where("doc_id is not null and n_shingles > 0")
    sets = stored(
        filled.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles")),
        "distinct-sets",
    )
    # Different sets share at most n of n + 1 shingles, so small sets are linked with equal ones only.
    postable = sets.where(F.col("n_shingles") * (100 - percent) >= percent)
    posted = postable.select("node", F.explode(F.arrow_udf(_keys, "array<bigint>")("signature")).alias("key"))
    hubs = posted.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    shared = posted.join(hubs, "key").where("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    near = connected_components(shared)
    classes = near.union(near.select("component", "component").distinct()).toDF("node", "class")
    sized = stored(classes.join(sets.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")), "node"), "candidate-classes")
    links = _confirmed_links(docs, sized, percent)
    # A document of several rows joins the sets of all of them.
    of_set = filled.join(sets.select("digest", "node"), "digest").select("doc_id", "node")
    rows = of_set.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z")
    same = of_set.join(rows, "doc_id").where("node > a").select("node", "a")
    joined = connected_components(links.union(same))
    named = sets.join(joined, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return sketched.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with its columns unchanged.

    The document with the group's least ``doc_id`` stays. Rows without ``doc_id`` all stay.
    """
    found = near_duplicates(docs, percent)
    kept = stored(found.where("doc_id = component_id").select("doc_id").distinct(), "kept-documents")
    one = docs.where("doc_id is not null").join(kept.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.union(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 85%, and whether it is kept."""
    found = near_duplicates(read_table(spark, base, "documents"), 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
