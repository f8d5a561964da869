"""Approximate nearest neighbours through a permutation index.

A vector is described by the order in which it sees a few hundred pivot vectors, nearest first.
Vectors that are close see the pivots in a similar order. The index posts every vector under each
of its nearest pivots with the pivot's place; a query walks the lists of its own nearest pivots and
so gets the footrule distance (the sum of differences in place) to all that share any. The closest
fifth by that distance is then ranked by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.sources.tables import read_table

PIVOTS = 256
# How many of its nearest pivots describe a vector.
PLACES = 64
# What is ranked exactly: this part of an index shard, and so many vectors for each neighbour wanted.
RERANK_SHARE, RERANK_EACH = 0.2, 4
# Vectors in one shard, and queries sent to all shards at a time: both bound a task's memory.
SHARD_ROWS, QUERY_BLOCK = 100_000, 20_000

_FOUND = "query_id bigint, found array<struct<score:double,vec_id:bigint>>"


def usable(ids: pa.Array, vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows of the vectors with ``size`` finite components that are not all zero."""
    fits = pc.and_(pc.is_valid(ids), pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False))
    ids, vectors = ids.filter(fits), vectors.filter(fits)
    rows = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    good = np.isfinite(rows).all(1) & rows.any(1)
    return ids.to_numpy(zero_copy_only=False)[good].astype(np.int64), rows[good]


def choose_pivots(vectors: DataFrame, size: int) -> np.ndarray:
    """``PIVOTS`` different usable vectors, or all if there are fewer, drawn by the hash of their values.

    However often a vector is repeated, it is one pivot at most: equal pivots would take up the
    places of a description without telling vectors apart.
    """

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = np.empty(0, np.int64), np.empty((0, size))
        for batch in batches:
            more_keys, more_rows = usable(batch.column(0), batch.column(1), size)
            keys, first = np.unique(np.append(keys, more_keys), return_index=True)
            keys, rows = keys[:PIVOTS], np.concatenate([rows, more_rows])[first[:PIVOTS]]
        ends = pa.array(np.arange(len(keys) + 1) * size, pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], ["key", "pivot"])

    keyed = vectors.where("vec_id is not null").select(F.xxhash64("embedding").alias("key"), "embedding")
    drawn = keyed.mapInArrow(least, "key bigint, pivot array<double>").dropDuplicates(["key"]).orderBy("key").limit(PIVOTS)
    return np.array([r.pivot for r in drawn.collect()]).reshape(-1, size)


def _nearest_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :PLACES]


class PermutationIndex:
    """The inverted files of one shard of vectors.

    Of equal vectors only the ``k + 1`` with the least ids are posted: no others can be among the
    ``k`` nearest of any query, which leaves out itself at most.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray, pivots: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        ids, rows = ids[order], rows[order]
        _, same = np.unique(rows, axis=0, return_inverse=True)
        by_value = np.argsort(same, kind="stable")
        first = np.searchsorted(same[by_value], same[by_value])
        posted = np.sort(by_value[np.arange(len(ids)) - first <= k])
        self.ids, self.rows, self.pivots, self.k = ids[posted], rows[posted], pivots, k
        near = _nearest_pivots(self.rows, pivots)
        listed = np.argsort(near, axis=None, kind="stable")
        ends = np.searchsorted(near.ravel()[listed], np.arange(len(pivots) + 1))
        members, closeness = listed // near.shape[1], (PLACES - listed % near.shape[1]).astype(np.int32)
        self.files = [(members[a:b], closeness[a:b]) for a, b in zip(ends, ends[1:])]

    def search(self, query_id: int, query: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` nearest found, best first, ties by id."""
        # Footrule distance is a constant less twice this sum over shared pivots.
        agreement = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(near):
            members, closeness = self.files[pivot]
            agreement[members] += np.minimum(closeness, PLACES - place)
        ranked = RERANK_EACH * self.k + int(len(self.ids) * RERANK_SHARE)
        chosen = np.argpartition(-agreement, ranked)[:ranked] if ranked < len(self.ids) else np.arange(len(self.ids))
        chosen = chosen[self.ids[chosen] != query_id]
        scores = (self.rows[chosen] * query).sum(1)  # row by row, so that equal vectors score alike
        if len(chosen) > self.k:
            least = np.partition(scores, -self.k)[-self.k]
            chosen, scores = chosen[scores >= least], scores[scores >= least]
        best = np.lexsort((self.ids[chosen], -scores))[: self.k]
        return scores[best], self.ids[chosen][best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner products found.

    Both frames have ``vec_id bigint, embedding array<float>``. A query is not its own neighbour.
    Ranks start at 1; ties go to the smaller id. Vectors that are null, zero, of another length than
    most or not finite take no part, nor do those without an id. Other columns are ignored.
    Queries go to all shards of the index in blocks, and only each shard's best are kept, in the
    shared folder of the session.
    """
    spark = vectors.sparkSession
    size = vectors.agg(F.mode(F.when(F.size("embedding") > 0, F.size("embedding")), True)).first()[0]
    own = vectors.select("vec_id", "embedding")
    asked = queries.select("vec_id", "embedding").where("vec_id is not null")
    if size is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    pivots = choose_pivots(own, size)

    def search(block_ids: np.ndarray, block: np.ndarray):
        near = _nearest_pivots(block, pivots)

        def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def answer(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
                index = PermutationIndex(np.concatenate([i for i, _ in held]), np.concatenate([r for _, r in held]), pivots, k)
                found = [index.search(*query) for query in zip(block_ids, block, near)]
                ends = np.append(0, np.cumsum([len(ids) for _, ids in found]))
                scores, ids = (np.concatenate(x) for x in zip(*found))
                pairs = pa.StructArray.from_arrays([pa.array(scores), pa.array(ids)], ["score", "vec_id"])
                return pa.RecordBatch.from_arrays(
                    [pa.array(block_ids), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], ["query_id", "found"]
                )

            held, rows = [], 0
            for batch in batches:
                held.append(usable(batch.column(0), batch.column(1), size))
                rows += len(held[-1][0])
                if rows >= SHARD_ROWS:
                    yield answer(held)
                    held, rows = [], 0
            if rows:
                yield answer(held)

        return own.mapInArrow(shard, _FOUND)

    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        ids, rows = usable(part["vec_id"].combine_chunks(), part["embedding"].combine_chunks(), size)
        if len(ids):
            # Written out before the next block is collected, so that only one is held at a time.
            answers = stored(search(ids, rows), "neighbours")
            found = answers if found is None else found.union(answers)
    if found is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    nearer = lambda a, b: (
        F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1)
        .when(a["vec_id"] < b["vec_id"], -1).when(a["vec_id"] > b["vec_id"], 1).otherwise(0)
    )
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found")), nearer), 1, k).alias("best"))
    each = best.select("query_id", F.posexplode("best").alias("place", "n"))
    return each.select("query_id", (F.col("place") + 1).alias("rank"), "n.vec_id", "n.score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all embeddings."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
