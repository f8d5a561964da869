"""Stable, even placement of rows on shards through a permutation-filled lookup table.

Each shard has its own preference order over the slots of a table of prime size. The shards take
turns; at its turn a shard claims the first slot of its order that is still free. Every shard so
gets the same number of slots, give or take one, and when a shard joins or leaves, most slots keep
their shard. A row's key hashes to a slot, and a broadcast of the table gives its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Prime, and at least a hundred times the shards, so shares differ by less than one per cent.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` must be prime and no fewer than shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be named, each name once")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: a prime number no smaller than the number of shards is needed")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode("utf-8")).digest()
        start = int.from_bytes(digest[:8], "little") % slots
        step = int.from_bytes(digest[8:16], "little") % max(1, slots - 1) + 1
        orders.append((start, step))
    owner = [-1] * slots
    tried = [0] * len(shards)
    for turn in range(slots):
        shard = turn % len(shards)
        start, step = orders[shard]
        while owner[slot := (start + tried[shard] * step) % slots] >= 0:
            tried[shard] += 1
        owner[slot] = shard
    return owner


def place(df: DataFrame, keys: Sequence[str], shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """The ``keys`` of every row with its ``slot`` and ``shard``.

    Rows with equal keys share a shard, so shard by an id, not by a column that few values
    dominate. A null is a key value like any other; repeated rows stay repeated; other columns of
    ``df`` are neither read nor returned. The lookup table has ``slots`` rows, whatever the data.
    """
    owners = ",".join(map(str, fill_slots(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = df.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("_slot", "_owner"))
    table = table.select("_slot", F.get(names, F.col("_owner").cast("int")).alias("_shard"))
    keyed = df.select(*keys, F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int").alias("_at"))
    placed = keyed.join(F.broadcast(table), F.col("_at") == F.col("_slot"))
    return placed.select(*keys, F.col("_slot").alias("slot"), F.col("_shard").alias("shard"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, for writing a corpus that many loaders read evenly."""
    return place(read_table(spark, base, "documents"), ["doc_id"])
