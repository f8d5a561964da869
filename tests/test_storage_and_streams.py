"""Stored tables and streaming jobs: merges are idempotent and streams survive restarts."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from tidemark.plans import  units
from tidemark.sources.store import KeyedStore
from tidemark.streaming import jobs


def _split_by_time(src: str, column: str, parts: int) -> str:
    """Copy a table into ``parts`` files ordered by ``column`` (a feed arriving over time)."""
    table = pq.read_table(src).sort_by(column)
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    step = max(1, -(-table.num_rows // parts))
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if chunk.num_rows:
            pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_keyed_store_merge_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    store = KeyedStore(spark, root, ["k"], "v")
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (1, 2, "c")], "k int, v int, x string")
    store.merge(first)
    store.merge(first)
    later = spark.createDataFrame([(2, 0, "old"), (3, 5, "new")], "k int, v int, x string")
    store.merge(later)
    got = sorted((r["k"], r["v"], r["x"]) for r in store.read().collect())
    assert got == [(1, 2, "c"), (2, 1, "b"), (3, 5, "new")]


def test_a_feed_merged_again_is_not_stored_again(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    store = KeyedStore(spark, root, ["k"], "v")
    feed = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (1, 2, "c")], "k int, v int, x string")
    more = feed.union(spark.createDataFrame([(2, 2, "d")], "k int, v int, x string"))
    for rows in (feed, feed, more, more):
        store.merge(rows, again=True)
    assert sorted(map(tuple, store.read().collect())) == [(1, 2, "c"), (2, 2, "d")]
    assert spark.read.parquet(f"{root}/rows").count() == 3


def test_keyed_store_replaces_owners_and_compacts(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"), ["u", "k"], "v", owner=["u"])
    columns = "u int, k int, v int"
    store.compact()
    assert store.read() is None
    store.merge(spark.createDataFrame([(1, 1, 0), (1, 2, 0), (2, 1, 0), (3, 1, 0)], columns))
    # Owner 1 loses a key, owner 2 loses all of them, owner 3 is not touched.
    later = spark.createDataFrame([(1, 2, 1)], columns), spark.createDataFrame([(1, 1), (2, 1)], "u int, v int")
    store.merge(*later)
    expected = [(1, 2, 1), (3, 1, 0)]
    assert sorted(map(tuple, store.read().collect())) == expected
    store.compact()
    store.merge(*later)
    assert sorted(map(tuple, store.read().collect())) == expected
    only = store.read_matching(spark.createDataFrame([(3,), (3,)], "u int"))
    assert [tuple(r) for r in only.collect()] == [(3, 1, 0)]


def test_stream_rescore_equals_batch(spark, sf001):
    folder = _split_by_time(os.path.join(sf001, "unit_kpis.parquet"), "loaded_at", 3)
    feed_dir = tempfile.mkdtemp(prefix="feedbase-", dir="/tmp")
    os.symlink(folder, os.path.join(feed_dir, "unit_kpis.parquet"))
    streamed = jobs.stream_anomaly_rescore(spark, feed_dir, max_files=1)
    batch = units.detect_anomalies(spark, sf001)
    cols = ["unit_id", "metric", "date", "value", "residual", "z_score", "votes", "is_anomaly"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_stream_forecast_refresh_equals_batch(spark, sf001):
    folder = _split_by_time(os.path.join(sf001, "unit_kpis.parquet"), "loaded_at", 3)
    feed_dir = tempfile.mkdtemp(prefix="feedbase-", dir="/tmp")
    os.symlink(folder, os.path.join(feed_dir, "unit_kpis.parquet"))
    streamed = jobs.stream_forecast_refresh(spark, feed_dir, max_files=1)
    batch = units.seasonal_forecast(spark, sf001)
    cols = ["unit_id", "metric", "method", "history_points", "forecast_values", "recent_avg", "trend_direction"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())
