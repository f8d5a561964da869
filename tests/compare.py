"""Helpers to compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "unit_kpis", "shop_orders", "shops", "kpi_anomaly_labels", "kpi_uploads",
    "analysis_requests", "orders", "lineitem", "events",
]


def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return v.tolist()
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime):
            da = a.date() if isinstance(a, datetime.datetime) else a
            db = b.date() if isinstance(b, datetime.datetime) else b
            return da == db
        return a == b
    return a == b


def _key(v) -> str:
    v = _norm(v)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        v = v.date()
    return str(v)


def assert_matches(
    result: DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_: float = 1e-6
) -> None:
    got = result.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))

    def keyed(df):
        out = {}
        for row in df.itertuples(index=False):
            rec = row._asdict()
            k = tuple(_key(rec[c]) for c in keys)
            assert k not in out, f"duplicate key {k}"
            out[k] = rec
        return out

    g, e = keyed(got), keyed(expected)
    assert g.keys() == e.keys(), sorted(set(g) ^ set(e))[:5]
    bad = []
    for k, rec in g.items():
        for c in got.columns:
            if not _same(rec[c], e[k][c], rel, abs_):
                bad.append((k, c, rec[c], e[k][c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
