"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["news_pairs", "csv_exports", "shard_objects", "model_scores", "seq_weights", "seq_batches"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        # DuckDB hands back UTC-aware values; Spark's session runs in UTC and returns naive ones.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def bag(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same(df, sql: str, root: str, places: int = 6) -> int:
    """Assert ``df`` and ``sql`` give the same multiset of rows; returns the row count."""
    cols = df.columns
    got = bag([tuple(r) for r in df.collect()], places)
    con = duck(root)
    want_rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) AS q").fetchall()
    want = bag(want_rows, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}")
    return sum(got.values())
