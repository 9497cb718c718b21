"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import datetime as dt

import duckdb

TABLES = ("meter_messages", "minute_payloads", "cc_payloads", "minute_store", "power_hour",
          "ammeter", "power_hour_predict", "power_hour_annex")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(x):
    if isinstance(x, float):
        x = round(x, 4)
    return (x is None, str(x))


def _sorted(recs: list[tuple]) -> list[tuple]:
    return sorted(recs, key=lambda r: tuple(_key(x) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return _sorted([tuple(_norm(v) for v in r) for r in df.select(*columns).collect()])


def assert_same(df, sql: str, data_dir: str, rel: float = 1e-6) -> None:
    """The Spark DataFrame and the DuckDB statement hold the same multiset of rows."""
    columns = df.columns
    cur = duck(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, (names, columns)
    want = _sorted([tuple(_norm(v) for v in r) for r in cur.fetchall()])
    got = spark_rows(df, columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert _close(a, b, rel), (g, w)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_frames_close(got, want, rel: float = 1e-9) -> None:
    """Two Spark DataFrames hold the same rows, doubles equal within ``rel``."""
    cols = got.columns
    a, b = spark_rows(got, cols), spark_rows(want.select(*cols), cols)
    assert len(a) == len(b), (len(a), len(b))
    for g, w in zip(a, b):
        for x, y in zip(g, w):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert x == y, (g, w)
