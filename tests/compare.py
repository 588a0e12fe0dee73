"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("price_rows", "product_feed", "store_feed", "file_arrivals")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    """Exact part (everything but floats) and float part of a row."""
    exact = tuple(("f",) if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _rows(rows, idx):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[i]) for i in idx))
    return out


def assert_same(spark_df, con, sql: str, columns=None) -> int:
    """Same bag of rows; floats equal within a relative 1e-9."""
    columns = columns or spark_df.columns
    got = _rows([tuple(r[c] for c in columns) for r in spark_df.collect()], range(len(columns)))
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = _rows(res.fetchall(), [names.index(c) for c in columns])
    groups: dict = {}
    for side, rows in ((0, want), (1, got)):
        for r in rows:
            exact, floats = _split(r)
            groups.setdefault(exact, ([], []))[side].append(floats)
    bad = []
    for exact, (w, g) in groups.items():
        key = lambda fs: tuple((math.isnan(x), x) if x is not None else (True, 0) for x in fs)
        w, g = sorted(w, key=key), sorted(g, key=key)
        if len(w) != len(g) or not all(all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(w, g)):
            bad.append((exact, w[:2], g[:2]))
    assert not bad, f"{len(bad)} row groups differ, e.g. {bad[:3]}"
    return len(want)
