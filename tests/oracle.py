"""Compare a Spark result with a reference SQL query run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

from scorewright.sources.schemas import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        if math.isnan(v):
            return (0, 0)
        return (1, v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return (1, v)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel):
    if a == b:
        return True
    (fa, va), (fb, vb) = a, b
    if fa != fb:
        return False
    if isinstance(va, float) or isinstance(vb, float):
        if math.isinf(va) or math.isinf(vb):
            return va == vb
        return abs(va - vb) <= rel * max(1.0, abs(va), abs(vb))
    return False


def compare(df, folder: str, sql: str, rel: float = 1e-6) -> None:
    """Assert equal column names, row multisets and values (floats within ``rel``)."""
    con = duck(folder)
    ref_cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == ref_cols, (list(df.columns), ref_cols)
    got = sorted(rows_of_spark(df), key=repr)
    want = sorted(rows_of_duck(con, sql), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y, rel) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
