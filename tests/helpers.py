"""Result comparison against DuckDB statements and between DataFrames."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_lines", "visits", "search_events", "search_snapshots", "mini_visits", "order_touches",
          "products", "stock", "categories", "channels", "pages", "wishes", "carts"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_canon(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, tuple) else str(x))
                 for x in row)


def canon_rows(rows) -> list[tuple]:
    out = [tuple(_canon(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = canon_rows(actual), canon_rows(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}; first extra: " \
        f"{[r for r in a if r not in e][:3]} / missing {[r for r in e if r not in a][:3]}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_same(x, y) for x, y in zip(ra, re_)), f"{context}: {ra} != {re_}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """A Spark result equals the DuckDB statement's result on the same tables (any row order)."""
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, os.path.basename(data_dir))
