"""Helpers shared by the tests: DuckDB runs and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("shoppers", "books", "book_orders", "book_reviews", "order_events", "shopper_updates", "shelf_entries")


def duck(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def duck_frames(frames: dict, sql: str) -> list[tuple]:
    """Run SQL over small pandas frames registered under the given names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, pdf in frames.items():
        con.register(name, pdf)
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in rows]


def same_rows(got, expected, ordered: bool = False) -> tuple[bool, str]:
    g, e = norm_rows(got), norm_rows(expected)
    if not ordered:
        g, e = sorted(g, key=repr), sorted(e, key=repr)
    if g == e:
        return True, ""
    gs, es = set(g), set(e)
    return False, (f"{len(g)} vs {len(e)} rows; only ours: {list(gs - es)[:3]}; "
                   f"only DuckDB: {list(es - gs)[:3]}")


def assert_same(df, expected, ordered: bool = False):
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected, ordered)
    assert ok, msg
