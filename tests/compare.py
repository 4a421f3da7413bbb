"""Comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SHOP_TABLES = ["website_sessions", "website_pageviews", "shop_orders", "order_items",
               "order_item_refunds", "products"]


def duckdb_rows(path: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0) for v in row)


def assert_same(spark_df, path: str, sql: str, tol: float = 1e-6) -> int:
    cols, expected = duckdb_rows(path, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for a, b, c in zip(g, e, cols):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tol, (c, g, e)
            elif isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
                assert a == b, (c, g, e)
            else:
                assert a == b, (c, g, e)
    return len(got)
