"""Helpers shared by the tests: DuckDB views over a table folder and an
order-insensitive row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

VIEWS = (
    "user_details", "place_details", "feed_lines", "users", "place_cuisines",
    "place_payment_methods", "place_parking", "user_cuisines", "user_payment_methods",
    "fct_user_place_interaction",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEWS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same_rows(left, right) -> bool:
    a = Counter(tuple(norm(x) for x in r) for r in left)
    b = Counter(tuple(norm(x) for x in r) for r in right)
    return a == b
