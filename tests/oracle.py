"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("activity", "staff", "deals", "traders", "financials", "traders_next", "financials_next", "deal_arrivals")


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (n for n in TABLES if os.path.exists(f"{folder}/{n}.parquet")):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def norm(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, int):
        return int(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def same_multiset(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[bool, str]:
    a = Counter(spark_rows)
    b = Counter(tuple(norm(v) for v in r) for r in duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark-only {only_a}\nduckdb-only {only_b}\n(sizes {sum(a.values())} vs {sum(b.values())})"


def assert_matches(df, folder: str, sql: str, ordered: bool = False) -> None:
    got = rows_of(df)
    want = duck(folder, sql)
    ok, message = same_multiset(got, want)
    assert ok, message
    if ordered:
        assert got == [tuple(norm(v) for v in r) for r in want]
