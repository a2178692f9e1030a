"""Comparing query results with reference SQL: rows as multisets, floats rounded."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["messages", "inbox", "label_reports", "students", "senders", "lineitem", "documents",
          "labels"]


def data_dir(scale: str) -> str:
    """A data folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 9):
    """Comparable form of a value; floats keep ``digits`` significant digits."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}") + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "toArray"):
        return tuple(norm(float(v), digits) for v in value.toArray())
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"rows {len(left)} vs {len(right)}; only in query: {only_a}; only in SQL: {only_b}"
