"""Helpers for comparing Spark jobs with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("device_messages", "alert_messages", "organizations", "sites", "assets", "asset_changes",
          "planned_outages", "asset_failures")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0.0 or math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(round(value.timestamp() * 1000))
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def _split(row):
    exact = tuple(v for v in row if not isinstance(v, float))
    approx = tuple(v for v in row if isinstance(v, float))
    return exact, approx


def _close(a: tuple, b: tuple, rel: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if math.isinf(x) or math.isinf(y) or abs(x - y) > rel * max(abs(x), abs(y), 1e-12):
            return False
    return True


def spark_rows(df, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, columns: list[str], digits: int = 12) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    picked = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in picked) for row in rel.fetchall())


def same_rows(left: Counter, right: Counter, rel: float = 1e-9) -> bool:
    """Multiset equality; floats match within ``rel`` once the other columns agree."""
    if left == right:
        return True
    if sum(left.values()) != sum(right.values()):
        return False
    groups: dict = {}
    for row, n in left.items():
        exact, approx = _split(row)
        groups.setdefault(exact, [[], []])[0].extend([approx] * n)
    for row, n in right.items():
        exact, approx = _split(row)
        groups.setdefault(exact, [[], []])[1].extend([approx] * n)
    for a, b in groups.values():
        if len(a) != len(b):
            return False
        for x, y in zip(sorted(a, key=repr), sorted(b, key=repr)):
            if not _close(x, y, rel):
                return False
    return True


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (f"spark-only {sum((left - right).values())}: {only_left}\n"
            f"sql-only {sum((right - left).values())}: {only_right}")
