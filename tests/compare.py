"""Comparing a Spark result with rows computed another way (DuckDB SQL, plain Python)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("violations", "weather_readings", "ticket_rows", "weather_rows", "source_files")


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def same_bag(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a, b = Counter(left), Counter(right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{len(left)} vs {len(right)} rows; only left {only_a}; only right {only_b}"


def estimated_bytes(df) -> int:
    """How large Spark takes `df` for when it plans."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
