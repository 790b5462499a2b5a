"""Multiset comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("access_lines", "log_files", "status_codes", "documents", "combined_lines")


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9 - int(math.floor(math.log10(abs(v)))) if v else 0)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a!r:.1500}\nsql-only {sum((b - a).values())}: {only_b!r:.1500}"
