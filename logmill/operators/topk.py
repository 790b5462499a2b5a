"""Ranking helpers: count or sum by a key and keep the first ``k``.

Ranks order by the metric descending, then by the key ascending in code point
order, so ties are deterministic.  ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``: each task keeps its own top ``k`` after a two-phase
aggregate, so no full sort or single-partition window is needed and a hot key
is absorbed by the map-side partial count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def rank_by_count(df: DataFrame, key: str) -> DataFrame:
    return count_by(df, key).orderBy(F.desc("count"), F.asc(key))


def top_by_count(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their counts."""
    return rank_by_count(df, key).limit(k)


def nth_by_count(df: DataFrame, key: str, n: int) -> DataFrame:
    """The value at 1-based rank ``n`` by count; no row when fewer exist."""
    return rank_by_count(df, key).offset(n - 1).limit(1)


def top_by_bytes(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` values of ``key`` with the most response bytes, with request counts."""
    totals = df.groupBy(key).agg(
        F.try_sum("content_size").alias("total_bytes"), F.count(F.lit(1)).alias("requests")
    )
    return totals.orderBy(F.desc("total_bytes"), F.asc(key)).limit(k)
