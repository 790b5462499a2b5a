"""Referrer reports over lines in combined format: a common log line, then quoted referrer and user agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.functions import fields

# A quoted text in which a backslash keeps the next character; possessive, so a long one costs a single pass.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Groups: the line up to the request's closing quote, status, size, referrer, user agent.
COMBINED = rf'(?s)^(.*?") (\d{{3}}) (\d+|-) {_QUOTED} {_QUOTED}'
_GROUPS = {"request_part": 1, "status": 2, "size": 3, "referrer": 4, "user_agent": 5}


def _group(name: str) -> Column:
    return F.regexp_extract("value", COMBINED, _GROUPS[name])


def combined_fields(raw: DataFrame) -> DataFrame:
    """``value, request_part, status, referrer, user_agent`` of the lines that hold both quoted fields."""
    found = [_group(name).alias(name) for name in ("request_part", "status", "referrer", "user_agent")]
    return raw.where(F.col("value").rlike(COMBINED)).select("value", *found)


def top_referrers(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent referrers and user agents as ``field, value, count``; ties by value."""
    pairs = [F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in ("referrer", "user_agent")]
    counts = combined_fields(raw).select(F.inline(F.array(*pairs))).groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))
    place = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("count"), "value"))
    return counts.withColumn("place", place).where(F.col("place") <= k).drop("place")


def broken_link_sources(raw: DataFrame) -> DataFrame:
    """404 responses per page that links and endpoint that is missing: ``referrer, endpoint, requests, hosts``."""
    broken = combined_fields(raw).where((F.col("status") == "404") & ~F.col("referrer").isin("-", ""))
    links = broken.select("referrer", fields.endpoint_of("request_part").alias("endpoint"), fields.host_of("value").alias("host"))
    return links.groupBy("referrer", "endpoint").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts"))


def followed_links(raw: DataFrame, site: str) -> DataFrame:
    """Each different link that a visitor followed: ``page, target``.

    Referrers below ``site`` lose it, so that they name an endpoint like any target.
    """
    links = combined_fields(raw).select("referrer", fields.endpoint_of("request_part").alias("target"))
    own = F.substring("referrer", len(site) + 1, 1 << 30)
    page = F.when(F.col("referrer").startswith(f"{site}/"), own).otherwise(F.col("referrer"))
    return links.where(~F.col("referrer").isin("-", "") & (F.col("target") != "")).select(page.alias("page"), "target").distinct()


def clean_mixed_formats(raw: DataFrame) -> DataFrame:
    """The clean event table of lines in common or combined format, with ``referrer`` and ``user_agent``.

    Each line is read by the format it has.  A combined line's size stands
    before its referrer rather than at its end, and its request is sought before
    its status, so that quoted texts after it are never taken for one.
    """
    combined = F.col("value").rlike(COMBINED)
    request = F.when(combined, _group("request_part")).otherwise(F.col("value"))
    read = raw.select(
        F.when(combined, _group("status").try_cast("int")).otherwise(fields.status_of("value")).alias("status"),
        F.coalesce(F.when(combined, _group("size").try_cast("bigint")).otherwise(fields.content_size_of("value")), F.lit(0)).alias("content_size"),
        fields.host_of("value").alias("host"),
        fields.method_of(request).alias("method"), fields.endpoint_of(request).alias("endpoint"), fields.protocol_of(request).alias("protocol"),
        fields.clf_time(fields.timestamp_of("value")).alias("time"),
        F.when(combined, _group("referrer")).alias("referrer"), F.when(combined, _group("user_agent")).alias("user_agent"),
    )
    return read.where(F.col("status").isNotNull())
