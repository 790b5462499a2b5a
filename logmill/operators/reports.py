"""Traffic, status, host, endpoint and 404 reports over the clean table.

All reports are grouped aggregates with a map-side partial phase, so hot keys
(status 200, a proxy that sends a tenth of all requests) collapse inside each
task before the shuffle.  Distinct counts plan as a first aggregate on the
(group, host) pair and a second on the group, never as a collected set.
Grouping by day of month merges months, as single-month logs expect; the
``*_by_date`` reports group by calendar date instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.operators import topk
from logmill.operators.parse import host_time_parts

def _requests():
    return F.count(F.lit(1))


def non_200_requests(clean: DataFrame) -> DataFrame:
    """Rows whose status is not 200; redirects and 304 count as errors here."""
    return clean.where(F.col("status") != 200)


def not_found_requests(clean: DataFrame, status: int = 404) -> DataFrame:
    """Rows answered with ``status`` (404 Not Found by default)."""
    return clean.where(F.col("status") == status)


def status_frequency(clean: DataFrame) -> DataFrame:
    return topk.count_by(clean, "status").orderBy("status")


def distinct_status_count(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_distinct("status").alias("distinct_statuses"))


def status_log_frequency(clean: DataFrame) -> DataFrame:
    """Counts per status with their natural logarithm, for skewed bar charts."""
    return status_frequency(clean).withColumn("log_count", F.ln("count"))


def _time_key(clean: DataFrame, by: str) -> DataFrame:
    if by == "day":
        return clean.withColumn("day", F.dayofmonth("time"))
    if by == "date":
        return clean.withColumn("date", F.to_date("time"))
    raise ValueError(f"by must be 'day' or 'date', not {by!r}")


def distinct_host_days(clean: DataFrame) -> DataFrame:
    return host_time_parts(clean).select("host", "day").distinct()


def daily_unique_hosts(clean: DataFrame, by: str = "day") -> DataFrame:
    """Exact distinct hosts per day of month (or calendar date), ascending."""
    return (
        _time_key(clean, by).groupBy(by).agg(F.count_distinct("host").alias("count")).orderBy(by)
    )


def unique_hosts_total(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_distinct("host").alias("hosts"))


def not_found_count(clean: DataFrame) -> DataFrame:
    return not_found_requests(clean).agg(_requests().alias("count"))


def not_found_by_day(clean: DataFrame, by: str = "day") -> DataFrame:
    """404s per day of month (or calendar date); days without any are absent."""
    return topk.count_by(_time_key(not_found_requests(clean), by), by).orderBy(by)


def not_found_by_hour(clean: DataFrame) -> DataFrame:
    """Total 404s per hour of day over all days."""
    return topk.count_by(not_found_requests(clean).withColumn("hour", F.hour("time")), "hour").orderBy("hour")


def not_found_by_date_hour(clean: DataFrame) -> DataFrame:
    return (
        not_found_requests(clean)
        .groupBy(F.to_date("time").alias("date"), F.hour("time").alias("hour"))
        .agg(_requests().alias("count"))
        .orderBy("date", "hour")
    )


def top_hosts(clean: DataFrame, k: int = 10) -> DataFrame:
    return topk.top_by_count(clean, "host", k)


def nth_host(clean: DataFrame, n: int = 9) -> DataFrame:
    return topk.nth_by_count(clean, "host", n)


def top_endpoints(clean: DataFrame, k: int = 20) -> DataFrame:
    return topk.top_by_count(clean, "endpoint", k)


def top_error_endpoints(clean: DataFrame, k: int = 20) -> DataFrame:
    return topk.top_by_count(non_200_requests(clean), "endpoint", k)


def top_not_found_endpoints(clean: DataFrame, k: int = 20) -> DataFrame:
    return topk.top_by_count(not_found_requests(clean), "endpoint", k)


def top_not_found_hosts(clean: DataFrame, k: int = 10) -> DataFrame:
    return topk.top_by_count(not_found_requests(clean), "host", k)


def top_hosts_by_bytes(clean: DataFrame, k: int = 10) -> DataFrame:
    return topk.top_by_bytes(clean, "host", k)


def top_endpoints_by_bytes(clean: DataFrame, k: int = 20) -> DataFrame:
    return topk.top_by_bytes(clean, "endpoint", k)


def with_status_info(counts: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Attach ``reason`` and ``status_class`` to rows keyed by ``status``.

    Callers aggregate before joining, so the join sees at most one row per
    (group, status) on the left; the lookup holds unique three-digit codes, a
    few kilobytes, and Spark broadcasts it by its measured size or falls back
    to a shuffle join when it is large.
    """
    lookup = status_codes.select(F.col("status").cast("int").alias("status"), "reason", "status_class")
    return counts.join(lookup, "status", "left")


def status_frequency_with_reason(clean: DataFrame, status_codes: DataFrame) -> DataFrame:
    return (
        with_status_info(topk.count_by(clean, "status"), status_codes)
        .select("status", "count", "reason", "status_class")
        .orderBy("status")
    )


def status_class_by_date(clean: DataFrame, status_codes: DataFrame) -> DataFrame:
    per_status = clean.groupBy(F.to_date("time").alias("date"), "status").agg(_requests().alias("count"))
    return (
        with_status_info(per_status, status_codes)
        .groupBy("date", "status_class")
        .agg(F.sum("count").alias("count"))
        .orderBy("date", "status_class")
    )


def hourly_traffic_by_date(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(F.to_date("time").alias("date"), F.hour("time").alias("hour"))
        .agg(_requests().alias("requests"), F.try_sum("content_size").alias("total_bytes"))
        .orderBy("date", "hour")
    )


def error_rate_by_date(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(F.to_date("time").alias("date"))
        .agg(_requests().alias("requests"), F.count_if(F.col("status") != 200).alias("non_200"))
        .withColumn("error_rate", F.col("non_200") / F.col("requests"))
        .orderBy("date")
    )


def avg_daily_requests_per_host(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(F.to_date("time").alias("date"))
        .agg(_requests().alias("requests"), F.count_distinct("host").alias("hosts"))
        .withColumn("avg_requests", F.col("requests") / F.col("hosts"))
        .orderBy("date")
    )


def endpoint_error_ratio(clean: DataFrame) -> DataFrame:
    """Requests per endpoint and the share answered with a client or server error (4xx or 5xx)."""
    return (
        clean.groupBy("endpoint")
        .agg(_requests().alias("requests"), F.count_if(F.col("status").between(400, 599)).alias("errors"))
        .withColumn("error_ratio", F.col("errors") / F.col("requests"))
    )


def hourly_unique_hosts_by_date(clean: DataFrame) -> DataFrame:
    """Exact distinct hosts per calendar date and hour of day."""
    return (
        clean.groupBy(F.to_date("time").alias("date"), F.hour("time").alias("hour"))
        .agg(F.count_distinct("host").alias("count"))
        .orderBy("date", "hour")
    )


def request_method_frequency(clean: DataFrame) -> DataFrame:
    return clean.groupBy("method", "protocol").agg(_requests().alias("count")).orderBy(F.desc("count"), "method", "protocol")


def content_size_by_status(clean: DataFrame) -> DataFrame:
    size = F.col("content_size")
    return (
        clean.groupBy("status")
        .agg(
            _requests().alias("requests"),
            F.try_sum(size).alias("total_bytes"),
            F.max(size).alias("max_bytes"),
        )
        .select("status", "requests", "total_bytes", (F.col("total_bytes") / F.col("requests")).alias("mean_bytes"), "max_bytes")
        .orderBy("status")
    )


def daily_report(clean: DataFrame) -> DataFrame:
    """Requests, distinct hosts, bytes, 404s and non-200s per calendar date; requests without a time share date NULL."""
    return clean.groupBy(F.to_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.sum(F.col("content_size").cast("decimal(38,0)")).alias("total_bytes"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status") != 200).alias("non_200"),
    )
