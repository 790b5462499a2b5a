"""The whole analysis in one run: clean once, roll up once, then every report.

The clean table is written to the shared folder first, so nothing re-reads or
re-parses the raw log, and a lost executor costs a re-read of a few Parquet
blocks.  Scanning that table once per report would still read it twenty times,
so five rollups are computed from it instead, each a two-phase aggregate:

* ``by_status``: requests, bytes and largest size per (date, hour, status);
* ``by_host``: requests, bytes and 404s per (date, host);
* ``by_endpoint``: requests, bytes, non-200s, 404s and errors per endpoint;
* ``by_host_hour``: requests per (date, hour, host);
* ``visits``: each host's requests as visits.

They are far smaller than the clean table (the keys are bounded by the clock,
the host count and the endpoint count) and are stored too; every report is a
small aggregate over one of them.  Only the size statistics, the empty-value
audit, the request methods and the peak rates read the clean table directly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill import context
from logmill.operators import audit, parse, rates, reports, sessions
from logmill.sources import sinks, tables


def _n() -> F.Column:
    return F.count(F.lit(1))


def rollups(clean: DataFrame) -> dict[str, DataFrame]:
    """The rollups every traffic report is derived from."""
    dated = clean.withColumn("date", F.to_date("time"))
    is_404 = F.col("status") == 404
    return {
        "by_status": dated.groupBy("date", F.hour("time").alias("hour"), "status").agg(
            _n().alias("requests"), F.try_sum("content_size").alias("total_bytes"), F.max("content_size").alias("max_bytes")
        ),
        "by_host": dated.groupBy("date", "host").agg(
            _n().alias("requests"), F.try_sum("content_size").alias("total_bytes"), F.count_if(is_404).alias("not_found")
        ),
        "by_endpoint": clean.groupBy("endpoint").agg(
            _n().alias("requests"),
            F.try_sum("content_size").alias("total_bytes"),
            F.count_if(F.col("status") != 200).alias("non_200"),
            F.count_if(is_404).alias("not_found"),
            F.count_if(F.col("status").between(400, 599)).alias("errors"),
        ),
        "by_host_hour": dated.groupBy("date", F.hour("time").alias("hour"), "host").agg(_n().alias("requests")),
        "visits": sessions.host_sessions(clean),
    }


def _top(df: DataFrame, key: str, metric: str, k: int, out: str = "count") -> DataFrame:
    ranked = df.where(F.col(metric) > 0).select(key, F.col(metric).alias(out))
    return ranked.orderBy(F.desc(out), F.asc(key)).limit(k)


def _sum_by(df: DataFrame, keys: list, metric: str = "requests", out: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(metric).alias(out))


def _status_reports(r: DataFrame, status_codes: DataFrame) -> dict[str, DataFrame]:
    per_status = _sum_by(r, ["status"])
    nf = r.where(F.col("status") == 404)
    return {
        "status_frequency": reports.with_status_info(per_status, status_codes)
        .select("status", "count", "reason", "status_class")
        .orderBy("status"),
        "distinct_status_count": per_status.agg(_n().alias("distinct_statuses")),
        "status_log_frequency": per_status.withColumn("log_count", F.ln("count")).orderBy("status"),
        "content_size_by_status": r.groupBy("status")
        .agg(F.sum("requests").alias("requests"), F.try_sum("total_bytes").alias("total_bytes"), F.max("max_bytes").alias("max_bytes"))
        .select("status", "requests", "total_bytes", (F.col("total_bytes") / F.col("requests")).alias("mean_bytes"), "max_bytes")
        .orderBy("status"),
        "hourly_traffic_by_date": r.groupBy("date", "hour")
        .agg(F.sum("requests").alias("requests"), F.try_sum("total_bytes").alias("total_bytes"))
        .orderBy("date", "hour"),
        "error_rate_by_date": r.groupBy("date")
        .agg(
            F.sum("requests").alias("requests"),
            F.coalesce(F.sum(F.when(F.col("status") != 200, F.col("requests"))), F.lit(0)).alias("non_200"),
        )
        .withColumn("error_rate", F.col("non_200") / F.col("requests"))
        .orderBy("date"),
        "status_class_by_date": _sum_by(
            reports.with_status_info(_sum_by(r, ["date", "status"], out="requests"), status_codes),
            ["date", "status_class"],
        ).orderBy("date", "status_class"),
        "not_found_count": nf.agg(F.coalesce(F.sum("requests"), F.lit(0)).alias("count")),
        "not_found_by_day": _sum_by(nf, [F.dayofmonth("date").alias("day")]).orderBy("day"),
        "not_found_by_hour": _sum_by(nf, ["hour"]).orderBy("hour"),
        "not_found_by_date": _sum_by(nf, ["date"]).orderBy("date"),
        "not_found_by_date_hour": _sum_by(nf, ["date", "hour"]).orderBy("date", "hour"),
    }


def _host_reports(r: DataFrame) -> dict[str, DataFrame]:
    per_host = r.groupBy("host").agg(
        F.sum("requests").alias("requests"), F.try_sum("total_bytes").alias("total_bytes"), F.sum("not_found").alias("not_found")
    )
    return {
        "top_hosts": _top(per_host, "host", "requests", 10),
        "top_hosts_by_bytes": per_host.select("host", "total_bytes", "requests")
        .orderBy(F.desc("total_bytes"), F.asc("host"))
        .limit(10),
        "top_not_found_hosts": _top(per_host, "host", "not_found", 10),
        "daily_unique_hosts": r.groupBy(F.dayofmonth("date").alias("day"))
        .agg(F.count_distinct("host").alias("count"))
        .orderBy("day"),
        "nth_host": per_host.select("host", F.col("requests").alias("count")).orderBy(F.desc("count"), "host").offset(8).limit(1),
        "unique_hosts_total": per_host.agg(F.count("host").alias("hosts")),
        "distinct_host_days": r.select("host", F.dayofmonth("date").alias("day")).distinct(),
        "avg_daily_requests_per_host": r.groupBy("date")
        .agg(F.sum("requests").alias("requests"), _n().alias("hosts"))
        .withColumn("avg_requests", F.col("requests") / F.col("hosts"))
        .orderBy("date"),
        "daily_unique_hosts_by_date": r.groupBy("date").agg(_n().alias("count")).orderBy("date"),
    }


def _endpoint_reports(r: DataFrame) -> dict[str, DataFrame]:
    return {
        "top_endpoints": _top(r, "endpoint", "requests", 20),
        "top_endpoints_by_bytes": r.select("endpoint", "total_bytes", "requests")
        .orderBy(F.desc("total_bytes"), F.asc("endpoint"))
        .limit(20),
        "top_error_endpoints": _top(r, "endpoint", "non_200", 20),
        "top_not_found_endpoints": _top(r, "endpoint", "not_found", 20),
        "endpoint_error_ratio": r.select("endpoint", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_ratio")),
    }


def derived_reports(clean: DataFrame, rolled: dict[str, DataFrame], status_codes: DataFrame) -> dict[str, DataFrame]:
    """Every traffic report, from the stored rollups and (for row-level statistics) the clean table."""
    return {
        "content_size_stats": audit.content_size_stats(clean),
        "null_and_empty_counts": audit.null_and_empty_counts(clean),
        "request_method_frequency": reports.request_method_frequency(clean),
        "host_peak_rate": rates.host_peak_rate(clean),
        "host_sessions": rolled["visits"],
        "host_session_stats": sessions.session_stats(rolled["visits"]),
        "peak_open_visits": sessions.peak_open_visits(rolled["visits"]),
        "unusual_traffic_hours": rates.unusual_hours(rolled["by_status"].groupBy("date", "hour").agg(F.sum("requests").alias("n"))),
        "hourly_unique_hosts_by_date": rolled["by_host_hour"].groupBy("date", "hour").agg(_n().alias("count")).orderBy("date", "hour"),
        **_status_reports(rolled["by_status"], status_codes),
        **_host_reports(rolled["by_host"]),
        **_endpoint_reports(rolled["by_endpoint"]),
    }


def _write_all(frames: dict[str, DataFrame], folder: str, threads: int) -> dict[str, str]:
    def write(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        return name, sinks.write_table(df, f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=threads) as pool:
        return dict(pool.map(write, frames.items()))


def run_traffic_report(
    spark: SparkSession, raw: DataFrame, status_codes: DataFrame, out_dir: str, threads: int = 8
) -> DataFrame:
    """Write the clean table, the rollups and every report below ``out_dir``; return an index.

    The index has one row per stored table: ``report, rows, path``.
    """
    clean_path = sinks.write_table(parse.clean_logs(raw), f"{out_dir}/clean")
    clean = sinks.read_table(spark, clean_path)
    rolled_paths = _write_all(rollups(clean), f"{out_dir}/rollups", threads)
    rolled = {name: sinks.read_table(spark, path) for name, path in rolled_paths.items()}
    written = _write_all(derived_reports(clean, rolled, status_codes), f"{out_dir}/reports", threads)
    counts = [
        sinks.read_table(spark, path)
        .agg(_n().alias("rows"))
        .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        for name, path in [("clean", clean_path), *written.items()]
    ]
    index = counts[0]
    for frame in counts[1:]:
        index = index.unionByName(frame)
    return index


def web_traffic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the access lines under ``base_dir`` and produce every report from one stored table."""
    return run_traffic_report(
        spark,
        tables.read_raw_lines(spark, base_dir),
        tables.read_status_codes(spark, base_dir),
        context.new_run_dir(spark, "web_traffic_report"),
    )


