"""Laws that tie the jobs together, checked over the stored tables."""

from __future__ import annotations

import math
import os

import pytest

from logmill.plans import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def test_rejects_plus_clean_cover_every_line(spark, base):
    total = spark.read.parquet(f"{base}/access_lines.parquet").count()
    clean = jobs.clean_access_log(spark, base).count()
    rejects = jobs.reject_quarantine(spark, base)
    no_status = rejects.where("reason = 'no_status'").count()
    assert clean + no_status == total
    filled = jobs.log_quality_audit(spark, base).where("stage = 'status_dropped' AND column_name = 'content_size'")
    assert rejects.where("reason = 'no_size'").count() == filled.first().null_count


def test_counts_sum_to_totals(spark, base):
    clean = jobs.clean_access_log(spark, base).count()
    assert sum(r["count"] for r in jobs.status_frequency(spark, base).collect()) == clean
    total_404 = jobs.not_found_count(spark, base).first()["count"]
    for job in (jobs.not_found_by_day, jobs.not_found_by_hour, jobs.not_found_by_date, jobs.not_found_by_date_hour):
        assert sum(r["count"] for r in job(spark, base).collect()) == total_404
    assert sum(r.requests for r in jobs.host_sessions(spark, base).collect()) == (
        jobs.clean_access_log(spark, base).where("host <> '' AND time IS NOT NULL").count()
    )


def test_describe_agrees_with_stats(spark, base):
    stats = jobs.content_size_stats(spark, base).first()
    described = {r.summary: r.content_size for r in jobs.describe_content_size(spark, base).collect()}
    assert int(described["count"]) == stats.count_content_size
    assert int(described["min"]) == stats.min_content_size and int(described["max"]) == stats.max_content_size
    assert math.isclose(float(described["mean"]), stats.mean_content_size, rel_tol=1e-9)
    assert math.isclose(float(described["stddev"]), stats.std_content_size, rel_tol=1e-9)


def test_sketches_stay_within_bounds(spark, base):
    exact = {r.date: r["count"] for r in jobs.daily_unique_hosts_by_date(spark, base).collect()}
    approx = {r.date: r.approx_hosts for r in jobs.approx_daily_unique_hosts(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.1 * exact[d] for d in exact)
    total = jobs.unique_hosts_total(spark, base).first().hosts
    assert abs(jobs.approx_unique_hosts_total(spark, base).first().approx_hosts - total) <= 0.05 * total
    sizes = sorted(r.content_size for r in jobs.clean_access_log(spark, base).select("content_size").collect())
    q = jobs.approx_content_size_quantiles(spark, base).first()
    n = len(sizes)
    for value, frac in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        exact_rank = math.ceil(frac * n)
        lo, hi = sizes.index(value) + 1, n - sizes[::-1].index(value)
        assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n
    assert q.p50 <= q.p90 <= q.p99


def test_resent_lines_dropped_once(spark, base):
    once = jobs.drop_resent_lines(spark, base)
    keys = spark.read.parquet(f"{base}/access_lines.parquet").select("log_file", "line_no").distinct().count()
    assert once.count() == keys
    assert once.dropDuplicates(["log_file", "line_no"]).count() == keys


def test_report_index_lists_every_report(spark, data_dir):
    index = {r.report: r.rows for r in jobs.web_traffic_report(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert index["top_not_found_endpoints"] == 20 and index["status_frequency"] >= 1
    assert index["clean"] == jobs.clean_access_log(spark, os.path.join(data_dir, "sf0.001")).count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_from_rollups_equal_direct_reports(spark, data_dir, scale):
    from logmill.operators import audit, rates, reports, sessions
    from logmill.plans import report
    from logmill.sources import tables

    base = os.path.join(data_dir, scale)
    clean = jobs.clean_access_log(spark, base)
    codes = tables.read_status_codes(spark, base)
    rolled = {name: df.cache() for name, df in report.rollups(clean).items()}
    derived = report.derived_reports(clean, rolled, codes)
    direct = {
        "content_size_stats": audit.content_size_stats(clean),
        "null_and_empty_counts": audit.null_and_empty_counts(clean),
        "request_method_frequency": reports.request_method_frequency(clean),
        "status_frequency": reports.status_frequency_with_reason(clean, codes),
        "status_log_frequency": reports.status_log_frequency(clean),
        "content_size_by_status": reports.content_size_by_status(clean),
        "hourly_traffic_by_date": reports.hourly_traffic_by_date(clean),
        "error_rate_by_date": reports.error_rate_by_date(clean),
        "status_class_by_date": reports.status_class_by_date(clean, codes),
        "not_found_count": reports.not_found_count(clean),
        "not_found_by_day": reports.not_found_by_day(clean),
        "not_found_by_hour": reports.not_found_by_hour(clean),
        "not_found_by_date": reports.not_found_by_day(clean, by="date"),
        "not_found_by_date_hour": reports.not_found_by_date_hour(clean),
        "distinct_status_count": reports.distinct_status_count(clean),
        "nth_host": reports.nth_host(clean),
        "unique_hosts_total": reports.unique_hosts_total(clean),
        "distinct_host_days": reports.distinct_host_days(clean),
        "avg_daily_requests_per_host": reports.avg_daily_requests_per_host(clean),
        "host_sessions": sessions.host_sessions(clean),
        "host_session_stats": sessions.host_session_stats(clean),
        "peak_open_visits": sessions.peak_open_visits(sessions.host_sessions(clean)),
        "host_peak_rate": rates.host_peak_rate(clean),
        "unusual_traffic_hours": rates.unusual_traffic_hours(clean),
        "endpoint_error_ratio": reports.endpoint_error_ratio(clean),
        "hourly_unique_hosts_by_date": reports.hourly_unique_hosts_by_date(clean),
        "top_hosts": reports.top_hosts(clean),
        "top_hosts_by_bytes": reports.top_hosts_by_bytes(clean),
        "top_not_found_hosts": reports.top_not_found_hosts(clean),
        "daily_unique_hosts": reports.daily_unique_hosts(clean),
        "daily_unique_hosts_by_date": reports.daily_unique_hosts(clean, by="date"),
        "top_endpoints": reports.top_endpoints(clean),
        "top_endpoints_by_bytes": reports.top_endpoints_by_bytes(clean),
        "top_error_endpoints": reports.top_error_endpoints(clean),
        "top_not_found_endpoints": reports.top_not_found_endpoints(clean),
    }
    assert derived.keys() == direct.keys()
    for name, df in direct.items():
        assert derived[name].columns == df.columns, name
        assert derived[name].schema.simpleString() == df.schema.simpleString(), name
        assert sorted(derived[name].collect(), key=repr) == sorted(df.collect(), key=repr), name
