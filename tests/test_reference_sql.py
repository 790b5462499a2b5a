"""Each exact job against its DuckDB reference statement, as multisets."""

from __future__ import annotations

import os

import pytest

from logmill.plans import jobs
from logmill.plans import reference_sql as sql
from tests.compare import diff, duckdb_connection

PAIRS = {
    "clean_access_log": sql.CLEAN_ACCESS_LOG,
    "export_clean_json": sql.CLEAN_ACCESS_LOG,
    "export_clean_csv": sql.CLEAN_ACCESS_LOG,
    "reject_quarantine": sql.REJECT_QUARANTINE,
    "drop_resent_lines": sql.DROP_RESENT_LINES,
    "log_quality_audit": sql.LOG_QUALITY_AUDIT,
    "extract_host": sql.EXTRACT_HOST,
    "extract_timestamp": sql.EXTRACT_TIMESTAMP,
    "extract_request": sql.EXTRACT_REQUEST,
    "extract_status": sql.EXTRACT_STATUS,
    "extract_content_size": sql.EXTRACT_CONTENT_SIZE,
    "parse_log_lines": sql.PARSE_LOG_LINES,
    "parse_event_time": sql.PARSE_EVENT_TIME,
    "apply_scalar_udf": sql.PARSE_EVENT_TIME,
    "preview_pattern": sql.PREVIEW_PATTERN,
    "find_all_matches": sql.FIND_ALL_MATCHES,
    "host_time_parts": sql.HOST_TIME_PARTS,
    "host_session_stats": sql.HOST_SESSION_STATS,
    "endpoint_error_ratio": sql.ENDPOINT_ERROR_RATIO,
    "hourly_unique_hosts_by_date": sql.HOURLY_UNIQUE_HOSTS_BY_DATE,
    "null_line_count": sql.NULL_LINE_COUNT,
    "incomplete_rows": sql.INCOMPLETE_ROWS,
    "lines_missing_status": sql.LINES_MISSING_STATUS,
    "reparse_rejects": sql.REPARSE_REJECTS,
    "lines_missing_size": sql.LINES_MISSING_SIZE,
    "non_200_requests": sql.NON_200_REQUESTS,
    "not_found_requests": sql.NOT_FOUND_REQUESTS,
    "table_shape": sql.TABLE_SHAPE,
    "null_and_empty_counts": sql.NULL_AND_EMPTY_COUNTS,
    "time_parse_failures": sql.TIME_PARSE_FAILURES,
    "status_frequency": sql.STATUS_FREQUENCY,
    "distinct_status_count": sql.DISTINCT_STATUS_COUNT,
    "status_log_frequency": sql.STATUS_LOG_FREQUENCY,
    "distinct_host_days": sql.DISTINCT_HOST_DAYS,
    "daily_unique_hosts": sql.DAILY_UNIQUE_HOSTS,
    "daily_unique_hosts_by_date": sql.DAILY_UNIQUE_HOSTS_BY_DATE,
    "unique_hosts_total": sql.UNIQUE_HOSTS_TOTAL,
    "not_found_count": sql.NOT_FOUND_COUNT,
    "not_found_by_day": sql.NOT_FOUND_BY_DAY,
    "not_found_by_hour": sql.NOT_FOUND_BY_HOUR,
    "not_found_by_date": sql.NOT_FOUND_BY_DATE,
    "not_found_by_date_hour": sql.NOT_FOUND_BY_DATE_HOUR,
    "preview_rows": sql.PREVIEW_ROWS,
    "top_hosts": sql.TOP_HOSTS,
    "nth_host": sql.NTH_HOST,
    "top_endpoints": sql.TOP_ENDPOINTS,
    "top_error_endpoints": sql.TOP_ERROR_ENDPOINTS,
    "top_not_found_endpoints": sql.TOP_NOT_FOUND_ENDPOINTS,
    "top_not_found_hosts": sql.TOP_NOT_FOUND_HOSTS,
    "top_hosts_by_bytes": sql.TOP_HOSTS_BY_BYTES,
    "top_endpoints_by_bytes": sql.TOP_ENDPOINTS_BY_BYTES,
    "status_frequency_with_reason": sql.STATUS_FREQUENCY_WITH_REASON,
    "status_class_by_date": sql.STATUS_CLASS_BY_DATE,
    "hourly_traffic_by_date": sql.HOURLY_TRAFFIC_BY_DATE,
    "error_rate_by_date": sql.ERROR_RATE_BY_DATE,
    "avg_daily_requests_per_host": sql.AVG_DAILY_REQUESTS_PER_HOST,
    "request_method_frequency": sql.REQUEST_METHOD_FREQUENCY,
    "content_size_by_status": sql.CONTENT_SIZE_BY_STATUS,
    "host_sessions": sql.HOST_SESSIONS,
    "peak_open_visits": sql.PEAK_OPEN_VISITS,
    "page_before_not_found": sql.PAGE_BEFORE_NOT_FOUND,
    "clean_mixed_format_logs": sql.CLEAN_MIXED_FORMAT_LOGS,
}

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is absent")
    return base, duckdb_connection(base)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, tables, name):
    base, con = tables
    got = getattr(jobs, name)(spark, base).collect()
    expected = con.execute(PAIRS[name]).fetchall()
    assert not diff(got, expected), diff(got, expected)


def test_results_do_not_depend_on_session_zone(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(jobs.parse_event_time(spark, base).collect(), key=repr))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
