"""One job per report or table: read the inputs under ``base_dir``, run the operators.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame.  Jobs whose purpose is to
produce a table write it under the session's shared folder (see
:mod:`logmill.context`) and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmill import context
from logmill.functions import patterns as P
from logmill.functions.clock import format_clf_time
from logmill.operators import (
    approx, audit, broken_links, importance, parse, pseudonyms, quality, rates, referrers, reports, returning, search, sessions, templates, udf
)
from logmill.plans import dated_table, report
from logmill.sources import sinks, tables, text

LINE_COLUMNS = ("value", "log_file", "line_no", "received_at")


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_raw_lines(spark, base_dir)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.clean_logs(_raw(spark, base_dir))


def _combined(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table_named(spark, base_dir, "combined_lines").select("value")


# Tables -------------------------------------------------------------------
# These jobs write to ``out_dir``, which must not exist yet, or to a new folder
# under the session's shared one.


def clean_access_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean event table and return it as stored."""
    path = sinks.write_table(_clean(spark, base_dir), out_dir or context.new_run_dir(spark, "clean_access_log"))
    return sinks.read_table(spark, path)


def reject_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table of dropped and repaired lines and return it as stored."""
    rejects = quality.reject_quarantine(tables.read_access_lines(spark, base_dir, ("log_file", "line_no", "value")))
    path = sinks.write_table(rejects, out_dir or context.new_run_dir(spark, "reject_quarantine"))
    return sinks.read_table(spark, path)


def drop_resent_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the line table with re-sent copies removed and return it as stored."""
    lines = tables.read_access_lines(spark, base_dir, LINE_COLUMNS)
    path = sinks.write_table(quality.drop_resent_lines(lines), out_dir or context.new_run_dir(spark, "drop_resent_lines"))
    return sinks.read_table(spark, path)


def archive_raw_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the raw lines as JSON text and return every stored line beside the values it holds."""
    lines = tables.read_access_lines(spark, base_dir, LINE_COLUMNS)
    path = sinks.write_json(lines, out_dir or context.new_run_dir(spark, "archive_raw_log"))
    return sinks.read_json_text(spark, path, lines.schema)


def export_clean_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the clean table as JSON lines into a new folder and read it back typed."""
    path = sinks.write_json(_clean(spark, base_dir), out_dir or context.new_run_dir(spark, "export_clean_json"))
    return sinks.read_json(spark, path, parse.CLEAN_SCHEMA)


def preview_export(spark: SparkSession, base_dir: str, lines: int = 5, out_dir: str | None = None) -> DataFrame:
    """Export the clean table as JSON lines and show the first stored ones, in text order, as written."""
    path = sinks.write_json(_clean(spark, base_dir), out_dir or context.new_run_dir(spark, "preview_export"))
    return text.read_back_lines(spark, path, lines)


def clean_mixed_format_logs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one clean event table of all servers' lines, in common or combined format, and return it as stored."""
    lines = _raw(spark, base_dir).union(_combined(spark, base_dir))
    path = sinks.write_table(referrers.clean_mixed_formats(lines), out_dir or context.new_run_dir(spark, "clean_mixed_format_logs"))
    return sinks.read_table(spark, path)


def update_dated_event_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the event table divided by date up to date with each day's arrivals, and return it."""
    lines = tables.read_access_lines(spark, base_dir, LINE_COLUMNS)
    return dated_table.merge_by_arrival(lines, out_dir or context.new_run_dir(spark, "update_dated_event_table"))


def pseudonymous_event_table(spark: SparkSession, base_dir: str, secret: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean table without hosts and query strings, to be handed to others, and return it as stored."""
    events = pseudonyms.pseudonymous_events(_clean(spark, base_dir), secret)
    path = sinks.write_table(events, out_dir or context.new_run_dir(spark, "pseudonymous_event_table"))
    return sinks.read_table(spark, path)


# The clean table's text columns are runs of non-blank characters, so a single
# blank can never be a value and marks NULL without ambiguity.
CLEAN_CSV_NULL = " "


def export_clean_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the clean table as CSV with a header into a new folder and read it back typed."""
    path = sinks.write_csv(_clean(spark, base_dir), out_dir or context.new_run_dir(spark, "export_clean_csv"), null_value=CLEAN_CSV_NULL)
    return sinks.read_csv(spark, path, parse.CLEAN_SCHEMA, null_value=CLEAN_CSV_NULL)


# Parsing ------------------------------------------------------------------


def extract_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.extract_host(_raw(spark, base_dir))


def extract_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.extract_timestamp(_raw(spark, base_dir))


def extract_request(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.extract_request(_raw(spark, base_dir))


def extract_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.extract_status(_raw(spark, base_dir))


def extract_content_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.extract_content_size(_raw(spark, base_dir))


def parse_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.parse_log_lines(_raw(spark, base_dir))


def parse_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.parse_event_time(parse.parse_log_lines(_raw(spark, base_dir)))


def apply_scalar_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convert the clock with a Python formatter instead of the native expression."""
    parsed = parse.parse_log_lines(_raw(spark, base_dir))
    return udf.apply_scalar_udf(
        parsed, format_clf_time, "timestamp", "time", cast_to="timestamp_ntz", drop_input=True
    )


def host_time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.host_time_parts(_clean(spark, base_dir))


def preview_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.preview_pattern(_raw(spark, base_dir), P.HOST)


def find_all_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every occurrence of 'license' in document texts, ASCII case ignored."""
    docs = tables.read_table_named(spark, base_dir, "documents")
    return search.find_all_matches(docs, "text", "(license)", keep=["doc_id"])


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten raw lines in text order, NULL first."""
    return quality.preview_rows(_raw(spark, base_dir), 10, order_by=["value"])


# Audits -------------------------------------------------------------------


def null_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_line_count(_raw(spark, base_dir))


def incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.incomplete_rows(parse.parse_log_lines(_raw(spark, base_dir)))


def lines_missing_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.lines_missing_status(_raw(spark, base_dir))


def reparse_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reparse_rejects(_raw(spark, base_dir))


def lines_missing_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.lines_missing_size(_raw(spark, base_dir))


def time_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.time_parse_failures(tables.read_access_lines(spark, base_dir, ("log_file", "line_no", "value")))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.stage_shapes(_raw(spark, base_dir))


def log_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.log_quality_audit(_raw(spark, base_dir))


def null_and_empty_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.null_and_empty_counts(_clean(spark, base_dir))


def describe_content_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.describe_content_size(_clean(spark, base_dir))


def content_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.content_size_stats(_clean(spark, base_dir))


# Subsets ------------------------------------------------------------------


def non_200_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.non_200_requests(_clean(spark, base_dir))


def not_found_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.not_found_requests(_clean(spark, base_dir))


# Reports ------------------------------------------------------------------


def status_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_frequency(_clean(spark, base_dir))


def distinct_status_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_status_count(_clean(spark, base_dir))


def status_log_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_log_frequency(_clean(spark, base_dir))


def distinct_host_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_host_days(_clean(spark, base_dir))


def daily_unique_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_unique_hosts(_clean(spark, base_dir))


def daily_unique_hosts_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_unique_hosts(_clean(spark, base_dir), by="date")


def unique_hosts_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unique_hosts_total(_clean(spark, base_dir))


def not_found_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.not_found_count(_clean(spark, base_dir))


def not_found_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.not_found_by_day(_clean(spark, base_dir))


def not_found_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.not_found_by_day(_clean(spark, base_dir), by="date")


def not_found_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.not_found_by_hour(_clean(spark, base_dir))


def not_found_by_date_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.not_found_by_date_hour(_clean(spark, base_dir))


def top_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_hosts(_clean(spark, base_dir))


def nth_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.nth_host(_clean(spark, base_dir))


def top_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_endpoints(_clean(spark, base_dir))


def top_error_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_error_endpoints(_clean(spark, base_dir))


def top_not_found_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_not_found_endpoints(_clean(spark, base_dir))


def top_not_found_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_not_found_hosts(_clean(spark, base_dir))


def top_hosts_by_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_hosts_by_bytes(_clean(spark, base_dir))


def top_endpoints_by_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_endpoints_by_bytes(_clean(spark, base_dir))


def status_frequency_with_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_frequency_with_reason(_clean(spark, base_dir), tables.read_status_codes(spark, base_dir))


def status_class_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_class_by_date(_clean(spark, base_dir), tables.read_status_codes(spark, base_dir))


def hourly_traffic_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_traffic_by_date(_clean(spark, base_dir))


def error_rate_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.error_rate_by_date(_clean(spark, base_dir))


def avg_daily_requests_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.avg_daily_requests_per_host(_clean(spark, base_dir))


def request_method_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.request_method_frequency(_clean(spark, base_dir))


def content_size_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.content_size_by_status(_clean(spark, base_dir))


def host_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.host_sessions(_clean(spark, base_dir))


def host_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.host_session_stats(_clean(spark, base_dir))


def endpoint_error_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.endpoint_error_ratio(_clean(spark, base_dir))


def hourly_unique_hosts_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_unique_hosts_by_date(_clean(spark, base_dir))


def approx_daily_unique_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_unique_hosts(_clean(spark, base_dir))


def approx_unique_hosts_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_unique_hosts_total(_clean(spark, base_dir))


def approx_content_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_content_size_quantiles(_clean(spark, base_dir))


def web_traffic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean once, write every report from the stored clean table, return the report index."""
    return report.web_traffic_report(spark, base_dir)


def host_peak_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most requests each host sent within any sixty seconds."""
    return rates.host_peak_rate(_clean(spark, base_dir))


def unusual_traffic_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hour's requests against the same hour on the seven days before."""
    return rates.unusual_traffic_hours(_clean(spark, base_dir))


def top_referrers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent referrers and user agents of the combined-format log."""
    return referrers.top_referrers(_combined(spark, base_dir))


def broken_link_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pages that link to missing ones, from the combined-format log."""
    return referrers.broken_link_sources(_combined(spark, base_dir))


def peak_open_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most visits open at one moment of each date."""
    return sessions.peak_open_visits(sessions.host_sessions(_clean(spark, base_dir)))


def page_before_not_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 404 with the page its host received last before it."""
    return broken_links.page_before_not_found(_clean(spark, base_dir))


def endpoint_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per endpoint template, item names and numbers folded."""
    return templates.endpoint_templates(_clean(spark, base_dir))


def page_importance(spark: SparkSession, base_dir: str, site: str = "http://www.corp.example") -> DataFrame:
    """Pages ranked by the links that visitors of ``site`` followed to them."""
    return importance.page_importance(referrers.followed_links(_combined(spark, base_dir), site))


def returning_hosts_by_week(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one host summary per date, then compare every two weeks from the summaries alone."""
    path = sinks.write_table(returning.daily_host_sketches(_clean(spark, base_dir)), out_dir or context.new_run_dir(spark, "daily_host_sketches"))
    return returning.returning_hosts_by_week(sinks.read_table(spark, path))
