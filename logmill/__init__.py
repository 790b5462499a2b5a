"""Spark-native analytics for web-server access logs in Common Log Format.

The package turns raw log lines into a typed event table, audits and repairs
missing fields, and computes traffic, status, host, endpoint and 404 reports.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune unused fields, push filters down and plan
two-phase aggregates; nothing triggers an action except the sinks and jobs.
"""

from logmill.operators.parse import clean_logs, parse_log_lines
from logmill.sources.tables import read_access_lines

__all__ = ["clean_logs", "parse_log_lines", "read_access_lines"]
