"""Landing raw log files as a table of lines, in batch or as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logmill.operators import parse, reports
from logmill.sources import sinks
from logmill.sources.text import read_landing_folder, read_log_lines
from logmill.streaming import jobs as stream_jobs
from logmill.streaming.sources import log_file_stream

RAW_LINE_SCHEMA = "path string, value string"


def ingest_log_files(spark: SparkSession, landing_dir: str, table_dir: str) -> DataFrame:
    """Read every plain or gzip file below ``landing_dir`` in one pass and write the raw line table.

    Returns the table as written: one ``path, value`` row per line.
    """
    sinks.write_table(read_landing_folder(spark, landing_dir), table_dir)
    return sinks.read_table(spark, table_dir)


def report_log_files(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """From a folder of plain and gzip log files to a daily report.

    Writes the clean event table to ``out_dir/clean`` and the report to
    ``out_dir/daily_report``, and returns the report as stored.
    """
    clean = parse.clean_logs(read_log_lines(spark, landing_dir))
    clean = sinks.read_table(spark, sinks.write_table(clean, f"{out_dir}/clean"))
    return sinks.read_table(spark, sinks.write_table(reports.daily_report(clean), f"{out_dir}/daily_report"))


def start_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean the lines of each newly landed file once and append them to the clean event table."""
    lines = log_file_stream(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger).select("value")
    return stream_jobs.start_clean_stream(lines, table_dir, checkpoint_dir, trigger)
