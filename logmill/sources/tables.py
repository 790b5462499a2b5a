"""Readers for the log tables stored as Parquet under one base folder.

Only the columns a query uses are read: Catalyst prunes the Parquet scan to
them, and filters on ``log_file`` or ``received_at`` are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_access_lines(spark: SparkSession, base_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Collected log lines: ``value, log_file, line_no, received_at`` (or the given columns)."""
    df = spark.read.parquet(table_path(base_dir, "access_lines"))
    return df.select(*columns) if columns else df


def read_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw log as a single ``value`` column, one row per collected line."""
    return read_access_lines(spark, base_dir, ("value",))


def read_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed raw files: ``path, received_at, compression, content``."""
    return spark.read.parquet(table_path(base_dir, "log_files"))


def read_status_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """HTTP status lookup: ``status, reason, status_class``."""
    return spark.read.parquet(table_path(base_dir, "status_codes"))


def read_table_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Any other table stored as ``<name>.parquet`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
