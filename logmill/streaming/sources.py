"""Streaming sources: landed access-line files and raw log files.

The file source lists the landing folder at each trigger and records every
file it has taken in the query's checkpoint, so files are picked up once,
in landing order, however often the query is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.sources.text import clean_line, relative_path, root_path

ACCESS_LINES_SCHEMA = "value string, log_file string, line_no bigint, received_at timestamp_ntz"


def _limit(reader, max_files_per_trigger: int | None):
    return reader if max_files_per_trigger is None else reader.option("maxFilesPerTrigger", max_files_per_trigger)


def access_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Access-line rows from Parquet files landing anywhere below ``landing_dir``."""
    reader = spark.readStream.schema(ACCESS_LINES_SCHEMA).option("recursiveFileLookup", "true")
    return _limit(reader, max_files_per_trigger).parquet(landing_dir)


def log_file_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Lines of plain or gzip log files landing below ``landing_dir``, as ``path, value``.

    A micro-batch is bounded by files or by bytes, not by both.
    Log files are small, so a bound in bytes keeps the number of micro-batches low.
    """
    root_dir = root_path(spark, landing_dir)
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    lines = _limit(reader, max_files_per_trigger).text(landing_dir)
    return lines.select(
        relative_path(F.col("_metadata.file_path"), root_dir).alias("path"),
        clean_line(F.col("value")).alias("value"),
    )
