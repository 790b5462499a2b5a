"""Re-sent log lines dropped while they stream in, with memory that expires.

A source position (``log_file, line_no``) is remembered until the stream has
moved ``keep`` beyond the arrival time of its line.  Only arrival times count:
however old a line is by its own clock or by its file's, it passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmill.streaming.jobs import start_append, wall_clock_instant


def distinct_lines(lines: DataFrame, keep: str = "1 hour") -> DataFrame:
    """Each source position once, all columns as they came.

    ``keep`` must exceed the time by which arrivals can be out of order: a line
    that arrives further behind the newest one can no longer be told from a
    copy and is dropped.
    """
    arrived = lines.withColumn("_arrived", wall_clock_instant(F.col("received_at")))
    once = arrived.withWatermark("_arrived", keep).dropDuplicatesWithinWatermark(["log_file", "line_no"])
    return once.drop("_arrived")


def start_distinct_lines(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None, keep: str = "1 hour"
) -> StreamingQuery:
    """Append each line to a Parquet table the first time it arrives."""
    return start_append(distinct_lines(lines, keep), table_dir, checkpoint_dir, trigger)
