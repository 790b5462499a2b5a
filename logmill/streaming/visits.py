"""Visits from a stream of log lines, each reported once it is over.

Session windows keep one row of state per open visit.  The watermark follows
the log's own clock, ``allowance`` behind the newest time seen: a visit is over
when no request that still counts could extend it, and is then appended to the
table and forgotten.  When a stream ends for good, the visits still open can be
read from its saved state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmill.operators.parse import clean_logs
from logmill.operators.sessions import DEFAULT_GAP_MINUTES
from logmill.sources import sinks
from logmill.streaming.jobs import instant_wall_clock, start_append, wall_clock_instant


def _window_gap(gap_minutes: int) -> str:
    # A window ends before its gap is over, yet a request exactly one gap later continues the visit.
    return f"{int(gap_minutes)} minutes 1 millisecond"


def _visit(window: Column, requests: Column, gap_minutes: int) -> list[Column]:
    last = window["end"] - F.expr(f"INTERVAL {int(gap_minutes)} MINUTES") - F.expr("INTERVAL 0.001 SECONDS")
    return [
        instant_wall_clock(window["start"]).alias("session_start"),
        instant_wall_clock(last).alias("session_end"),
        requests.alias("requests"),
    ]


def host_visits(clean: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, allowance: str = "1 day") -> DataFrame:
    """Streaming counterpart of :func:`logmill.operators.sessions.host_sessions`, with its columns.

    Requests of a host in the same second become one row before the shuffle, so
    a busy host sends at most one row per second of the clock and input split.
    """
    events = clean.where((F.col("host") != "") & F.col("time").isNotNull()).select(
        "host", wall_clock_instant(F.col("time")).alias("event_time")
    )
    visits = (
        events.withWatermark("event_time", allowance)
        .groupBy("host", F.session_window("event_time", _window_gap(gap_minutes)).alias("visit"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return visits.select("host", *_visit(F.col("visit"), F.col("n"), gap_minutes))


def start_host_visits(
    lines: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    allowance: str = "1 day",
) -> StreamingQuery:
    """Append every visit to a Parquet table as soon as it is over."""
    return start_append(host_visits(clean_logs(lines), gap_minutes, allowance), table_dir, checkpoint_dir, trigger)


def open_visits(spark: SparkSession, checkpoint_dir: str, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """The visits not yet reported, from the saved progress of a stopped stream."""
    state = spark.read.format("statestore").load(checkpoint_dir)
    value = F.col("value")
    return state.select(value["host"].alias("host"), *_visit(value["session_window"], value["count"], gap_minutes))


def all_visits(
    spark: SparkSession, table_dir: str, checkpoint_dir: str, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Every visit of a stream that has ended: those reported, and those that its end leaves open."""
    return sinks.read_table(spark, table_dir).unionByName(open_visits(spark, checkpoint_dir, gap_minutes))
