"""Streaming jobs: append the clean table, keep running counts, count windows.

* Appending jobs write through the Parquet file sink, whose commit log makes
  each micro-batch land exactly once across restarts.
* Running reports keep their counts in the state store and publish a snapshot
  after each micro-batch, in a folder of its own.  Readers take the newest
  complete one, so they never meet a half-written result; after a crash the
  restarted query writes the unfinished batch's snapshot again.  A running
  query keeps its newest few snapshots and removes the older ones it wrote.
* Distinct hosts per date stay exact: the state holds each (date, host) pair
  once, spread over state partitions by key, and counts them per date.

``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``, for
example ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmill.operators import topk
from logmill.operators.parse import clean_logs
from logmill.streaming.snapshots import SnapshotWriter, newest_snapshot

DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def _start(writer, trigger: dict | None, checkpoint_dir: str):
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or DEFAULT_TRIGGER))


def start_append(df: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once per micro-batch."""
    writer = df.writeStream.format("parquet").outputMode("append")
    return _start(writer, trigger, checkpoint_dir).start(table_dir)


def start_clean_stream(lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean each arriving line and append it to the clean event table; late lines are kept."""
    return start_append(clean_logs(lines), table_dir, checkpoint_dir, trigger)


def start_snapshot(
    result: DataFrame,
    snapshot_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain an aggregate in the state store and publish all of it after every batch."""

    writer = result.writeStream.outputMode("complete").foreachBatch(SnapshotWriter(snapshot_dir).publish)
    return _start(writer, trigger, checkpoint_dir).start()


def start_top_k(
    counts: DataFrame, key: str, k: int, snapshot_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish the ``k`` keys with the largest running ``count`` after every batch, ties by key.

    Counts only grow, so a key that did not change can only fall in rank: the
    new leaders are among the last ones and the keys that the batch changed.
    """

    snapshots = SnapshotWriter(snapshot_dir)

    def write(batch: DataFrame, epoch_id: int) -> None:
        last = newest_snapshot(batch.sparkSession, snapshot_dir, before=epoch_id)
        known = batch.sparkSession.read.schema(batch.schema).parquet(last) if last else batch.limit(0)
        now = known.union(batch).groupBy(key).agg(F.max("count").alias("count"))
        snapshots.publish(now.orderBy(F.desc("count"), F.asc(key)).limit(k), epoch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, trigger, checkpoint_dir).start()


def status_counts(clean: DataFrame) -> DataFrame:
    return topk.count_by(clean, "status")


def not_found_hour_counts(clean: DataFrame) -> DataFrame:
    return topk.count_by(clean.where(F.col("status") == 404).withColumn("hour", F.hour("time")), "hour")


def endpoint_counts(clean: DataFrame) -> DataFrame:
    return topk.count_by(clean, "endpoint")


def daily_host_counts(clean: DataFrame) -> DataFrame:
    """Exact distinct hosts per calendar date: deduplicate pairs in state, then count."""
    pairs = clean.select(F.to_date("time").alias("date"), "host").dropDuplicates(["date", "host"])
    return topk.count_by(pairs, "date")


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def wall_clock_instant(time: Column) -> Column:
    """The wall-clock time read as UTC: an instant, independent of the session zone."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch_ntz(), time))


def instant_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), _epoch_ntz())


def host_window_counts(clean: DataFrame, window: str = "10 minutes", lateness: str = "1 hour") -> DataFrame:
    """Requests per host per event-time window, closed once the watermark passes.

    Lines later than ``lateness`` behind the newest time seen are dropped;
    lines without a usable time cannot be placed in a window and are skipped.
    """
    events = clean.where(F.col("time").isNotNull()).withColumn("event_time", wall_clock_instant(F.col("time")))
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"), "host")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(
        "host",
        instant_wall_clock(F.col("w.start")).alias("window_start"),
        instant_wall_clock(F.col("w.end")).alias("window_end"),
        "count",
    )


def start_host_window_counts(
    lines: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    window: str = "10 minutes",
    lateness: str = "1 hour",
) -> StreamingQuery:
    """Append each closed (host, window) count to a Parquet table."""
    return start_append(host_window_counts(clean_logs(lines), window, lateness), table_dir, checkpoint_dir, trigger)
