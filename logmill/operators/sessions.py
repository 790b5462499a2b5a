"""Visits: each host's requests split where the wait exceeds an inactivity gap.

A per-host window over raw requests would put every request of a hot host
(a proxy can send a third of all traffic) into one task.  Instead the work is
bounded by the clock, not by the data volume:

1. The clock is divided into slots as long as the gap.  Requests of a host in
   one slot always belong to the same visit, so they collapse to a single row -
   a two-phase aggregate, which shrinks a hot host map-side.
2. One window per host runs over its slots, at most one row per gap length of
   the clock, and starts a visit where the wait since the slot before is longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_MINUTES = 30


def _gap(minutes: int) -> Column:
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def _cut(df: DataFrame, keys: list[str], start: str, end: str, gap: Column) -> DataFrame:
    """Number runs within ``keys``: a run restarts where ``start`` exceeds the previous ``end`` plus ``gap``."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.lag(end).over(w)
    starts = F.when(prev_end.isNull() | (F.col(start) > prev_end + gap), 1).otherwise(0)
    running = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_new", starts).withColumn("_run", F.sum("_new").over(running)).drop("_new")


def host_sessions(clean: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per visit: ``host, session_start, session_end, requests``.

    Rows with host ``''`` or no time are left out.  A request at most ``gap``
    after the previous one continues the visit; equal times stay together.
    """
    gap = _gap(gap_minutes)
    second = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("time"))
    slots = (
        clean.where((F.col("host") != "") & F.col("time").isNotNull())
        .groupBy("host", F.floor(second / max(1, 60 * int(gap_minutes))).alias("slot"))
        .agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("n"))
    )
    return (
        _cut(slots, ["host"], "start", "end", gap)
        .groupBy("host", "_run")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("n").alias("requests"),
        )
        .drop("_run")
    )


def host_session_stats(clean: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """The visits of each host in short; see :func:`session_stats`."""
    return session_stats(host_sessions(clean, gap_minutes))


def session_stats(visits: DataFrame) -> DataFrame:
    """Per host its number of visits, their mean length in seconds and their mean number of requests."""
    seconds = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    return visits.groupBy("host").agg(
        F.count(F.lit(1)).alias("visits"), F.avg(seconds).alias("mean_visit_seconds"), F.avg("requests").alias("mean_requests")
    )


def peak_open_visits(visits: DataFrame) -> DataFrame:
    """The most visits open at one moment of each date, and the first such moment: ``date, peak_visits, peak_start``.

    ``visits`` has ``session_start`` and ``session_end``, both part of the
    visit.  Visits collapse to the number that open and close per date and
    moment, so the running sum of a date has at most two rows per second of the
    day.  A visit that runs past midnight opens again at 00:00 of each date.
    """
    dates = F.sequence(F.to_date("session_start"), F.to_date("session_end"), F.expr("INTERVAL 1 DAY"))
    days = visits.select("session_start", "session_end", F.explode(dates).alias("date"))
    midnight = F.col("date").cast("timestamp_ntz")
    opens = F.struct(F.greatest("session_start", midnight).alias("moment"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closes = F.struct(F.col("session_end").alias("moment"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    # A visit that goes on beyond the date does not close on it.
    ends_here = F.to_date("session_end") == F.col("date")
    changes = days.select("date", F.inline(F.when(ends_here, F.array(opens, closes)).otherwise(F.array(opens))))
    moments = changes.groupBy("date", "moment").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    order = Window.partitionBy("date").orderBy("moment")
    opened = F.sum("opened").over(order.rowsBetween(Window.unboundedPreceding, 0))
    closed_before = F.coalesce(F.sum("closed").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_now = moments.select("date", "moment", (opened - closed_before).alias("visits"))
    peak = open_now.groupBy("date").agg(F.max("visits").alias("peak_visits"), F.min_by("moment", F.struct(-F.col("visits"), "moment")).alias("peak_start"))
    return peak.select("date", "peak_visits", "peak_start")
