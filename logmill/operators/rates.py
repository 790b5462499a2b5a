"""Request rates over time: each host's busiest moment, and hours unlike the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DAY = 86_400


def host_peak_rate(clean: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Most requests of each host within any ``window_seconds``: ``host, requests, peak_requests, peak_start``.

    Requests collapse to one row per host and second, and each day is searched
    on its own, so a group is bounded by the clock however busy a host is.  The
    first seconds of a day also go to the day before, for windows that cross
    midnight.  Rows with host ``''`` or no time are left out.
    """
    if not 1 <= window_seconds <= _DAY:
        raise ValueError("window_seconds must lie between 1 and 86400")
    second = F.timestamp_diff("SECOND", F.expr(_EPOCH), F.col("time"))
    counts = clean.where((F.col("host") != "") & F.col("time").isNotNull()).groupBy("host", second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    day = F.floor(F.col("second") / _DAY)
    days = F.when(F.pmod("second", F.lit(_DAY)) < window_seconds - 1, F.array(day, day - 1)).otherwise(F.array(day))
    ahead = Window.partitionBy("host", "day").orderBy("second").rangeBetween(0, window_seconds - 1)
    starts = counts.withColumn("day", F.explode(days)).withColumn("within", F.sum("n").over(ahead)).where(day == F.col("day"))
    peak = F.max(F.struct("within", (-F.col("second")).alias("earliest")))
    found = starts.groupBy("host").agg(F.sum("n").alias("requests"), peak.alias("peak"))
    start = F.timestamp_add("SECOND", -F.col("peak.earliest"), F.expr(_EPOCH))
    return found.select("host", "requests", F.col("peak.within").alias("peak_requests"), start.alias("peak_start"))


def unusual_traffic_hours(clean: DataFrame) -> DataFrame:
    """Each hour's requests against the same hour on the seven days before; see :func:`unusual_hours`."""
    return unusual_hours(clean.groupBy(F.to_date("time").alias("date"), F.hour("time").alias("hour")).agg(F.count(F.lit(1)).alias("n")))


def unusual_hours(hourly: DataFrame) -> DataFrame:
    """Requests ``n`` per ``date`` and ``hour`` against the same hour on the seven days before.

    ``date, hour, requests, expected, deviation``: silent hours count as 0,
    ``deviation`` is in sample standard deviations and NULL when the seven days
    were equal.  Starts seven days after the first hour with requests.
    """
    number = F.unix_date("date") * 24 + F.col("hour")
    everything = Window.partitionBy()  # one row per hour of the log, not per request
    hourly = hourly.where("date is not null").select("date", "hour", "n", F.min(number).over(everything).alias("first"), F.max(number).over(everything).alias("last"))
    seen = hourly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(7)))).withColumn("date", F.date_add("date", F.col("later")))
    before = F.when(F.col("later") > 0, F.col("n").cast("decimal(18,0)")).otherwise(0)
    sums = seen.where(number.between(F.col("first") + 7 * 24, F.col("last"))).groupBy("date", "hour").agg(
        F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("requests"),
        F.sum(before).cast("decimal(18,0)").alias("total"), F.sum(before * before).cast("decimal(36,0)").alias("squares"),
    )
    spread = (7 * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    expected = F.col("total").cast("double") / 7
    deviation = F.when(spread > 0, (F.col("requests") - expected) / F.sqrt(spread / 42))
    return sums.select("date", "hour", "requests", expected.alias("expected"), deviation.alias("deviation"))
