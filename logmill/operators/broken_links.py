"""What led to a 404 in logs that record no referrer: the page its host received last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def page_before_not_found(clean: DataFrame) -> DataFrame:
    """Each 404 with its host's latest 200 before it: ``host, time, endpoint, previous_time, previous_endpoint``.

    Requests first collapse to one row per host and second: the first endpoint
    in code point order that was found, and whether one was missing.  Each
    (host, date) is searched on its own and the last page of earlier dates is
    carried over, so a group is bounded by the clock however busy a host is.
    The answers are then joined to the 404s by host and second.  Rows with host
    ``''`` or no time are left out.
    """
    seen = clean.where((F.col("host") != "") & F.col("time").isNotNull() & F.col("status").isin(200, 404))
    found, missing = F.col("status") == 200, F.col("status") == 404
    moments = seen.groupBy("host", "time").agg(
        F.min(F.when(found, F.col("endpoint"))).alias("endpoint"), F.max(missing).alias("missing")
    )
    page = F.when(F.col("endpoint").isNotNull(), F.struct(F.col("time").alias("previous_time"), F.col("endpoint").alias("previous_endpoint")))
    moments = moments.select("host", "time", F.to_date("time").alias("date"), "missing", page.alias("page"))
    earlier = Window.partitionBy("host", "date").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    same_date = moments.withColumn("before", F.last("page", ignorenulls=True).over(earlier)).where("missing")
    last_of_date = moments.groupBy("host", "date").agg(F.max("page").alias("page"))
    earlier_dates = Window.partitionBy("host").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_date.select("host", "date", F.last("page", ignorenulls=True).over(earlier_dates).alias("carried"))
    answers = same_date.join(carried, ["host", "date"]).select("host", "time", F.coalesce("before", "carried").alias("page"))
    return seen.where(missing).select("host", "time", "endpoint").join(answers, ["host", "time"]).select("host", "time", "endpoint", "page.*")
