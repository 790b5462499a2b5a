"""Hosts that return between periods, estimated from one stored sketch per date.

A Theta sketch keeps a fixed number of hash values, whatever the number of
hosts.  Sketches of dates merge into those of weeks and intersect with others,
so any two periods can be compared without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Binary logarithm of the hash values kept per sketch; at 14 the standard error of a count is 0.8%.
SKETCH_SIZE = 14


def daily_host_sketches(clean: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary of hosts per calendar date: ``date, hosts``.  Rows with host ``''`` or no time are left out."""
    seen = clean.where((F.col("host") != "") & F.col("time").isNotNull())
    return seen.groupBy(F.to_date("time").alias("date")).agg(F.theta_sketch_agg("host", size).alias("hosts"))


def returning_hosts_by_week(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Hosts of each two weeks and of both: ``first_week, second_week, hosts_first, hosts_second, returning_hosts``.

    Weeks are named by their Monday; only weeks with hosts are paired.
    """
    week = F.trunc("date", "week").alias("week")
    weeks = sketches.groupBy(week).agg(F.theta_union_agg("hosts", size).alias("hosts"))
    last = F.max("week").over(Window.partitionBy())  # one row per week of the log
    later = F.sequence(F.date_add("week", 7), F.col("last"), F.expr("INTERVAL 7 DAYS"))
    first = weeks.withColumn("last", last).where("week < last").select(
        F.col("week").alias("first_week"), F.col("hosts").alias("first"), F.explode(later).alias("second_week")
    )
    second = weeks.select(F.col("week").alias("second_week"), F.col("hosts").alias("second"))
    return first.join(second, "second_week").select(
        "first_week", "second_week",
        F.theta_sketch_estimate("first").alias("hosts_first"), F.theta_sketch_estimate("second").alias("hosts_second"),
        F.theta_sketch_estimate(F.theta_intersection("first", "second")).alias("returning_hosts"),
    )
