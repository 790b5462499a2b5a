"""Places of rows within groups of any size, without sorting a group in one task.

Rows are dealt to partitions by ranges of group and order, so a large group
spans many of them.  Each partition numbers its own rows of a group, and a
small table of rows per group and partition says how many come before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.common import stored


def dealt_by_range(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """The rows stored in ranges of ``group`` and ``order``, with the number of their range as ``slot``."""
    return stored(df.repartitionByRange(*group, *order).withColumn("slot", F.spark_partition_id()), name)


def slots(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per group and slot the rows ``before`` it and the group's ``size``; group columns must not be NULL."""
    counts = rows.groupBy(*group, "slot").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    before = F.sum("n").over(whole.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(*group, "slot", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size"))


def place_in_slot(group: list[str], order: list[str]) -> Column:
    """The number of a row within its group and slot, from 0."""
    return F.row_number().over(Window.partitionBy(*group, "slot").orderBy(*order)) - 1


def with_places(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Rows of :func:`dealt_by_range` with their ``place`` in the group, from 0, and the group's ``size``."""
    numbered = rows.withColumn("within", place_in_slot(group, order))
    found = numbered.join(slots(rows, group), [*group, "slot"])
    return found.withColumn("place", F.col("before") + F.col("within")).drop("within", "before", "slot")
