"""A clean event table divided by date that takes in lines whenever they arrive.

Lines come days late and more than once.  A merge compares the arriving lines
with the stored ones of their dates and log files only, and changes just the
dates for which it brings something new.  Such a date is rewritten whenever it
has grown enough and takes new lines as further files in between, so the cost
follows the arrivals and not the table.  What is to be put in place is first
written beside the table; should the job die while it does that,
:func:`finish_interrupted_merge` completes it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators import parse
from logmill.sources import sinks

EVENT_SCHEMA = f"date date, log_file string, line_no bigint, {parse.CLEAN_SCHEMA}"
LINE_KEY = ("log_file", "line_no")
_PENDING = "_pending"
# Log files are told apart by so many groups; a merge collects the groups of its lines.
_FILE_GROUPS = 1 << 16


def dated_events(lines: DataFrame) -> DataFrame:
    """Clean events with their source position and the date of their time, NULL when they have no time."""
    return parse.with_date(parse.clean_logs(lines, keep=LINE_KEY)).select("date", *LINE_KEY, *parse.CLEAN_COLUMNS)


def read_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(table_dir).select("date", *LINE_KEY, *parse.CLEAN_COLUMNS)


def _on(dates: Iterable[dt.date | None]) -> Column:
    known = F.coalesce(F.col("date").isin([d for d in dates if d is not None]), F.lit(False))
    return known | F.col("date").isNull() if None in dates else known


def _file_group() -> Column:
    """A number below ``_FILE_GROUPS`` for the log file of a line."""
    return F.pmod(F.xxhash64("log_file"), F.lit(_FILE_GROUPS)).cast("int")


def _lines_by_date(events: DataFrame) -> dict[dt.date | None, int]:
    return {row["date"]: row["n"] for row in events.groupBy("date").agg(F.count("*").alias("n")).collect()}


def merge_events(events: DataFrame, table_dir: str) -> list[dt.date | None]:
    """Add the events that the table lacks, by source position, and return the dates that changed."""
    spark = events.sparkSession
    spark.createDataFrame([], EVENT_SCHEMA).write.mode("ignore").partitionBy("date").parquet(table_dir)
    arrived = events.select("date", _file_group().alias("files")).distinct().collect()
    if not arrived:
        return []
    # Only lines of the same files can be stored copies, so the rest of those dates is not compared.
    alike = _on({row["date"] for row in arrived}) & _file_group().isin(list({row["files"] for row in arrived}))
    stored = read_events(spark, table_dir).where(alike).select(*LINE_KEY, F.lit(None).alias("event"))
    # Copies of a line are equal, so any row per position will do; it is new unless the table holds one.
    values = F.struct(*(c for c in events.columns if c not in LINE_KEY))
    every = stored.withColumn("new", F.lit(False)).union(events.select(*LINE_KEY, values, F.lit(True)))
    fresh = every.groupBy(*LINE_KEY).agg(F.any_value("event").alias("event"), F.min("new").alias("new")).where("new")
    prepared = _prepare(fresh.select("event.*", *LINE_KEY), table_dir)
    added = _lines_by_date(read_events(spark, prepared))
    if added:
        _put_in_place(spark, prepared, added, table_dir)
    _delete(spark, prepared)
    return list(added)


def _prepare(events: DataFrame, table_dir: str) -> str:
    """Write events beside the table, divided by date like it, and return their folder."""
    # Rebalancing splits large dates over several files and spares small ones a file from every task.
    path = f"{table_dir.rstrip('/')}/{_PENDING}/{uuid.uuid4().hex}"
    events.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    return path


def _put_in_place(spark: SparkSession, prepared: str, added: dict[dt.date | None, int], table_dir: str) -> None:
    """Bring prepared events into their dates, rewriting those that have outgrown their files.

    A date is rewritten whole whenever its number of lines passes a power of
    two, and takes its new lines as further files in between.  All rewriting of
    a date then costs a few times its lines, however many merges touch it.
    """
    held = _lines_by_date(read_events(spark, table_dir).where(_on(added)))
    outgrown = {d for d, n in held.items() if (n + added[d]).bit_length() > n.bit_length()}
    fresh = read_events(spark, prepared)
    if len(outgrown) < len(added):
        fresh.where(~_on(outgrown)).write.mode("append").partitionBy("date").parquet(table_dir)
    if outgrown:
        whole = _prepare(read_events(spark, table_dir).union(fresh).where(_on(outgrown)), table_dir)
        replaced = read_events(spark, whole).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        replaced.partitionBy("date").parquet(table_dir)
        _delete(spark, whole)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def merge_lines(lines: DataFrame, table_dir: str) -> list[dt.date | None]:
    """Clean arriving lines (``value, log_file, line_no``) and merge them into the table."""
    return merge_events(dated_events(lines), table_dir)


def finish_interrupted_merge(spark: SparkSession, table_dir: str) -> list[dt.date | None]:
    """Bring back what an interrupted merge had prepared but not put in place; changes nothing otherwise.

    The prepared folders stay below ``table_dir/_pending`` until their owner removes them.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{_PENDING}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    changed: list[dt.date | None] = []
    for found in fs.globStatus(pattern) or []:
        changed += merge_events(read_events(spark, found.getPath().getParent().toString()), table_dir)
    return changed


def merge_by_arrival(lines: DataFrame, table_dir: str) -> DataFrame:
    """Merge lines as they came, one batch per date of ``received_at``, and return the table."""
    arrived = sorted(row[0] for row in lines.select(F.to_date("received_at")).distinct().collect())
    for day in arrived:
        batch = f"received_at >= TIMESTAMP_NTZ'{day}' AND received_at < TIMESTAMP_NTZ'{day + dt.timedelta(days=1)}'"
        merge_lines(lines.where(batch), table_dir)
    return read_events(lines.sparkSession, table_dir)
