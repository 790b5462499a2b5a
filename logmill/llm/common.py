"""Helpers shared by the corpus operators: stored intermediate tables and word rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.context import new_run_dir

# A word is a run of characters other than these ASCII blanks.
BLANKS = r"\x20\x09-\x0D"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and return it as read back.

    Later steps start from the written files, so a lost executor costs a
    re-read instead of a recomputation, and rows keep the partition-dependent
    numbers they were given.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_rows(df: DataFrame, *keys: Column) -> DataFrame:
    """The given key columns and every row of ``df`` as one column ``row``.

    However the columns of ``df`` are named, they then clash with no column
    joined to them; ``select("row.*")`` brings them back.
    """
    return df.select(*keys, F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in df.columns)).alias("row"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")
