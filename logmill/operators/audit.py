"""Shape, NULL and size audits over the raw, parsed and clean log.

Each audit is one aggregation without grouping keys: every task computes a
partial row and a single small merge produces the answer, so the whole log is
read once however many counts are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions import fields
from logmill.operators.parse import CLEAN_COLUMNS, PARSED_COLUMNS, parse_log_lines

TEXT_COLUMNS = ("host", "timestamp", "method", "endpoint", "protocol")


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column count of a frame: ``n_rows bigint, n_columns int``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).alias("n_columns"))


def _rows(*rows: Column) -> Column:
    return F.inline(F.array(*rows))


def stage_shapes(raw: DataFrame) -> DataFrame:
    """Rows and columns of the raw, parsed and clean log, from a single scan.

    Parsing keeps every row, and cleaning keeps exactly the rows with a status,
    so the three counts come from one pass that evaluates only the status
    pattern.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(fields.status_of("value").isNotNull()).alias("clean_rows"),
    )
    def stage(name: str, rows: str, n_columns: int) -> Column:
        return F.struct(
            F.lit(name).alias("stage"), F.col(rows).alias("n_rows"), F.lit(n_columns).alias("n_columns")
        )

    return counts.select(
        _rows(
            stage("raw", "raw_rows", len(raw.columns)),
            stage("parsed", "raw_rows", len(PARSED_COLUMNS)),
            stage("clean", "clean_rows", len(CLEAN_COLUMNS)),
        )
    )


def null_counts(df: DataFrame, include_empty: bool = False) -> DataFrame:
    """NULLs per column in one pass, one bigint column per input column.

    With ``include_empty`` string columns also count ``''``, the value a failed
    extraction leaves behind.  An empty input gives zeros.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}

    def flag(c: str) -> Column:
        missing = F.col(c).isNull()
        if include_empty and c in string_cols:
            missing = missing | (F.col(c) == "")
        return F.count_if(missing).alias(c)

    return df.agg(*[flag(c) for c in df.columns])


def log_quality_audit(raw: DataFrame) -> DataFrame:
    """NULLs per parsed column after parsing, after the status drop and after the size fill.

    Returns ``stage, column_name, null_count, stage_rows, null_lines``: 21 rows.
    The three stages are nested subsets of one parse, so one aggregation with
    stage predicates counts them all in a single pass.
    """
    parsed = parse_log_lines(raw, keep=["value"])
    has_status = F.col("status").isNotNull()
    filled = {"content_size": F.coalesce(F.col("content_size"), F.lit(0))}
    stages: list[tuple[str, Column | None, dict]] = [
        ("parsed", None, {}),
        ("status_dropped", has_status, {}),
        ("size_filled", has_status, filled),
    ]
    aggs: list[Column] = [F.count_if(F.col("value").isNull()).alias("null_lines")]
    for name, keep, override in stages:
        aggs.append((F.count(F.lit(1)) if keep is None else F.count_if(keep)).alias(f"{name}__rows"))
        for c in PARSED_COLUMNS:
            missing = override.get(c, F.col(c)).isNull()
            aggs.append(F.count_if(missing if keep is None else keep & missing).alias(f"{name}__{c}"))
    counts = parsed.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("stage"),
            F.lit(c).alias("column_name"),
            F.col(f"{name}__{c}").alias("null_count"),
            F.col(f"{name}__rows").alias("stage_rows"),
            F.col("null_lines").alias("null_lines"),
        )
        for name, _, _ in stages
        for c in PARSED_COLUMNS
    ]
    return counts.select(_rows(*rows))


def null_and_empty_counts(clean: DataFrame) -> DataFrame:
    """Per clean column, NULLs plus (for text columns) empty strings."""
    return null_counts(clean, include_empty=True)


def content_size_stats(clean: DataFrame) -> DataFrame:
    """min, max, mean, sample standard deviation and count of ``content_size``.

    The mean is the exact total, which may exceed 64 bits, divided by the count,
    so it does not depend on how rows are split over tasks.
    """
    size = F.col("content_size")
    return clean.agg(
        F.min(size).alias("min_content_size"),
        F.max(size).alias("max_content_size"),
        F.try_divide(F.sum(size.cast("decimal(19,0)")).cast("double"), F.count(size)).alias("mean_content_size"),
        F.stddev_samp(size).alias("std_content_size"),
        F.count(size).alias("count_content_size"),
    )


def describe_content_size(clean: DataFrame) -> DataFrame:
    """``describe`` of ``content_size``: count, mean, stddev, min and max as text rows."""
    return clean.describe("content_size")
