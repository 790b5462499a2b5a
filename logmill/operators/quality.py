"""Audits and reject sets: what parsing could not recover and why.

These operators keep the raw or parsed rows that cleaning drops or repairs,
so they can be inspected apart from the clean table.  All are filters or
projections over the scan; none shuffles except ``drop_resent_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions import fields
from logmill.functions import patterns as P
from logmill.operators.parse import PARSED_COLUMNS, parse_log_lines


def null_line_count(raw: DataFrame) -> DataFrame:
    """Number of raw rows whose line is NULL (an empty line is not NULL)."""
    return raw.agg(F.count_if(F.col("value").isNull()).alias("null_lines"))


def incomplete_rows(parsed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parsed rows with a NULL in any of ``columns`` (all columns by default)."""
    columns = list(columns or parsed.columns)
    return parsed.where(reduce(or_, [F.col(c).isNull() for c in columns]))


def lines_missing_status(raw: DataFrame) -> DataFrame:
    """Non-NULL lines in which no status follows the request."""
    return raw.where(~F.col("value").rlike(P.STATUS))


def reparse_rejects(raw: DataFrame) -> DataFrame:
    """The lines without status, parsed, to show which fields they still carry."""
    return raw.transform(lines_missing_status).transform(parse_log_lines)


def lines_missing_size(raw: DataFrame) -> DataFrame:
    """Non-NULL lines without a numeric size: dash sizes, truncated lines, extra text."""
    return raw.where(~F.col("value").rlike(P.CONTENT_SIZE))


def reject_quarantine(raw: DataFrame, keep: Sequence[str] = ("log_file", "line_no", "value")) -> DataFrame:
    """Rows cleaning drops (``no_status``) or repairs (``no_size``), with the reason.

    NULL lines have no status, so they are quarantined as ``no_status``.
    """
    status = fields.status_of("value")
    size = fields.content_size_of("value")
    reason = F.when(status.isNull(), F.lit("no_status")).when(size.isNull(), F.lit("no_size"))
    return raw.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def time_parse_failures(raw: DataFrame, keep: Sequence[str] = ("log_file", "line_no", "value")) -> DataFrame:
    """Rows that survive cleaning but whose clock text cannot be converted."""
    ts = fields.timestamp_of("value")
    return raw.where(fields.status_of("value").isNotNull() & fields.clf_time(ts).isNull()).select(
        *keep, ts.alias("timestamp")
    )


def drop_resent_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per source position; re-sent copies are equal in every column.

    Comparing whole rows plans as a hash aggregate with a map-side phase, which
    neither sorts the table nor shuffles copies of the same input split.
    """
    return lines.distinct()


def preview_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """A bounded sample of ``n`` rows, the first ``n`` in ``order_by`` order when given (NULLs first).

    With an order this plans as ``TakeOrderedAndProject``: each task keeps its
    own first ``n`` rows and only those are merged, never a full sort.
    """
    if order_by:
        df = df.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    return df.limit(n)
