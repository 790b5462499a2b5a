"""Column expressions that extract the fields of a raw log line.

All functions take and return :class:`pyspark.sql.Column` objects, so they
compile into the surrounding whole-stage code and Catalyst can drop the ones a
query does not need.  Casts use ``try_cast``: in ANSI mode a plain cast of
``''`` to a number raises, while a failed extraction must give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_of(line: Column | str) -> Column:
    """Client host, or ``''`` when the first token is not a dotted name."""
    return F.regexp_extract(_col(line), P.HOST, 1)


def timestamp_of(line: Column | str) -> Column:
    """Bracketed request time text with its offset, or ``''``."""
    return F.regexp_extract(_col(line), P.TIMESTAMP, 1)


def method_of(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), P.REQUEST, 1)


def endpoint_of(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), P.REQUEST, 2)


def protocol_of(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), P.REQUEST, 3)


def status_of(line: Column | str) -> Column:
    """HTTP status as int; NULL when no status follows the request."""
    return F.regexp_extract(_col(line), P.STATUS, 1).try_cast("int")


def content_size_of(line: Column | str) -> Column:
    """Trailing response size as bigint; NULL for ``-`` or a missing size."""
    return F.regexp_extract(_col(line), P.CONTENT_SIZE, 1).try_cast("bigint")


def _part(text: Column, pos: tuple[int, int]) -> Column:
    return F.substring(text, pos[0], pos[1]).try_cast("int")


def clf_time(text: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` from CLF time text, ignoring the offset.

    Reads fixed character positions and a case-sensitive month name.  The
    result is NULL for ``''``, an unknown month or an impossible date or
    clock; it never depends on the session time zone.
    """
    text = _col(text)
    month = F.array_position(F.array(*[F.lit(m) for m in P.MONTHS]), F.substring(text, *P.MONTH_POS))
    second = _part(text, P.SECOND_POS)
    stamp = F.try_make_timestamp_ntz(
        _part(text, P.YEAR_POS),
        month.cast("int"),
        _part(text, P.DAY_POS),
        _part(text, P.HOUR_POS),
        _part(text, P.MINUTE_POS),
        second,
    )
    # make_timestamp turns second 60 into the next minute; a log clock never
    # legitimately shows it, so it counts as unusable text.
    return F.when(second < 60, stamp)
