"""Field extraction: raw lines to the parsed and clean tables.

Frames used throughout:

* **raw** - one row per line, column ``value`` (extra columns may ride along).
* **parsed** - ``status int, content_size bigint, host, timestamp, method,
  endpoint, protocol string``; one row per raw row, none dropped.
* **clean** - parsed minus rows without status, sizes filled with 0, and the
  time text replaced by ``time timestamp_ntz`` as the last column.

Parsing is a single projection with one expression per field, so a report
that needs two fields evaluates only those two patterns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions import fields

# Parsed columns in their order, each with the expression that extracts it.
FIELD_EXPRESSIONS: dict[str, Callable[[Column], Column]] = {
    "status": fields.status_of,
    "content_size": fields.content_size_of,
    "host": fields.host_of,
    "timestamp": fields.timestamp_of,
    "method": fields.method_of,
    "endpoint": fields.endpoint_of,
    "protocol": fields.protocol_of,
}
PARSED_COLUMNS = tuple(FIELD_EXPRESSIONS)
CLEAN_COLUMNS = ("status", "content_size", "host", "method", "endpoint", "protocol", "time")
CLEAN_SCHEMA = (
    "status int, content_size bigint, host string, method string, endpoint string, protocol string, time timestamp_ntz"
)


def parse_log_lines(raw: DataFrame, fields: Sequence[str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Parse each line into the selected fields in one pass, dropping no row.

    ``fields`` picks a subset of :data:`PARSED_COLUMNS` (all by default) and
    ``keep`` passes input columns through ahead of them.  A NULL line gives
    NULL in every field; a failed text field gives ``''``.
    """
    names = PARSED_COLUMNS if fields is None else tuple(fields)
    line = F.col("value")
    return raw.select(*[F.col(k) for k in keep], *[FIELD_EXPRESSIONS[n](line).alias(n) for n in names])


def extract_host(raw: DataFrame) -> DataFrame:
    return raw.select("value", fields.host_of("value").alias("host"))


def extract_timestamp(raw: DataFrame) -> DataFrame:
    return raw.select("value", fields.timestamp_of("value").alias("timestamp"))


def extract_request(raw: DataFrame) -> DataFrame:
    return raw.select(
        "value",
        fields.method_of("value").alias("method"),
        fields.endpoint_of("value").alias("endpoint"),
        fields.protocol_of("value").alias("protocol"),
    )


def extract_status(raw: DataFrame) -> DataFrame:
    return raw.select("value", fields.status_of("value").alias("status"))


def extract_content_size(raw: DataFrame) -> DataFrame:
    return raw.select("value", fields.content_size_of("value").alias("content_size"))


def parse_event_time(parsed: DataFrame, column: str = "timestamp", alias: str = "time") -> DataFrame:
    """Replace the CLF time text with a wall-clock timestamp as the last column."""
    rest = [c for c in parsed.columns if c != column]
    return parsed.select(*rest, fields.clf_time(F.col(column)).alias(alias))


def drop_missing_status(parsed: DataFrame) -> DataFrame:
    """Remove rows whose status is NULL; no other cleaning step removes rows."""
    return parsed.where(F.col("status").isNotNull())


def fill_missing_size(parsed: DataFrame, value: int = 0) -> DataFrame:
    """Replace NULL sizes with ``value``, touching no other column."""
    return parsed.fillna({"content_size": value})


def clean_logs(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The whole wrangling chain: parse, drop rows without status, fill sizes, type the clock.

    The result is a narrow chain of projections and one filter over the scan:
    no shuffle, and Catalyst drops the extraction of any column a report
    leaves unused.
    """
    keep = tuple(keep)
    return (
        raw.transform(parse_log_lines, keep=keep)
        .transform(drop_missing_status)
        .transform(fill_missing_size)
        .transform(parse_event_time)
    )


def host_time_parts(clean: DataFrame) -> DataFrame:
    """Host with day of month (1-31) and hour of day (0-23) of each request."""
    return clean.select("host", F.dayofmonth("time").alias("day"), F.hour("time").alias("hour"))


def with_date(clean: DataFrame, alias: str = "date") -> DataFrame:
    """Add the calendar date of the wall-clock time."""
    return clean.withColumn(alias, F.to_date("time"))
