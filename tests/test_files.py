"""Text sources, landing folders and JSON/CSV round trips on files the tests write."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.errors import AnalysisException

from logmill.operators import audit, parse, reports
from logmill.plans import ingest, jobs
from logmill.sources import sinks, text

# Made-up bytes: a CRLF line, a blank line, an invalid UTF-8 byte, no final newline.
DIRTY = b"first\r\n\nbad\xffbyte\nlast"


def test_gzip_and_plain_lines(spark, scratch):
    with gzip.open(os.path.join(scratch, "a.log.gz"), "wb") as f:
        f.write(DIRTY)
    with open(os.path.join(scratch, "b.log"), "wb") as f:
        f.write(b"one\ntwo\n")
    gz = sorted(r.value for r in text.read_log_lines(spark, os.path.join(scratch, "a.log.gz")).collect())
    assert gz == sorted(["first", "", "bad�byte", "last"])
    assert text.read_log_lines(spark, scratch).count() == 6


def test_landing_folder_keeps_paths_and_skips_empty_files(spark, scratch):
    os.makedirs(os.path.join(scratch, "in", "edge1"))
    os.makedirs(os.path.join(scratch, "in", "edge2"))
    with gzip.open(os.path.join(scratch, "in", "edge1", "x.log.gz"), "wb") as f:
        f.write(DIRTY)
    with open(os.path.join(scratch, "in", "edge2", "y.log"), "wb") as f:
        f.write(b"a\r\nb\rc\n")
    open(os.path.join(scratch, "in", "edge2", "empty.log"), "wb").close()
    rows = ingest.ingest_log_files(spark, os.path.join(scratch, "in"), os.path.join(scratch, "table")).collect()
    got = sorted((r.path, r.value) for r in rows)
    want = sorted(
        [("edge1/x.log.gz", v) for v in ["first", "", "bad�byte", "last"]]
        + [("edge2/y.log", "a"), ("edge2/y.log", "b\rc")]
    )
    assert got == want


ROWS = [
    (1, "", None, dt.datetime(2025, 3, 9, 2, 30, 0)),
    (2, None, '  pad "q", \\ x  ', None),
    (3, "ü文", "x" * 5000, dt.datetime(2025, 7, 1, 0, 0, 1)),
    (4, '"', ",", dt.datetime(2025, 7, 1, 0, 0, 1)),
]
SCHEMA = "i int, a string, b string, t timestamp_ntz"


def test_json_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = sinks.write_json(df, os.path.join(scratch, "j"))
    assert sorted(sinks.read_json(spark, path, SCHEMA).collect()) == sorted(df.collect())


def test_csv_round_trip_keeps_empty_apart_from_null(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = sinks.write_csv(df, os.path.join(scratch, "c"))
    assert sorted(sinks.read_csv(spark, path, SCHEMA).collect()) == sorted(df.collect())


def test_clean_table_csv_with_blank_null_marker(spark, scratch):
    clean = spark.createDataFrame(
        [(200, 5, "", "GET", "/a,b", "", None), (404, 0, "h.example", "\\N", '/"q"', "HTTP/1.0", dt.datetime(2025, 1, 1))],
        parse.CLEAN_SCHEMA,
    )
    path = sinks.write_csv(clean, os.path.join(scratch, "c"), null_value=" ")
    assert sorted(sinks.read_csv(spark, path, parse.CLEAN_SCHEMA, null_value=" ").collect()) == sorted(clean.collect())


def test_existing_export_is_refused_and_left_alone(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = sinks.write_json(df, os.path.join(scratch, "j"))
    before = sorted(os.listdir(path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_json(df.limit(1), path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_csv(df.limit(1), path)
    assert sorted(os.listdir(path)) == before


def test_one_row_stddev_is_null_and_empty_counts_are_zero(spark):
    one = spark.createDataFrame([(200, 7, "h", "GET", "/", "", None)], parse.CLEAN_SCHEMA)
    stats = audit.content_size_stats(one).first()
    assert stats.std_content_size is None and stats.count_content_size == 1
    empty = one.limit(0)
    assert list(audit.null_counts(empty).first()) == [0] * 7
    assert audit.content_size_stats(empty).first().count_content_size == 0
    assert reports.status_frequency(empty).count() == 0
    assert audit.log_quality_audit(spark.createDataFrame([], "value string")).where("null_count <> 0").count() == 0


def test_day_merges_months_but_date_does_not(spark):
    rows = [(404, 0, "h.example", "GET", "/", "", dt.datetime(2025, m, 5, 1)) for m in (7, 8)]
    clean = spark.createDataFrame(rows, parse.CLEAN_SCHEMA)
    assert reports.not_found_by_day(clean).count() == 1
    assert reports.not_found_by_day(clean, by="date").count() == 2


def test_read_back_lines_shows_the_stored_text(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = sinks.write_json(df, os.path.join(scratch, "j"))
    back = [r.value for r in text.read_back_lines(spark, path, n=2).collect()]
    assert len(back) == 2 and all(v.startswith("{") for v in back)


def test_archived_lines_come_back_with_every_character_and_microsecond(spark, scratch):
    at = dt.datetime(2025, 3, 9, 2, 30, 0, 123456)
    values = ["", None, "  a ", 'q"\\ \x00\x1f\t\r\n', "文\u2028\u0085😀", "x" * 200_000, "again", "again"]
    schema = "value string, log_file string, line_no bigint, received_at timestamp_ntz"
    lines = spark.createDataFrame([(v, "f.log", i // 2, at) for i, v in enumerate(values)], schema)
    lines.write.parquet(f"{scratch}/access_lines.parquet")
    back = jobs.archive_raw_log(spark, scratch, f"{scratch}/archive")
    key = lambda r: (r.line_no, r.value or "", r.value is None)
    assert sorted(back.drop("stored").collect(), key=key) == sorted(lines.collect(), key=key)
    assert all(json.loads(r.stored).get("value") == r.value for r in back.collect())
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.archive_raw_log(spark, scratch, f"{scratch}/archive")
