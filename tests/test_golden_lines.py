"""Single made-up log lines that pin each extraction and clock rule."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from logmill.operators import audit, parse, reports
from tests.conftest import lines_frame

BASE = 'a.example.net - - [05/Jan/2024:10:15:30 -0400] "GET /i.html HTTP/1.0" 200 512'
T = dt.datetime(2024, 1, 5, 10, 15, 30)

# (line, expected parsed fields: status, size, host, method, endpoint, protocol, time)
CASES = [
    (BASE, (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("a.example.net", "10.0.0.7").replace("GET", "HEAD").replace("200 512", "304 0"),
     (304, 0, "10.0.0.7", "HEAD", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("/i.html", "/gone").replace("200 512", "404 -"), (404, None, "a.example.net", "GET", "/gone", "HTTP/1.0", T)),
    (BASE.replace("a.example.net", "gateway"), (200, 512, "", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("a.example.net", "a.b"), (200, 512, "", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("a.example.net", "ws3.b"), (200, 512, "", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("a.example.net", "edge1.example."), (200, 512, "edge1.example.", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("a.example.net", "2001:db8::1"), (200, 512, "", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("a.example.net", "BÜCHER.Example.NET"), (200, 512, "BÜCHER.Example.NET", "GET", "/i.html", "HTTP/1.0", T)),
    (" " + BASE, (200, 512, "", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace('"GET /i.html HTTP/1.0"', '"GET /i.html"'), (200, 512, "a.example.net", "GET", "/i.html", "", T)),
    (BASE.replace('"GET /i.html HTTP/1.0"', '"GET /my file HTTP/1.0"').replace("200 512", "404 -"),
     (404, None, "a.example.net", "", "", "", T)),
    (BASE.replace('"GET /i.html HTTP/1.0"', '"GET /my file"').replace("200 512", "404 -"),
     (404, None, "a.example.net", "GET", "/my", "file", T)),
    (BASE.replace('"GET /i.html HTTP/1.0"', '"-"').replace("200 512", "400 0"), (400, 0, "a.example.net", "", "", "", T)),
    (BASE.replace('"GET', '"get'), (200, 512, "a.example.net", "get", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("-0400", "+0100"), (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("-0400", "+0530"), (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("Jan", "jan"), (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", None)),
    (BASE.replace("Jan", "Xxx"), (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", None)),
    (BASE.replace("05/Jan", "31/Jun"), (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", None)),
    (BASE.replace("05/Jan/2024", "29/Feb/2024"), (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0",
                                                 dt.datetime(2024, 2, 29, 10, 15, 30))),
    (BASE.replace("05/Jan/2025", "29/Feb/2025").replace("2024", "2025").replace("05/Jan", "29/Feb"),
     (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", None)),
    (BASE.replace("10:15:30", "10:15:60"), (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", None)),
    (BASE.replace("10:15:30", "24:00:00"), (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", None)),
    (BASE.replace("[05/Jan/2024:10:15:30 -0400]", "05/Jan/2024:10:15:30 -0400"),
     (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", None)),
    (BASE.replace("/i.html", "/big.iso").replace("512", "3000000000"),
     (200, 3000000000, "a.example.net", "GET", "/big.iso", "HTTP/1.0", T)),
    (BASE.replace("- - [", "- 123 ["), (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE[: -len(" 512")], (200, None, "a.example.net", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE + " ", (200, 512, "a.example.net", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE + ' "http://ref.example/" "Agent/1.0"', (200, None, "a.example.net", "GET", "/i.html", "HTTP/1.0", T)),
    (BASE.replace("200 512", "OK 512"), (None, None, "a.example.net", "GET", "/i.html", "HTTP/1.0", T)),
    ("frag.example", (None, None, "", "", "", "", None)),
    ("", (None, None, "", "", "", "", None)),
    (None, (None, None, None, None, None, None, None)),
]


@pytest.fixture(scope="module")
def parsed_cases(spark):
    df = lines_frame(spark, [line for line, _ in CASES])
    rows = df.transform(parse.parse_log_lines, keep=["value"]).transform(parse.parse_event_time).collect()
    return {r["value"]: r for r in rows}


@pytest.mark.parametrize("line,expected", CASES, ids=[str(i) for i in range(len(CASES))])
def test_golden_line(parsed_cases, line, expected):
    row = parsed_cases[line]
    got = (row.status, row.content_size, row.host, row.method, row.endpoint, row.protocol, row.time)
    assert got == expected


def test_daylight_saving_gap_keeps_wall_clock(spark):
    line = BASE.replace("05/Jan/2024:10:15:30 -0400", "10/Mar/2024:02:30:00 -0500")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = lines_frame(spark, [line]).transform(parse.clean_logs).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.time == dt.datetime(2024, 3, 10, 2, 30, 0)


def test_long_junk_first_token_parses_quickly(spark):
    # Made-up junk: a first token of many dotted parts with nothing after it.
    junk = ".".join(["ab"] * 350_000)
    began = time.monotonic()
    rows = lines_frame(spark, [junk, junk + " x"]).transform(parse.parse_log_lines).collect()
    assert time.monotonic() - began < 30
    assert [r.host for r in rows] == ["", junk]


def test_clean_drops_only_rows_without_status(spark):
    lines = [line for line, _ in CASES]
    clean = lines_frame(spark, lines).transform(parse.clean_logs)
    assert clean.columns == list(parse.CLEAN_COLUMNS)
    expected = sum(1 for _, e in CASES if e[0] is not None)
    assert clean.count() == expected
    assert clean.where("content_size IS NULL OR status IS NULL").count() == 0


def test_sizes_near_the_limit_give_statistics(spark):
    # Made-up lines whose sizes together exceed 64 bits.
    line = 'a.example.com - - [01/Jul/2025:00:00:00 -0400] "GET / HTTP/1.0" 200 9000000000000000000'
    clean = lines_frame(spark, [line, line]).transform(parse.clean_logs)
    stats = audit.content_size_stats(clean).first()
    assert (stats.mean_content_size, stats.std_content_size, stats.count_content_size) == (9e18, 0.0, 2)
    assert reports.content_size_by_status(clean).first().total_bytes is None
