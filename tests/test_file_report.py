"""The daily report from a folder of made-up log files."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from logmill.plans import ingest


def test_daily_report_counts_plain_and_gzip_files(spark, scratch):
    line = '{} - - [{}/Jul/2025:23:59:59 -0400] "GET / HTTP/1.0" {} {}'
    os.makedirs(f"{scratch}/landing/edge1")
    with open(f"{scratch}/landing/edge1/a.log", "w", newline="") as f:
        f.write("\r\n".join([line.format("a.example", "01", 200, 5), line.format("a.example", "01", 404, "-"), "broken", ""]))
    with gzip.open(f"{scratch}/landing/b.log.gz", "wt") as f:
        f.write("\n".join([line.format("b.example", "01", 304, 2**62), line.format("b.example", "01", 200, 2**62), line.format("nohost", "02", 500, 1), line.format("a.example", "99", 200, 1)]))
    got = {r.date: tuple(r)[1:] for r in ingest.report_log_files(spark, f"{scratch}/landing", f"{scratch}/out").collect()}
    assert got == {
        dt.date(2025, 7, 1): (4, 2, 2**63 + 5, 1, 2),
        dt.date(2025, 7, 2): (1, 1, 1, 0, 1),
        None: (1, 1, 1, 0, 0),
    }
