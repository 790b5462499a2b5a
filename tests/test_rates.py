"""Rates and referrer reports against plain Python over made-up requests."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter

import pytest

from logmill.operators import parse, rates, referrers
from tests.conftest import lines_frame


def clean_frame(spark, rows):
    return spark.createDataFrame([(200, 0, h, "GET", "/", "", t) for h, t in rows], parse.CLEAN_SCHEMA)


def test_host_peak_rate_matches_a_full_scan(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 7, 1, 23, 57)
    rows = [(f"h{rng.randint(0, 3)}.example", base + dt.timedelta(seconds=rng.randint(0, 400))) for _ in range(300)]
    rows += [("", base), ("null.example", None), ("one.example", base)]
    want = []
    for host in {h for h, t in rows if h and t}:
        times = sorted(t for h, t in rows if h == host)
        peaks = [(sum(t <= u < t + dt.timedelta(seconds=60) for u in times), t) for t in times]
        best = max(n for n, _ in peaks)
        want.append((host, len(times), best, min(t for n, t in peaks if n == best)))
    assert sorted(map(tuple, rates.host_peak_rate(clean_frame(spark, rows)).collect())) == sorted(want)


def test_unusual_hours_match_plain_statistics(spark):
    rng = random.Random(5)
    first = dt.datetime(2025, 7, 1, 5)
    hours = [first + dt.timedelta(hours=rng.randint(0, 12 * 24)) for _ in range(900)] + [first]
    n = Counter(hours)
    want = {}
    at = first + dt.timedelta(days=7)
    while at <= max(hours):
        before = [n[at - dt.timedelta(days=d)] for d in range(1, 8)]
        if n[at] or any(before):
            spread = statistics.stdev(before)
            want[at.date(), at.hour] = (n[at], statistics.mean(before), (n[at] - statistics.mean(before)) / spread if spread else None)
        at += dt.timedelta(hours=1)
    rows = rates.unusual_traffic_hours(clean_frame(spark, [("a.example", t) for t in hours] + [("a.example", None)])).collect()
    assert {(r.date, r.hour): (r.requests, pytest.approx(r.expected), r.deviation and pytest.approx(r.deviation)) for r in rows} == want
    assert len(rows) == len(want)


def test_referrers_and_broken_links(spark):
    line = 'a.example - - [01/Jul/2025:00:00:00 -0400] "GET {} HTTP/1.0" {} {} "{}" "{}" tail'
    lines = [
        line.format("/x", 404, "-", "http://p.example/", "agent"), line.format("/x", 404, 5, "http://p.example/", 'a \\" b'),
        line.format("/y", 200, 5, "http://p.example/", ""), line.format("/y", 404, 5, "-", "agent"),
        line.format("/z", 404, 5, "q" * 200_000, "agent"), line.format("/z", 404, 5, '\\"' * 50_000, "agent"),
        'a.example "GET /x HTTP/1.0" 404 5', "", None,
    ]
    raw = lines_frame(spark, lines)
    top = {(r.field, r.value): r["count"] for r in referrers.top_referrers(raw).collect()}
    assert top["referrer", "http://p.example/"] == 3 and top["referrer", "-"] == 1
    assert top["user_agent", "agent"] == 4 and top["user_agent", 'a \\" b'] == 1 and top["user_agent", ""] == 1
    assert [tuple(r) for r in referrers.top_referrers(raw, 1).orderBy("field").collect()] == [("referrer", "http://p.example/", 3), ("user_agent", "agent", 4)]
    broken = {(r.referrer[:20], r.endpoint): (r.requests, r.hosts) for r in referrers.broken_link_sources(raw).collect()}
    assert broken == {("http://p.example/", "/x"): (2, 1), ("q" * 20, "/z"): (1, 1), ('\\"' * 10, "/z"): (1, 1)}
