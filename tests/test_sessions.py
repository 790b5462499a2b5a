"""Visit splitting against a brute-force per-host scan on made-up requests."""

from __future__ import annotations

import datetime as dt
import random

from logmill.operators import parse, sessions


def brute_force(rows, gap=dt.timedelta(minutes=30)):
    by_host = {}
    for host, t in rows:
        if host and t is not None:
            by_host.setdefault(host, []).append(t)
    out = []
    for host, times in by_host.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((host, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((host, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 7, 1, 23, 0, 0)
    rows = []
    # A hot host that requests every 10 to 30 minutes across several midnights: one long visit.
    t = base
    for _ in range(400):
        rows.append(("hot.example", t))
        t += dt.timedelta(minutes=rng.choice([10, 20, 30]))
    # Exactly 30 minutes stays in the visit, 30 minutes and 1 second starts a new one.
    rows += [("edge.example", base), ("edge.example", base + dt.timedelta(minutes=30)),
             ("edge.example", base + dt.timedelta(minutes=60, seconds=1))]
    # Equal times and repeated rows.
    rows += [("dup.example", base)] * 3
    for _ in range(500):
        rows.append((f"h{rng.randint(0, 20)}.example", base + dt.timedelta(seconds=rng.randint(0, 5 * 86400))))
    rows += [("", base), ("null.example", None)]
    clean = spark.createDataFrame(
        [(200, 0, h, "GET", "/", "", t) for h, t in rows], parse.CLEAN_SCHEMA
    )
    got = sorted(tuple(r) for r in sessions.host_sessions(clean).collect())
    assert got == brute_force(rows)
    assert [r for r in got if r[0] == "hot.example"][0][3] == 400
