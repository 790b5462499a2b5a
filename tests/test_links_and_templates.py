"""Link scores, endpoint templates, pseudonyms and returning hosts against plain definitions."""

from __future__ import annotations

import hashlib
import hmac
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from logmill.operators import importance, parse, pseudonyms, templates
from logmill.plans import jobs
from logmill.plans import reference_sql as sql
from tests.compare import duckdb_connection


def clean_frame(spark, endpoints):
    return spark.createDataFrame([(200, 0, "h.example", "GET", e, "", None) for e in endpoints], parse.CLEAN_SCHEMA)


def scores(links, damping=0.85):
    """The exact solution, from the linear system over all pages."""
    pages = sorted({p for link in links for p in link})
    at, out = {p: i for i, p in enumerate(pages)}, Counter(a for a, _ in links)
    n = len(pages)
    follow = np.zeros((n, n))
    for a, b in links:
        follow[at[b], at[a]] = 1 / out[a]
    for p in pages:
        if not out[p]:
            follow[:, at[p]] = 1 / n
    return dict(zip(pages, np.linalg.solve(np.eye(n) - damping * follow, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("links", [
    {("a", "b"), ("b", "a")},
    {("a", "a"), ("a", "b"), ("c", "b"), ("d", "a")},
    {("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "c"), ("f", "c"), ("g", "c")},
    {(f"p{random.Random(i).randrange(40)}", f"p{random.Random(-i).randrange(60)}") for i in range(200)},
])
def test_page_importance_solves_the_equations(spark, links):
    rows = [*links, next(iter(links))]  # a link followed again
    got = {r.page: r.importance for r in importance.page_importance(spark.createDataFrame(rows, "page string, target string")).collect()}
    want = scores(links)
    assert set(got) == set(want) and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[p] - x) <= 1e-3 * x for p, x in want.items())


def test_page_importance_without_links(spark):
    assert importance.page_importance(spark.createDataFrame([], "page string, target string")).collect() == []


def settle(endpoints, limit):
    """Settle segments group by group, as defined."""
    found = defaultdict(lambda: [0, set()])
    groups = {(): [(e.split("?")[0].split("/"), e) for e in endpoints]}
    while groups:
        deeper = defaultdict(list)
        for settled, members in groups.items():
            i = len(settled)
            for path, e in members:
                if len(path) == i:
                    found["/".join(settled)][0] += 1
                    found["/".join(settled)][1].add(e)
            going = [(p, e) for p, e in members if len(p) > i]
            wide = len({p[i] for p, _ in going}) > limit
            for p, e in going:
                deeper[(*settled, "*" if wide else p[i])].append((p, e))
        groups = deeper
    return {t: (n, len(es)) for t, (n, es) in found.items()}


def test_endpoint_templates_match_the_definition(spark):
    rng = random.Random(3)
    made = [f"/shop/item/{rng.randrange(60)}{rng.choice(['', '/', '/photo', '?a/b'])}" for _ in range(400)]
    made += ["", "/", "//", "*", "/shop/*", "/shop/item", "?x", "/docs/a/b/c/d/e/f", "/deep" * 50]
    made += [f"/deep/deep/{i % 4}/{'x/' * 9}{i}" for i in range(30)]
    for limit in (1, 3, 40):
        got = {r.template: (r.requests, r.endpoints) for r in templates.endpoint_templates(clean_frame(spark, made), limit).collect()}
        assert got == settle(made, limit)


def test_endpoint_templates_over_the_log(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    endpoints = [r.endpoint for r in jobs.clean_access_log(spark, base).select("endpoint").collect()]
    got = {r.template: (r.requests, r.endpoints) for r in jobs.endpoint_templates(spark, base).collect()}
    assert got == settle(endpoints, 40)


@pytest.mark.parametrize("secret", ["made-up secret", "ü" * 60])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    hosts = ["a.example", "A.example", "a.example.", "bücher.example", ""]
    rows = [(200, 0, h, "GET", "/a?b?c", "", None) for h in hosts]
    got = pseudonyms.pseudonymous_events(spark.createDataFrame(rows, parse.CLEAN_SCHEMA), secret).collect()
    want = [hmac.new(secret.encode(), h.encode(), hashlib.sha256).hexdigest() if h else "" for h in hosts]
    assert [r.visitor for r in got] == want and {r.endpoint for r in got} == {"/a"}


def test_returning_hosts_stay_within_their_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    weeks = defaultdict(set)
    for r in jobs.clean_access_log(spark, base).where("host <> '' and time is not null").selectExpr("trunc(time, 'week') as week", "host").distinct().collect():
        weeks[r.week].add(r.host)
    got = jobs.returning_hosts_by_week(spark, base).collect()
    assert {(r.first_week, r.second_week) for r in got} == {(a, b) for a in weeks for b in weeks if a < b}
    for r in got:
        a, b = weeks[r.first_week], weeks[r.second_week]
        assert abs(r.hosts_first - len(a)) <= 0.05 * len(a) and abs(r.hosts_second - len(b)) <= 0.05 * len(b)
        assert abs(r.returning_hosts - len(a & b)) <= 0.05 * len(a | b)


def test_followed_links_match_the_log(spark, data_dir):
    """Pages of the score table are those of the links in the log."""
    base = os.path.join(data_dir, "sf0.001")
    site = "http://www.corp.example"
    found = duckdb_connection(base).execute(f"""
        SELECT DISTINCT c.referrer, regexp_extract(c.part, '{sql.REQUEST_RE}', 2) FROM (
          SELECT regexp_extract(value, '{sql.COMBINED_RE}', ['part', 'status', 'size', 'referrer', 'agent']) AS c FROM combined_lines
          WHERE regexp_matches(value, '{sql.COMBINED_RE}'))
    """).fetchall()
    links = {(a.removeprefix(site) if a.startswith(site + "/") else a, b) for a, b in found if a not in ("-", "") and b}
    got = {r.page: r.importance for r in jobs.page_importance(spark, base, site).collect()}
    want = scores(links)
    assert set(got) == set(want) and all(abs(got[p] - x) <= 1e-3 * x for p, x in want.items())
