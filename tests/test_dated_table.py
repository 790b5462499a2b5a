"""The event table divided by date: merges are repeatable, touch few dates and survive interruption."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from logmill.operators import quality
from logmill.plans import dated_table

SCHEMA = "value string, log_file string, line_no bigint, received_at timestamp_ntz"
ARRIVED = dt.datetime(2025, 7, 5)


def line(day, n):
    """A made-up log line of a July day."""
    return f'h{n % 3}.example - - [{day:02d}/Jul/2025:10:00:{n % 60:02d} -0400] "GET /{n} HTTP/1.0" 200 {n}'


def files(table):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_ino for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_merges_touch_only_dates_with_new_lines(spark, scratch):
    table = f"{scratch}/events"
    frame = lambda rows: spark.createDataFrame([(v, "a.log", n, ARRIVED) for v, n in rows], SCHEMA)
    first = [(line(1 + n % 2, n), n) for n in range(10)] + [(line(1, 0), 0), ('x - - [99/Jul/2025:00:00:00 -0400] "GET / HTTP/1.0" 200 1', 50), ("broken", 51), (None, 52)]
    assert set(dated_table.merge_lines(frame(first), table)) == {dt.date(2025, 7, 1), dt.date(2025, 7, 2), None}
    before = files(table)
    assert dated_table.merge_lines(frame(first), table) == [] and files(table) == before
    assert dated_table.merge_lines(frame([(line(2, 70), 70), (line(1, 0), 0)]), table) == [dt.date(2025, 7, 2)]
    kept = {p: i for p, i in files(table).items() if "date=2025-07-02" not in p}
    assert kept == {p: i for p, i in before.items() if "date=2025-07-02" not in p}
    assert dated_table.merge_lines(frame(first), table) == []
    got = dated_table.read_events(spark, table)
    want = dated_table.dated_events(quality.drop_resent_lines(frame([*first, (line(2, 70), 70)])))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert dated_table.merge_lines(frame([]), table) == []


def test_interrupted_merge_is_finished(spark, scratch):
    table = f"{scratch}/events"
    rows = spark.createDataFrame([(line(1, n), "a.log", n, ARRIVED) for n in range(5)], SCHEMA)
    dated_table.merge_lines(rows, table)
    want = sorted(dated_table.read_events(spark, table).collect())
    # As if the job had died after removing the old files of a date and before moving in the new ones.
    shutil.copytree(f"{table}/date=2025-07-01", f"{table}/_pending/run/date=2025-07-01")
    open(f"{table}/_pending/run/_SUCCESS", "w").close()
    shutil.rmtree(f"{table}/date=2025-07-01")
    assert dated_table.finish_interrupted_merge(spark, table) == [dt.date(2025, 7, 1)]
    assert sorted(dated_table.read_events(spark, table).collect()) == want
    assert dated_table.finish_interrupted_merge(spark, table) == []


def test_late_lines_do_not_rewrite_what_a_date_holds(spark, scratch):
    table = f"{scratch}/events"
    frame = lambda day, ns: spark.createDataFrame([(line(day, n), "a.log", n, ARRIVED) for n in ns], SCHEMA)
    dated_table.merge_lines(frame(1, range(40)), table)
    first = files(table)
    for n in (40, 41):
        assert dated_table.merge_lines(frame(1, [n, 3]), table) == [dt.date(2025, 7, 1)]
        assert first.items() <= files(table).items()
    assert len(files(table)) == len(first) + 2
    # Having grown past 64 lines, the date is written anew, without its small files.
    assert dated_table.merge_lines(frame(1, range(30, 70)), table) == [dt.date(2025, 7, 1)]
    assert not first.keys() & files(table).keys() and len(files(table)) <= len(first)
    assert sorted(r.line_no for r in dated_table.read_events(spark, table).collect()) == list(range(70))


def test_lines_without_a_time_are_kept_when_only_such_lines_arrive(spark, scratch):
    table = f"{scratch}/events"
    timeless = lambda ns: spark.createDataFrame([(f'x - - [made up] "GET /{n} HTTP/1.0" 200 1', "a.log", n, ARRIVED) for n in ns], SCHEMA)
    for last in (1, 2, 3, 5, 9):
        assert dated_table.merge_lines(timeless(range(last)), table) == [None]
    assert dated_table.merge_lines(timeless(range(9)), table) == []
    assert sorted(r.line_no for r in dated_table.read_events(spark, table).collect()) == list(range(9))
