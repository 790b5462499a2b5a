"""Streaming jobs on made-up landing folders: restarts neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from logmill.operators import parse, reports
from logmill.plans import ingest
from logmill.sources import sinks
from logmill.streaming import jobs as sj
from logmill.streaming.snapshots import read_snapshot
from logmill.streaming.sources import ACCESS_LINES_SCHEMA, access_line_stream

NOW = {"availableNow": True}


def made_up_lines(n: int, offset: int):
    """Made-up access lines, some late, some broken, some repeated."""
    out = []
    for i in range(offset, offset + n):
        status = (200, 404, 304, 500)[i % 4]
        day = 1 + i % 3
        line = (f"h{i % 5}.example - - [0{day}/Jul/2025:0{i % 10}:{i % 60:02d}:00 -0400] "
                f'"GET /p/{i % 7}.html HTTP/1.0" {status} {"-" if status == 404 else i}')
        if i % 11 == 0:
            line = line[:30]
        out.append((line, f"f{i // 10}.log", i, dt.datetime(2025, 7, 1 + i // 40, 0, 0, 0)))
    return out + out[:2]


def land(spark, rows, folder):
    sinks.write_table(spark.createDataFrame(rows, ACCESS_LINES_SCHEMA), folder)


def test_clean_stream_and_snapshots_survive_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    batches = [made_up_lines(40, 40 * b) for b in range(3)]
    everything = [r for b in batches for r in b]
    for i, batch in enumerate(batches):
        land(spark, batch, f"{landing}/batch-{i}")
        lines = access_line_stream(spark, landing).select("value")
        sj.start_clean_stream(lines, f"{scratch}/clean", f"{scratch}/cp1", NOW).awaitTermination()
        clean = parse.clean_logs(lines)
        sj.start_snapshot(sj.status_counts(clean), f"{scratch}/status", f"{scratch}/cp2", NOW).awaitTermination()
        sj.start_snapshot(sj.daily_host_counts(clean), f"{scratch}/hosts", f"{scratch}/cp3", NOW).awaitTermination()
        sj.start_top_k(sj.endpoint_counts(clean), "endpoint", 3, f"{scratch}/top", f"{scratch}/cp4", NOW).awaitTermination()
        so_far = parse.clean_logs(spark.createDataFrame(everything[: 42 * (i + 1)], ACCESS_LINES_SCHEMA).select("value"))
        assert read_snapshot(spark, f"{scratch}/top").collect() == reports.top_endpoints(so_far, 3).collect()
        os.makedirs(f"{scratch}/top/batch-999999999999", exist_ok=True)  # a snapshot still being written is not read
    batch_clean = parse.clean_logs(spark.createDataFrame(everything, ACCESS_LINES_SCHEMA).select("value"))
    assert sorted(sinks.read_table(spark, f"{scratch}/clean").collect()) == sorted(batch_clean.collect())
    assert sorted(read_snapshot(spark, f"{scratch}/status").collect()) == sorted(
        reports.status_frequency(batch_clean).collect()
    )
    assert sorted(read_snapshot(spark, f"{scratch}/hosts").collect()) == sorted(
        reports.daily_unique_hosts(batch_clean, by="date").collect()
    )


def test_window_counts_drop_lines_behind_the_watermark(spark, scratch):
    landing = os.path.join(scratch, "landing")

    def row(minute_of_day, n):
        t = dt.datetime(2025, 7, 1) + dt.timedelta(minutes=minute_of_day)
        stamp = t.strftime("%d/%b/%Y:%H:%M:%S")
        return (f'w.example - - [{stamp} -0400] "GET / HTTP/1.0" 200 1', "f.log", n, t)

    arrivals = [
        [row(0, 1), row(5, 2), row(12, 3)],
        [row(300, 4)],
        [row(1, 5)],  # four hours late: behind the one-hour allowance
        [row(600, 6)],
    ]
    for i, rows in enumerate(arrivals):
        land(spark, rows, f"{landing}/b{i}")
        lines = access_line_stream(spark, landing).select("value")
        sj.start_host_window_counts(lines, f"{scratch}/w", f"{scratch}/cp", NOW).awaitTermination()
    got = {(r.window_start.hour, r.window_start.minute): r["count"] for r in sinks.read_table(spark, f"{scratch}/w").collect()}
    assert got[(0, 0)] == 2 and got[(0, 10)] == 1


def test_incremental_ingest_takes_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "edge1"))
    good = '{h} - - [01/Jul/2025:00:00:0{i} -0400] "GET /x HTTP/1.0" 200 {i}'
    with open(os.path.join(landing, "edge1", "a.log"), "w") as f:
        f.write("\r\n".join(good.format(h="a.example", i=i) for i in range(3)))
    args = (spark, landing, f"{scratch}/clean", f"{scratch}/cp", NOW)
    ingest.start_incremental_ingest(*args).awaitTermination()
    with gzip.open(os.path.join(landing, "edge1", "b.log.gz"), "wt") as f:
        f.write("\n".join(good.format(h="b.example", i=i) for i in range(4)) + "\n")
    ingest.start_incremental_ingest(*args).awaitTermination()
    ingest.start_incremental_ingest(*args).awaitTermination()
    got = sinks.read_table(spark, f"{scratch}/clean")
    assert got.count() == 7
    assert {r.host: r["count"] for r in got.groupBy("host").count().collect()} == {"a.example": 3, "b.example": 4}
    assert got.where(F.col("protocol") != "HTTP/1.0").count() == 0


def test_small_files_share_a_micro_batch_bounded_by_bytes(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def land_files(first):
        for n in range(first, first + 12):
            with open(os.path.join(landing, f"{n}.log"), "w") as f:
                f.write(f'h{n}.example - - [01/Jul/2025:00:00:00 -0400] "GET /x HTTP/1.0" 200 1\n')

    def batches_taken(most_bytes):
        query = ingest.start_incremental_ingest(
            spark, landing, f"{scratch}/clean", f"{scratch}/cp", NOW, max_bytes_per_trigger=most_bytes
        )
        query.awaitTermination()
        return sum(p["numInputRows"] > 0 for p in query.recentProgress)

    land_files(0)
    assert batches_taken(1 << 20) == 1
    land_files(12)
    assert batches_taken(300) > 2
    assert sorted(r.host for r in sinks.read_table(spark, f"{scratch}/clean").collect()) == sorted(f"h{n}.example" for n in range(24))
