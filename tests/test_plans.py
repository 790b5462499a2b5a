"""Plan shapes that matter at scale: pruned scans, no Python in the hot path, top-k without a sort."""

from __future__ import annotations

import os

from logmill.operators import quality
from logmill.plans import jobs
from logmill.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_reports_read_only_the_line_and_stay_in_the_jvm(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for job in (jobs.top_not_found_endpoints, jobs.daily_unique_hosts, jobs.log_quality_audit, jobs.host_sessions):
        text = plan(job(spark, base))
        assert "ReadSchema: struct<value:string>" in text, text
        assert "EvalPython" not in text


def test_top_k_avoids_a_full_sort(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for job in (jobs.top_hosts, jobs.top_not_found_endpoints, jobs.preview_rows):
        df = job(spark, base)
        df.collect()
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "TakeOrderedAndProject" in text, text


def test_only_the_python_formatter_uses_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    assert "ArrowEvalPython" in plan(jobs.apply_scalar_udf(spark, base))
    assert "EvalPython" not in plan(jobs.parse_event_time(spark, base))


def test_scans_are_not_dealt_out_before_parsing(spark, data_dir):
    assert "RoundRobin" not in plan(jobs.top_not_found_endpoints(spark, os.path.join(data_dir, "sf0.001")))


def test_copies_are_dropped_without_a_sort(spark, data_dir):
    lines = tables.read_access_lines(spark, os.path.join(data_dir, "sf0.001"))
    assert "SortAggregate" not in plan(quality.drop_resent_lines(lines))
