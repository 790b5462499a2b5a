"""Where jobs write: the session's shared folder, one fresh folder per run."""

from __future__ import annotations

import os

from logmill import context


def test_run_folders_live_under_the_shared_root_and_are_fresh(spark):
    root = context.shared_root(spark)
    assert root in (spark.conf.get("spark.checkpoint.dir", "").rstrip("/"), spark.sparkContext.getCheckpointDir())
    first, second = context.new_run_dir(spark, "job"), context.new_run_dir(spark, "job")
    assert first.startswith(root + "/") and first != second
    assert not os.path.exists(first) and not os.path.exists(second)
