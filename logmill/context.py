"""Where jobs keep the tables, exports and stream progress they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
so that written tables and streaming checkpoints outlive any one executor.  A
session without that setting can name one with ``SparkContext.setCheckpointDir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared working folder of this session, without a trailing slash."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared root for one run."""
    return f"{shared_root(spark)}/logmill/{name}/{uuid.uuid4().hex}"
