"""Snapshots of running results: one folder per micro-batch, read once it is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Newest snapshots that a running stream keeps, so that readers can finish with one just replaced.
KEPT = 3


def _folder(snapshot_dir: str, epoch_id: int) -> str:
    return f"{snapshot_dir.rstrip('/')}/batch-{epoch_id:012d}"


def _complete(spark: SparkSession, snapshot_dir: str) -> list[str]:
    """Folders of finished snapshots, oldest first; Spark marks a finished write with ``_SUCCESS``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{snapshot_dir.rstrip('/')}/batch-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(pattern) or [])


class SnapshotWriter:
    """Publishes the snapshots of one running stream and removes those of its own that are out of date.

    What earlier runs left stays until its owner removes it.
    """

    def __init__(self, snapshot_dir: str):
        self.snapshot_dir = snapshot_dir
        self.written: list[str] = []

    def publish(self, df: DataFrame, epoch_id: int) -> None:
        """Write the snapshot of a micro-batch; one that is complete already stays as it is."""
        spark, folder = df.sparkSession, _folder(self.snapshot_dir, epoch_id)
        if not any(path.endswith(folder.rpartition("/")[2]) for path in _complete(spark, self.snapshot_dir)):
            df.write.mode("overwrite").parquet(folder)
            self.written.append(folder)
        while len(self.written) > KEPT:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


def newest_snapshot(spark: SparkSession, snapshot_dir: str, before: int | None = None) -> str | None:
    """Folder of the newest complete snapshot, or of the newest one of an earlier batch than ``before``."""
    limit = None if before is None else _folder("", before)
    found = [p for p in _complete(spark, snapshot_dir) if limit is None or f"/{p.rpartition('/')[2]}" < limit]
    return found[-1] if found else None


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The newest complete snapshot."""
    newest = newest_snapshot(spark, snapshot_dir)
    if newest is None:
        raise FileNotFoundError(f"no complete snapshot in {snapshot_dir}")
    return spark.read.parquet(newest)
