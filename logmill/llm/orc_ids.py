"""Token ids of a corpus as ORC files in document order, and their offsets on reading.

ORC stores ids with integer run-length encoding in stripes that tasks read in
parallel.  Row indexes and Bloom filters on ``doc_id`` let a lookup of a few
documents skip the other stripes.  Files follow the order of ``doc_id``, so
their concatenation is the corpus as one long stream of ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.llm.tokens import encoder, id_lists, list_bytes

STORED = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
}
_BATCH_CHARS = 4_000_000


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> str:
    """Encode every whole text, append ``end_id`` and write the ids below ``path``.

    ``docs`` has ``doc_id`` and ``text``; NULL counts as empty, so such a
    document is stored as ``end_id`` alone.  Repeated rows are stored each;
    further columns are ignored.
    """

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        encode = encoder(tokenizer).encode
        doc_ids: list[int] = []
        ids: list[bytes] = []
        chars = 0

        def flush() -> pa.RecordBatch:
            nonlocal start, doc_ids, ids, chars
            n = np.array([len(x) // 4 for x in ids], np.int64)
            starts = start + np.cumsum(n) - n
            batch = pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), part, np.int32)), pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(n), id_lists(ids)],
                names=["part", "doc_id", "start_in_part", "n_tokens", "ids"],
            )
            start, doc_ids, ids, chars = start + int(n.sum()), [], [], 0
            return batch

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                some = batch.slice(at, 64)
                texts = some.column(1).to_pylist()
                doc_ids += some.column(0).to_pylist()
                ids += [encode(t or "") + end for t in texts]
                chars += sum(len(t or "") for t in texts)
                if chars > _BATCH_CHARS:
                    yield flush()
        if ids:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode_all, STORED).write.options(**ORC_OPTIONS).orc(path)
    return path


def read_token_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Stored documents as ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one.  With
    ``doc_ids`` only stripes that may hold those documents are read.
    """
    rows = spark.read.schema(STORED).orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(doc_ids))
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    # One row per written file, so the ids themselves need not be shuffled for this join.
    return rows.join(F.broadcast(starts), "part").select("doc_id", start, "n_tokens", "ids")


def with_checksum(df: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in df.columns if c != "ids"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = pa.array([zlib.crc32(b) for b in list_bytes(batch.column("ids"))], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), crc], names=[*kept, "ids_crc32"])

    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept)
    return df.mapInArrow(digest, f"{schema}, ids_crc32 long")
