"""Web archives in WARC format with a two-level capture index.

Every page becomes a record of its own gzip member, so a record can be read by
its byte range alone.  The index lists captures by URL key with the host
reversed, which keeps a site together, in compressed blocks; a sparse
directory holds only the first key of each block.  A lookup searches the
shards' first keys, then one shard's directory, then reads a single block and
a single record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.common import stored

CAPTURES = "url_key string, page_id long, file string, offset long, length long"
BLOCK_LINES = 256
# Stored bytes of records that one task looks up, if all are wanted.
READ_BYTES = 64 << 20
# Stands for a missing page_id in records and index; below every real one.
_NO_ID = -(1 << 63)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sortable key of a URL: reversed host, then path and query; ``-`` for NULL."""
    if url is None:
        return "-"
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, original: int, date: str) -> bytes:
    revisit = original != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url else []), f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_REVISIT}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict:
    """Type, ids, digest, payload and full payload size of one stored record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    number = lambda name: int(re.search(r"-?\d+", fields[name])[0]) if name in fields else None
    return {
        "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _page_id() -> Column:
    return F.coalesce("page_id", F.lit(_NO_ID)).alias("page_id")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into WARC files below ``path``; returns where each record lies.

    ``pages`` has unique ``page_id``, ``url`` and ``html``; NULL html is an
    empty payload and other columns are ignored.  Of pages with equal payloads
    of at least ``least_bytes`` bytes, the one with the largest ``page_id`` is
    stored and the others refer to it.  Pages without a ``page_id`` are archived
    too; of rows that repeat ``page_id`` and ``url`` a lookup finds one.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(_page_id(), "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("sha1"))
    latest = pages.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    latest = latest.where("n > 1").drop("n")  # a lone payload is its own original

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, at = None, f"{path}/{uuid.uuid4().hex}.warc.gz", 0
        store, where = fs.FileSystem.from_uri(path)
        for batch in batches:
            rows = []
            for r in (r for i in range(0, batch.num_rows, 64) for r in batch.slice(i, 64).to_pylist()):
                payload = r["html"].encode("utf-8", "surrogatepass")
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                original = r["original"] if r["original"] is not None and len(payload) >= least_bytes else r["page_id"]
                record = _record(r["page_id"], r["url"], payload, digest, original, date)
                if out is None:
                    store.create_dir(where, recursive=True)
                    out = store.open_output_stream(f"{where}/{name.rpartition('/')[2]}", compression=None)
                out.write(record)
                rows.append((url_key(r["url"]), r["page_id"], name, at, len(record)))
                at += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["url_key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return stored(pages.join(latest, "sha1", "left").drop("sha1").mapInArrow(write, CAPTURES), "captures")


def write_index(captures: DataFrame, path: str) -> DataFrame:
    """Write the capture index below ``path``; returns its shards: ``first_key, first_id, shard, n_bytes``.

    ``n_bytes`` is the stored size of the records that the shard lists.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = fs.FileSystem.from_uri(path)
        name, directory, lines, at, out = uuid.uuid4().hex, [], [], 0, None
        n_bytes = 0

        def flush() -> None:
            nonlocal at, lines
            block = zlib.compress(json.dumps(lines).encode())
            out.write(block)
            directory.append([lines[0][0], lines[0][1], at, len(block)])
            at, lines = at + len(block), []

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(where, recursive=True)
                    out = store.open_output_stream(f"{where}/{name}.blocks")
                lines.append(row)
                n_bytes += row[-1]
                if len(lines) == BLOCK_LINES:
                    flush()
        if out is not None:
            if lines:
                flush()
            out.close()
            with store.open_output_stream(f"{where}/{name}.directory") as f:
                f.write(zlib.compress(json.dumps(directory).encode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([directory[0][0]]), pa.array([directory[0][1]], pa.int64()), pa.array([f"{path}/{name}"]), pa.array([n_bytes], pa.int64())],
                names=["first_key", "first_id", "shard", "n_bytes"],
            )

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return stored(ordered.mapInArrow(write, "first_key string, first_id long, shard string, n_bytes long"), "shards")


class _Ranges:
    """Byte ranges of files, keeping the file read last open."""

    def __init__(self) -> None:
        self.name, self.file = "", None

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        if name != self.name:
            store, where = fs.FileSystem.from_uri(name)
            self.name, self.file = name, store.open_input_file(where)
        self.file.seek(offset)
        return self.file.read(length)


def find_captures(spark: SparkSession, shards: DataFrame, wanted: DataFrame) -> DataFrame:
    """Look up pages in the index and read their records.

    ``wanted`` has ``page_id`` and ``url``.  Returns ``page_id, record_type,
    refers_to, payload_digest, payload_bytes, payload``; the payload of a
    revisit is NULL.  Pages that were never archived are left out.
    """
    listed = shards.orderBy("first_key", "first_id").collect()  # one row per shard file
    tops = [(r.first_key, r.first_id, r.shard) for r in listed]
    # Keys are small beside the records they lead to, so the records decide how many tasks read.
    tasks = max(spark.sparkContext.defaultParallelism, sum(r.n_bytes for r in listed) // READ_BYTES)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [url_key(u) for u in batch.column(1).to_pylist()]
            places = [bisect_right(tops, (k, i, "\U0010ffff")) - 1 for k, i in zip(keys, batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(keys, pa.string()), batch.column(0)], names=["nth", "url_key", "page_id"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, archive = _Ranges(), {}
        shard = directory = block_at = None
        lines: dict = {}
        for batch in batches:
            found = []
            for nth, key, page_id in zip(*(c.to_pylist() for c in batch.columns)):
                if nth != shard:
                    shard, block_at = nth, None
                    directory = json.loads(zlib.decompress(index.read(f"{tops[nth][2]}.directory")))
                _, _, offset, length = directory[max(0, bisect_right(directory, [key, page_id, 1 << 62]) - 1)]
                if offset != block_at:
                    block_at = offset
                    block = json.loads(zlib.decompress(index.read(f"{tops[nth][2]}.blocks", offset, length)))
                    lines = {(k, i): at for k, i, *at in block}
                if (key, page_id) in lines:
                    name, at, size = lines[key, page_id]
                    if len(archive) > 64:
                        archive.clear()
                    found.append(parse_record(archive.setdefault(name, _Ranges()).read(name, at, size)))
                    if len(found) == 256:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema({
        "page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string(),
        "payload_bytes": pa.int64(), "payload": pa.binary(),
    })
    located = wanted.select(_page_id(), "url").mapInArrow(locate, "nth int, url_key string, page_id long").where("nth >= 0")
    found = located.repartitionByRange(tasks, "nth", "url_key", "page_id").sortWithinPartitions("nth", "url_key", "page_id").mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    )
    return found.withColumn("page_id", F.nullif("page_id", F.lit(_NO_ID)))
