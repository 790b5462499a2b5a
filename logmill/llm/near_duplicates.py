"""Groups of documents whose word shingles overlap: an exact Jaccard join at scale.

Two documents link when their shared shingles make up at least ``percent`` of
all their shingles.  The join proceeds in three steps, none of which drops a link:

1. *Candidates.*  Shingles are ordered from rare to frequent over the whole
   corpus.  Linked documents must share one of the first few in that order,
   and most shingles of a text are found nowhere else, so few documents keep
   any key at all.  Very frequent shingles, such as a widespread notice, come
   last in the order and are never a key of a document that only quotes them.
2. *Tiles.*  Documents connected through keys meet in one tile; a large
   connected set is cut into bands of similar size, and bands into blocks, and
   each pair of blocks that sizes allow becomes a tile of bounded memory.
3. *Verification.*  Bit counts of hashed bitmaps bound each overlap from above;
   pairs that pass are intersected exactly as sorted arrays.  Pairs already
   known to be connected need no test.

Documents with equal shingle sets are one node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.common import stored
from logmill.llm.components import connected_components
from logmill.llm.shingles import mix, shingle_sets

# Shingles gathered before a chunk is handed on; a chunk numbers its documents in 16 bits.
_CHUNK_SHINGLES, _CHUNK_DOCS = 1_000_000, 65_000
# Shingles of all documents in a block of a tile.
_BLOCK_SHINGLES = 4_000_000
# Shingles that comparing a document with a block is worth besides its own: short texts fill a block too.
_DOCUMENT_COST = 100
_MOST_BITS = 2048


def _needed(n: np.ndarray | int, percent: int):
    """Least overlap that a set of ``n`` shingles has with any set it links to."""
    return (percent * n + 99) // 100


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    ids, sets, total = [], [], 0
    for batch in batches:
        for doc_id, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width)):
            ids.append(doc_id)
            sets.append(s)
            total += len(s)
            if total > _CHUNK_SHINGLES or len(ids) >= _CHUNK_DOCS:
                yield ids, sets
                ids, sets, total = [], [], 0
    if ids:
        yield ids, sets


def _digest(s: np.ndarray) -> int:
    return int(mix(s).sum().astype(np.int64)) if len(s) else 0


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted shingles held by over one in 500 documents; their number is bounded by that share."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _chunks(batches, width):
            different = {(_digest(s), len(s)): s for s in sets}
            values, n = np.unique(np.concatenate(list(different.values())), return_counts=True)
            often = n >= 8
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(n[often])], names=["s", "n"])

    least = max(100, docs.count() // 500)
    found = docs.select("doc_id", "text").mapInArrow(local, "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r["s"] for r in found.where(F.col("n") >= least).select("s").collect()], np.int64).view(np.uint64))


def candidate_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document ``doc_id, n_shingles, digest, keys``.

    ``keys`` are the shared shingles among the first in the order from rare to
    frequent; only one document of each chunk's equal ones has them, the one
    with the smallest ``doc_id``.
    """
    frequent = frequent_shingles(docs, width)
    buckets = 1 << max(6, math.ceil(math.log2(max(1, docs.count()) / 4000)))
    shift = np.uint64(64 - int(math.log2(buckets)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, (ids, sets) in enumerate(_chunks(batches, width)):
            chunk = part << 24 | number
            n = np.array([len(s) for s in sets], np.int64)
            digest = np.array([_digest(s) for s in sets], np.int64)
            emitter: dict[tuple[int, int], int] = {}
            for i in range(len(ids)):
                best = emitter.setdefault((digest[i], n[i]), i)
                if ids[i] < ids[best]:
                    emitter[digest[i], n[i]] = i
            owners = np.array(sorted(i for i in emitter.values() if n[i]), np.int64)
            every = np.concatenate([sets[i] for i in owners]) if len(owners) else np.zeros(0, np.uint64)
            owner = np.repeat(owners, n[owners]).astype(np.uint16)
            at = np.minimum(np.searchsorted(frequent, every), max(0, len(frequent) - 1))
            hot = frequent[at] == every if len(frequent) else np.zeros(len(every), bool)
            head = [ids, n, digest, np.isin(np.arange(len(ids)), owners)]
            blob = b"".join(np.asarray(x, np.int64).tobytes() for x in head)
            rows = [(-1 - chunk, chunk, every[hot].tobytes(), owner[hot].tobytes(), blob)]
            every, owner = every[~hot], owner[~hot]
            order = np.argsort(every)
            every, owner = every[order], owner[order]
            edges = np.searchsorted(every >> shift, np.arange(buckets + 1, dtype=np.uint64))
            low = every.astype(np.uint32)
            rows += [(b, chunk, low[x:y].tobytes(), owner[x:y].tobytes(), None)
                     for b, (x, y) in enumerate(zip(edges[:-1], edges[1:])) if y > x]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                names=["bucket", "chunk", "shingles", "owners", "head"],
            )

    def answer(group: pa.Table) -> pa.Table:
        """Send each chunk those of its shingles that other chunks or documents hold too, with their frequency."""
        bucket = group.column("bucket")[0].as_py()
        if bucket < 0:
            return group.append_column("counts", pa.nulls(len(group), pa.binary()))
        chunks = group.column("chunk").to_numpy()
        parts = [np.frombuffer(x.as_py(), np.uint32) for x in group.column("shingles")]
        low = np.concatenate(parts)
        owner = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in group.column("owners")])
        source = np.repeat(np.arange(len(parts), dtype=np.uint32), [len(p) for p in parts])
        order = np.argsort(low, kind="stable")
        low = low[order]
        starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        count = np.diff(np.append(starts, len(low)))
        count = np.repeat(count, count).astype(np.uint32)
        shared = count > 1
        low, count, order = low[shared], count[shared], order[shared]
        source, owner = source[order], owner[order]
        by = np.argsort(source, kind="stable")
        ends = np.searchsorted(source[by], np.arange(len(parts) + 1))
        rows = [(bucket, int(chunks[k]), low[by[x:y]].tobytes(), owner[by[x:y]].tobytes(), None, count[by[x:y]].tobytes())
                for k, (x, y) in enumerate(zip(ends[:-1], ends[1:])) if y > x]
        names = ["bucket", "chunk", "shingles", "owners", "head", "counts"]
        kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)

    def keys(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        head = next(r for r in rows if r["head"] is not None)
        ids, n, digest, owns = np.frombuffer(head["head"], np.int64).reshape(4, -1)
        rest = [r for r in rows if r["head"] is None]
        join = lambda name, kind, some: np.concatenate([np.frombuffer(r[name], kind) for r in some] or [np.zeros(0, kind)])
        owner = join("owners", np.uint16, [*rest, head]).astype(np.int64)
        low = join("shingles", np.uint32, rest).astype(np.uint64)
        bucket = np.repeat(np.array([r["bucket"] for r in rest], np.uint64), [len(r["shingles"]) // 4 for r in rest])
        hot = np.frombuffer(head["shingles"], np.uint64)
        key = np.concatenate([bucket << np.uint64(32) | low, hot])
        count = np.concatenate([join("counts", np.uint32, rest).astype(np.int64), np.full(len(hot), 1 << 40)])
        shared = np.bincount(owner, minlength=len(ids))
        wanted = np.where(owns > 0, n - _needed(n, percent) + 1 - (n - shared), 0)
        order = np.lexsort((key, count, owner))
        owner, key = owner[order], key[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        chosen = place < wanted[owner]
        ends = np.searchsorted(owner[chosen], np.arange(len(ids) + 1)).astype(np.int32)
        return pa.table({
            "doc_id": pa.array(ids), "n_shingles": pa.array(n), "digest": pa.array(digest),
            "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(key[chosen].view(np.int64))),
        })

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "bucket long, chunk long, shingles binary, owners binary, head binary")
    answered = dealt.groupBy("bucket").applyInArrow(
        answer, "bucket long, chunk long, shingles binary, owners binary, head binary, counts binary"
    )
    return answered.groupBy("chunk").applyInArrow(keys, "doc_id long, n_shingles long, digest long, keys array<long>")


def _bitmaps(sets: list[np.ndarray], width: int) -> np.ndarray:
    """The shingles of each set hashed to ``width`` bits."""
    bits = np.zeros((len(sets), width // 8), np.uint8)
    for row, s in zip(bits, sets):
        on = np.zeros(width, np.uint8)
        on[(s % np.uint64(width)).astype(np.int64)] = 1
        row[:] = np.packbits(on)
    return bits.view(np.uint64)


def _most_shared(bits: np.ndarray, n: np.ndarray, i: int, others: np.ndarray | slice) -> np.ndarray:
    """The most shingles that set ``i`` can share with each of the others."""
    only_i = np.bitwise_count(bits[i] & ~bits[others]).sum(axis=1, dtype=np.int64)
    only_other = np.bitwise_count(bits[others] & ~bits[i]).sum(axis=1, dtype=np.int64)
    return np.minimum(n[i] - only_i, n[others] - only_other)


def verified_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among the documents of a tile, as many as connect all that are connected there."""
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    nodes, sets, n = nodes[order], [sets[i] for i in order], n[order]
    # Short bitmaps rule out most pairs of short texts, long ones nearly all of the rest.
    width = min(_MOST_BITS, max(64, 1 << (8 * int(n.mean())).bit_length()))
    short, long = _bitmaps(sets, width), _bitmaps(sets, _MOST_BITS)
    group = np.arange(len(nodes))
    links = []
    for i in range(1, len(nodes)):
        first = int(np.searchsorted(n, _needed(int(n[i]), percent)))
        if first >= i:
            continue
        least = -(-percent * (n[first:i] + n[i]) // (100 + percent))  # overlap that makes a link
        near = first + np.flatnonzero(_most_shared(short, n, i, slice(first, i)) >= least)
        spare = _most_shared(long, n, i, near) - least[near - first]
        likely = np.flatnonzero(spare >= 0)
        for k in near[likely[np.argsort(-spare[likely], kind="stable")]]:
            if group[k] != group[i] and len(np.intersect1d(sets[i], sets[k], assume_unique=True)) >= least[k - first]:
                links.append((int(nodes[i]), int(nodes[k])))
                group[group == group[i]] = group[k]
    return links


def _tiles(nodes: DataFrame, percent: int) -> DataFrame:
    """Give each node (``node, component, n_shingles``) the tiles it takes part in: ``node, tile``."""
    cost = F.col("n_shingles") + _DOCUMENT_COST
    weight = nodes.groupBy("component").agg(F.sum(cost).alias("weight"))
    nodes = nodes.join(weight, "component")
    small = nodes.where(F.col("weight") <= _BLOCK_SHINGLES)
    band = F.floor(F.log("n_shingles") / math.log(100 / percent)).alias("band")
    large = nodes.where(F.col("weight") > _BLOCK_SHINGLES).select("node", "component", "n_shingles", band)
    blocks = large.groupBy("component", "band").agg(F.ceil(F.sum(cost) / _BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = large.join(blocks, ["component", "band"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # Linked documents lie in the same band or in neighbouring ones.
    beside = blocks.select("component", "band", F.col("blocks").alias("others"))
    pairs = []
    for step in (-1, 0, 1):
        other = beside.withColumn("band", F.col("band") - step)
        met = own.join(other, ["component", "band"]).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        mine, theirs = F.struct("band", "block"), F.struct((F.col("band") + step).alias("band"), F.col("other").cast("long").alias("block"))
        tile = F.struct("component", F.least(mine, theirs).alias("low"), F.greatest(mine, theirs).alias("high"))
        pairs.append(met.select("node", F.to_json(tile).alias("tile")))
    return small.select("node", F.col("component").cast("string").alias("tile")).union(pairs[0]).union(pairs[1]).union(pairs[2])


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its group of near duplicates: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own when it has none.  A NULL text or one without words has no
    shingles and links with nothing.  Rows that share a ``doc_id`` are one
    document, linked with all that any of their texts links with; rows without
    one link with nothing and have no ``component_id``.  An empty table gives
    no rows.
    """
    nameless = docs.where("doc_id is null")
    docs = docs.where("doc_id is not null")
    found = stored(candidate_keys(docs, width, percent), "shingle_keys")
    classes = found.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("node"))
    classed = found.select("doc_id", "n_shingles", "digest").join(classes, ["digest", "n_shingles"], "left")
    least = F.min("node").over(Window.partitionBy("doc_id"))
    same_id = classed.select(F.col("node").alias("a"), least.alias("b")).where("a != b")
    keyed = found.where(F.size("keys") > 0).join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    keys = stored(keyed.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key")), "node_keys")
    first = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    connected = connected_components(keys.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))
    sized = connected.join(found.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    tiles = _tiles(stored(sized, "candidates"), percent).groupBy("node").agg(F.collect_set("tile").alias("tiles"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("tiles"), pa.array(values, pa.binary())], names=["node", "tiles", "shingles"]
            )

    def verify(group: pa.Table) -> pa.Table:
        values = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("shingles")]
        links = verified_links(group.column("node").to_numpy(), values, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    texts = docs.select("doc_id", "text").join(tiles.withColumnRenamed("node", "doc_id"), "doc_id")
    members = texts.mapInArrow(sets, "node long, tiles array<string>, shingles binary")
    links = members.select("node", "shingles", F.explode("tiles").alias("tile")).groupBy("tile").applyInArrow(verify, "a long, b long")
    groups = connected_components(links.union(same_id))
    component = F.coalesce("component", "node", "doc_id").alias("component_id")
    named = classed.join(groups, "node", "left").select("doc_id", "n_shingles", component)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pa.array([len(s) for s in shingle_sets(batch.column("text"), width)], pa.int64())
            nobody = pa.nulls(len(n), pa.int64())
            yield pa.RecordBatch.from_arrays([nobody, n, nobody], names=["doc_id", "n_shingles", "component_id"])

    return named.union(nameless.select("text").mapInArrow(sizes, "doc_id long, n_shingles long, component_id long"))
