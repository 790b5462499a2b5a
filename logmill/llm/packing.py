"""Pack tokenized documents into training sequences of fixed capacity.

Packing works on lengths, not on documents: the number of pieces of each
length is a table of at most ``capacity`` rows whatever the corpus size.  The
driver plans over that table only.  For each length, longest first, the gap it
leaves is looked up in an index of single lengths, of sums of two and of sums
of three, and such exact complements are consumed as often as all their
members are available.  What finds no exact complement is filled best-fit,
the longest piece that fits first.  Every step uses up a length, so the plan
stays small too; tasks then look up the place of their pieces in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.common import stored
from logmill.llm.tokens import encoder, id_lists

PIECES = "doc_id long, piece int, start long, length int, ids array<int>, ids_crc32 long, part int, rank long"
# Characters of text encoded before a batch of pieces is handed on.
_BATCH_CHARS = 4_000_000


class ComplementIndex:
    """Which available lengths, alone or in twos and threes, add up to a given sum."""

    def __init__(self, counts: np.ndarray):
        self.left = counts  # pieces left of each length; shared with the planner
        self.size = len(counts)
        lengths = np.flatnonzero(counts)
        self.pair = np.zeros(self.size, bool)  # sums that two available lengths may still reach
        for a in lengths:
            b = a + lengths[lengths <= self.size - 1 - a]
            self.pair[b] = True

    def two(self, total: int, besides: tuple[int, ...] = ()) -> tuple[int, ...] | None:
        """Two lengths adding up to ``total`` while the lengths in ``besides`` are taken too."""
        if total < 2 or not self.pair[total]:
            return None
        small = 1 + np.flatnonzero((self.left[1 : total // 2 + 1] > 0) & (self.left[total - 1 : (total - 1) // 2 : -1] > 0))
        for x in small[::-1][: len(besides) + 2]:  # each length in `besides` can spoil one of them, a double another
            if self.fits((int(total - x), int(x), *besides)):
                return int(total - x), int(x)
        if not len(small):
            self.pair[total] = False  # counts only fall, so this sum is gone for good
        return None

    def fits(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[x] >= lengths.count(x) for x in lengths)

    def find(self, gap: int, first: int) -> tuple[int, ...] | None:
        if self.left[gap] >= 1 + (gap == first):
            return (gap,)
        if found := self.two(gap, (first,)):
            return found
        thirds = np.flatnonzero(self.left[: gap - 1])[::-1]
        for x in thirds[self.pair[gap - thirds]]:
            if found := self.two(gap - int(x), (int(x), first)):
                return int(x), *found
        return None


def plan_sequences(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go.

    ``counts[n]`` is the number of pieces of length ``n``.  A row of the plan
    says: of the pieces of ``length``, those ranked from ``first_rank`` on go to
    the sequences from ``first_sequence`` on, ``each`` per sequence, the first
    of them at ``offset``.  A row lasts until the next row of its length.
    """
    left = counts.astype(np.int64).copy()
    index = ComplementIndex(left)
    used = np.zeros_like(left)
    rows: list[tuple[int, int, int, int, int]] = []
    sequence = 0

    def place(members: dict[int, int]) -> None:
        nonlocal sequence
        times = min(int(left[x]) // n for x, n in members.items())
        offset = 0
        for x, n in members.items():
            rows.append((x, int(used[x]), n, sequence, offset))
            used[x] += n * times
            left[x] -= n * times
            offset += n * x
        sequence += times

    for length in range(len(left) - 1, 0, -1):
        while left[length]:
            gap = capacity - length
            exact = index.find(gap, length) if gap else ()
            members = {length: 1}
            if exact is not None:
                for x in exact:
                    members[x] = members.get(x, 0) + 1
            else:
                while gap > 0:
                    free = np.flatnonzero(left[: gap + 1])
                    free = [x for x in free[::-1][: len(members) + 1] if left[x] > members.get(int(x), 0)]
                    if not free:
                        break
                    x = int(free[0])
                    n = min(gap // x, int(left[x]) - members.get(x, 0))
                    members[x] = members.get(x, 0) + n
                    gap -= n * x
            place(members)
    names = ("length", "first_rank", "each", "first_sequence", "offset")
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(names, table.T))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize whole texts and cut only those longer than ``capacity``.

    ``docs`` has ``doc_id`` and ``text`` (NULL counts as empty); further columns
    are ignored.  Returns ``doc_id, piece, start, length, ids, ids_crc32`` (the
    checksum of the ids as little-endian 32-bit integers) and the piece's place
    among the equally long ones of its partition (``part, rank``).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        try:
            yield from cut_with(words.encode, batches)
        finally:
            words.forget()

    def cut_with(encode: Callable[[str], bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        rows: list[tuple] = []
        chars = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                some = batch.slice(at, 64)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    ids = encode(text or "") + end
                    chars += len(text or "")
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        cut_ids = ids[4 * start : 4 * (start + capacity)]
                        n = len(cut_ids) // 4
                        rows.append((doc_id, piece, start, n, cut_ids, int(seen[n])))
                        seen[n] += 1
                if chars > _BATCH_CHARS:
                    yield pieces_batch(rows, part)
                    rows, chars = [], 0
        if rows:
            yield pieces_batch(rows, part)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pieces_batch(rows: list[tuple], part: int) -> pa.RecordBatch:
    doc_id, piece, start, length, ids, rank = zip(*rows)
    return pa.record_batch({
        "doc_id": pa.array(doc_id, pa.int64()), "piece": pa.array(piece, pa.int32()),
        "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int32()), "ids": id_lists(ids),
        "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
        "part": pa.array([part] * len(rows), pa.int32()), "rank": pa.array(rank, pa.int64()),
    })


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces and drop ``part`` and ``rank``.

    ``pieces`` must be stored, so that ``part`` and ``rank`` stay as written.
    Other columns pass through.  Each sequence holds at most ``capacity``
    tokens without gaps from offset 0 on.
    """
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    by_length = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        by_length[row["length"]] = row["n"]
    plan = plan_sequences(by_length, capacity)
    stride = int(by_length.max(initial=0)) + 1
    keys = plan["length"] * stride + plan["first_rank"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("rank").to_numpy()
            row = np.searchsorted(keys, length * stride + rank, "right") - 1
            since, each = rank - plan["first_rank"][row], plan["each"][row]
            kept = [n for n in batch.schema.names if n not in ("part", "rank")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(plan["first_sequence"][row] + since // each),
                 pa.array(plan["offset"][row] + since % each * length)],
                names=[*kept, "sequence_id", "offset"],
            )

    # Stored, so that Spark knows its size and need not shuffle the ids to join a small table.
    ranked = pieces.join(stored(ranks, "piece_ranks"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name not in ("part", "rank")]
    return ranked.mapInArrow(look_up, ", ".join([*kept, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack every document of ``docs`` into as few sequences of ``capacity`` tokens as the lengths allow.

    Returns a row per piece: ``doc_id, piece, start, length, ids, ids_crc32,
    sequence_id, offset``.  A NULL or empty text is one piece holding only ``end_id``;
    repeated rows are packed each for itself; an empty table gives no rows.
    """
    return assign_sequences(stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)
