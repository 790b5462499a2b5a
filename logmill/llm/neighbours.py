"""Nearest neighbours by inner product with vantage-point trees, one per shard.

One more coordinate makes all vectors equally long, and then the largest inner
product is the smallest distance, to which the triangle inequality applies: a
branch whose nearest possible point is farther than the neighbours already
found is skipped.  ``factor`` stretches that bound; above 1 more is skipped and
neighbours may be missed, at 1 the search is exact.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.common import stored

_LEAF = 128


def build_tree(ids: np.ndarray, vectors: np.ndarray, longest: float) -> dict[str, np.ndarray]:
    """Arrange vectors so that every branch is a range of rows.

    ``nodes`` has a row per branch: first and last row, radius, and the numbers
    of the near and the far half (0 for a leaf).  A branch's first row is its
    vantage point.
    """
    extra = np.sqrt(np.maximum(0.0, longest**2 - np.einsum("nd,nd->n", vectors, vectors)))
    points = np.column_stack([vectors, extra])
    order = np.arange(len(ids))
    nodes: list[list[float]] = [[0, len(ids), 0.0, 0, 0]]
    for node in nodes:  # grows while it is walked
        a, b = int(node[0]), int(node[1])
        if b - a <= _LEAF:
            continue
        rest = order[a + 1 : b]
        far = np.sqrt(np.square(points[rest] - points[order[a]]).sum(axis=1))
        half = len(rest) // 2
        by = np.argpartition(far, half)
        order[a + 1 : b] = rest[by]
        node[2:] = [float(far[by[half]]), len(nodes), len(nodes) + 1]
        nodes += [[a + 1, a + 1 + half, 0.0, 0, 0], [a + 1 + half, b, 0.0, 0, 0]]
    return {"ids": ids[order], "points": points[order], "nodes": np.array(nodes)}


class _Nearest:
    """The best ``k`` rows found so far for each query, equal scores by smaller id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(queries), k), -np.inf)

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        # einsum adds in the same order for every pair, so equal vectors score equally.
        scores = np.einsum("qd,nd->qn", self.queries[active], vectors)
        better = (scores >= self.scores[active, -1:]).any(axis=1)
        active, scores = active[better], scores[better]
        if len(active):
            scores = np.hstack([self.scores[active], scores])
            every = np.hstack([self.ids[active], np.broadcast_to(ids, (len(active), len(ids)))])
            best = np.lexsort((every, -scores), axis=1)[:, : self.k]
            self.scores[active] = np.take_along_axis(scores, best, 1)
            self.ids[active] = np.take_along_axis(every, best, 1)


def search_tree(tree: dict[str, np.ndarray], queries: np.ndarray, k: int, longest: float, factor: float) -> _Nearest:
    """The ``k`` rows of a tree with the largest inner products with each query."""
    ids, points, nodes = tree["ids"], tree["points"], tree["nodes"]
    found = _Nearest(queries, k)
    square = np.einsum("qd,qd->q", queries, queries) + longest**2
    todo = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
    while todo:
        node, active, least = todo.pop()
        farthest = np.sqrt(np.maximum(0.0, square[active] - 2 * found.scores[active, -1]))
        active = active[factor * least - 1e-6 * (1 + least) <= farthest]
        if not len(active):
            continue
        a, b, radius, near, far = nodes[node]
        a, b = int(a), int(b)
        if not near:
            found.offer(active, ids[a:b], points[a:b, :-1])
            continue
        found.offer(active, ids[a : a + 1], points[a : a + 1, :-1])
        away = np.sqrt(np.maximum(0.0, square[active] - 2 * np.einsum("qd,d->q", queries[active], points[a, :-1])))
        inside = away <= radius
        # Last in, first out: each query enters the half it lies in first.
        for chosen in (inside, ~inside):
            mine, off = active[chosen], away[chosen]
            own, other = (near, far) if chosen is inside else (far, near)
            todo.append((int(other), mine, np.abs(off - radius)))
            todo.append((int(own), mine, np.zeros(len(mine))))
    return found


def _usable(vectors: DataFrame) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", v.alias("v")).where("v is not null and vec_id is not null")
    return rows.where(F.forall("v", finite) & F.exists("v", lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, shard_rows: int = 16_384, query_rows: int = 4_096
) -> DataFrame:
    """For each query its ``k`` nearest rows of ``vectors`` by inner product, itself excluded.

    Both frames have ``vec_id`` and ``embedding``.  Returns ``query_id,
    rank, vec_id, score``, nearest first and ties to the smaller ``vec_id``.
    Vectors that are NULL, zero or hold a NULL or a non-finite number take no
    part, nor do those without a ``vec_id``; vectors of different lengths never
    meet.  Rows that repeat a ``vec_id`` count once, with the least vector.
    """
    rows = _usable(vectors)
    n, longest = rows.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()
    longest = float(longest or 0.0) ** 0.5
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-queries.count() // query_rows))
    place = lambda number: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        flat = column.combine_chunks()
        return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)

    def once(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, v = group.column("vec_id").to_numpy(), matrix(group.column("v"))
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*v.T[::-1], ids))
            first = np.append(True, np.diff(ids[order]) != 0)
            ids, v = ids[order][first], v[order][first]
        return ids, v

    def build(group: pa.Table) -> pa.Table:
        out = io.BytesIO()
        np.savez(out, **build_tree(*once(group), longest))
        return pa.table({"size": group.column("size")[:1], "shard": group.column("shard")[:1], "tree": pa.array([out.getvalue()], pa.binary())})

    def search(trees: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(trees) or not len(wanted):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids, queries_there = once(wanted)
        tree = dict(np.load(io.BytesIO(trees.column("tree")[0].as_py())))
        found = search_tree(tree, queries_there, k + 1, longest, factor)  # one more, for the query itself
        real = np.isfinite(found.scores) & (found.ids != query_ids[:, None])
        return pa.table({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": found.ids[real], "score": found.scores[real]})

    sized = rows.withColumn("size", F.size("v"))
    index = stored(sized.withColumn("shard", place(shards)).groupBy("size", "shard").applyInArrow(build, "size int, shard int, tree binary"), "trees")
    number = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = _usable(queries).withColumns({"size": F.size("v"), "block": place(blocks)}).withColumn("shard", number(shards))
    searched = index.withColumn("block", number(blocks)).groupBy("size", "shard", "block").cogroup(
        asked.groupBy("size", "shard", "block")
    ).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return searched.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
