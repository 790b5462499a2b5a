"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows hash to leaves.  The leaves of each group, in order, form a tree of runs of
``ARITY`` nodes, and the groups' roots, in order, a tree above them.

Proofs are made for many leaves at a time.  An aligned block of leaves knows
every node below its own top, so all it lacks are the siblings on the one way
from there to the root.  It gets just these, once, derives the inner nodes that
its proofs share, and writes out each leaf's proof on its own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.common import stored
from logmill.llm.places import dealt_by_range, with_places

ARITY = 3
# Levels of the tree inside a block; a block has at most ARITY ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 8
STEP = "struct<before: string, after: string>"


def node_hash(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts' concatenation."""
    return F.sha2(F.concat(*parts), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, ``:`` and its text, or ``-`` for NULL."""
    text = lambda v: v.cast("string")
    return node_hash(*(F.coalesce(F.concat(F.octet_length(text(v)).cast("string"), F.lit(":"), text(v)), F.lit("-")) for v in values))


def _levels_above(level: list[str], height: int) -> list[list[str]]:
    """The given nodes and those of the ``height`` levels above them."""
    levels = [level]
    for _ in range(height):
        level = [hashlib.sha256("".join(level[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(level), ARITY)]
        levels.append(level)
    return levels


def _height(size: int) -> int:
    """Levels between the leaves and the root of a tree with ``size`` leaves."""
    height = 0
    while size > 1:
        size, height = -(-size // ARITY), height + 1
    return height


def _upper_nodes(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Every node from the blocks' tops to the groups' roots: ``named, grp, level, nth, size, hash``.

    ``level`` counts from the tops of the blocks and ``size`` is the number of nodes of the group there.
    """

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        height = min(block_levels, _height(block["size"][0].as_py()))
        node = _levels_above(block["leaf"].to_pylist(), height)[-1][0]
        return pa.table({**{c: block[c][:1] for c in ("named", "grp", "block", "size")}, "hash": pa.array([node])})

    tops = leaves.groupBy("named", "grp", "block").applyInArrow(top, "named boolean, grp string, block long, size long, hash string")
    blocks = F.ceil(F.col("size") / ARITY**block_levels).cast("long")
    level = stored(tops.select("named", "grp", F.lit(0).alias("level"), F.col("block").alias("nth"), blocks.alias("size"), "hash"), "merkle_nodes")
    nodes = level
    while not (below := level.where("size > 1")).isEmpty():
        run = F.sort_array(F.collect_list(F.struct("nth", "hash")))  # at most ARITY nodes
        merged = below.groupBy("named", "grp", "level", "size", F.expr(f"nth div {ARITY}").alias("run")).agg(run.alias("nodes"))
        level = stored(merged.select(
            "named", "grp", (F.col("level") + 1).alias("level"), F.col("run").alias("nth"), F.ceil(F.col("size") / ARITY).cast("long").alias("size"),
            F.sha2(F.array_join("nodes.hash", ""), 256).alias("hash"),
        ), "merkle_nodes")
        nodes = nodes.union(level)
    return nodes


def _missing_siblings(nodes: DataFrame) -> DataFrame:
    """What each block lacks for its proofs: ``named, grp, block, steps``, from its top to the group's root."""
    blocks = nodes.where("level = 0 and size > 1").select("named", "grp", F.col("nth").alias("block"))
    sizes = nodes.where("size > 1").select("named", "grp", "level").distinct()
    runs = nodes.where("size > 1").groupBy("named", "grp", "level", F.expr(f"nth div {ARITY}").alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("nth", "hash"))).alias("nodes")
    )
    way = blocks.join(sizes, ["named", "grp"]).withColumn("nth", F.floor(F.col("block") / F.pow(F.lit(ARITY), "level")).cast("long"))
    met = way.withColumn("run", F.expr(f"nth div {ARITY}")).join(runs, ["named", "grp", "level", "run"])
    side = lambda keep: F.array_join(F.filter("nodes", keep)["hash"], "")
    step = F.struct("level", side(lambda n: n["nth"] < F.col("nth")).alias("before"), side(lambda n: n["nth"] > F.col("nth")).alias("after"))
    steps = F.transform(F.sort_array(F.collect_list(step)), lambda s: F.struct(s["before"].alias("before"), s["after"].alias("after")))
    return met.groupBy("named", "grp", "block").agg(steps.alias("steps"))


def _ways(nodes: DataFrame) -> DataFrame:
    """:func:`_missing_siblings` for every block, with no steps where a block is the whole tree."""
    blocks = nodes.where("level = 0").select("named", "grp", F.col("nth").alias("block"))
    found = blocks.join(_missing_siblings(nodes), ["named", "grp", "block"], "left")
    return found.withColumn("steps", F.coalesce("steps", F.array().cast(f"array<{STEP}>")))


def _proofs(leaves: DataFrame, ways: DataFrame, block_levels: int) -> DataFrame:
    """Each leaf's proof below its block's top, followed by the ``steps`` of its block; further columns of ``ways`` are added."""
    keys = ("named", "grp", "block")
    own = [f for f in leaves.schema if f.name not in ("place", "size", "block")]
    given = [f for f in ways.schema if f.name not in (*keys, "steps")]

    def expand(block: pa.Table, way: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = _levels_above(block["leaf"].to_pylist(), min(block_levels, _height(block["size"][0].as_py())))[:-1]
        before, after, steps, at = [], [], [], np.arange(len(block))
        for level in levels:
            steps.append(len(before) + at)
            for i in range(len(level)):
                run = i - i % ARITY
                before.append("".join(level[run:i]))
                after.append("".join(level[i + 1 : run + ARITY]))
            at = at // ARITY
        for step in way["steps"][0].as_py():
            steps.append(np.full(len(block), len(before)))
            before.append(step["before"])
            after.append(step["after"])
        order = pa.array(np.stack(steps, axis=1).ravel() if steps else np.zeros(0, np.int64))
        chosen = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(order) for side in (before, after)], ["before", "after"])
        ends = pa.array(np.arange(len(block) + 1, dtype=np.int32) * len(steps), pa.int32())
        same = {f.name: pa.repeat(way[f.name][0], len(block)) for f in given}
        return pa.table({**{f.name: block[f.name] for f in own}, **same, "proof": pa.ListArray.from_arrays(ends, chosen)})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*own, *given])
    return leaves.groupBy(*keys).cogroup(ways.groupBy(*keys)).applyInArrow(expand, f"{schema}, proof array<{STEP}>")


def _placed(leaves: DataFrame, order: list[str], block_levels: int) -> DataFrame:
    """Leaves with their place in their group and their block."""
    keys = ["named", "grp"]
    placed = with_places(dealt_by_range(leaves, keys, order, "merkle_leaves"), keys, order)
    return stored(placed.withColumn("block", F.expr(f"place div {ARITY**block_levels}")), "merkle_places")


def manifest(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs of all rows against one root: ``id, grp, leaf, group_root, root, proof`` and any further columns.

    ``rows`` has ``id`` (long), ``grp`` (string) and ``leaf`` (see :func:`row_hash`).
    Groups are in the order of their names' bytes, NULL first, and their leaves
    in the order of ``id``, NULL first; equal ids follow the order of their
    leaves, and repeated rows are leaves each.  ``proof`` lists, from the leaf to
    the root, the hashes ``before`` and ``after`` a node in its run, as
    :func:`folded` takes them.  An empty table has no root and gives no rows.
    """
    rows = rows.withColumn("named", F.col("grp").isNotNull()).withColumn("grp", F.coalesce("grp", F.lit("")))
    leaves = _placed(rows, ["id", "leaf"], block_levels)
    nodes = _upper_nodes(leaves, block_levels)
    roots = nodes.where("size = 1").select("named", F.col("grp").alias("of"), F.col("hash").alias("leaf"))
    # The groups' roots are the leaves of one more tree, whose only group has no name.
    upper = roots.select(F.lit(False).alias("named"), F.lit("").alias("grp"), F.col("named").alias("of_named"), "of", "leaf")
    upper = _placed(upper, ["of_named", "of"], block_levels)
    upper_nodes = _upper_nodes(upper, block_levels)
    root = upper_nodes.where("size = 1").select("hash").first()
    above = _proofs(upper, _ways(upper_nodes), block_levels).select(
        F.col("of_named").alias("named"), F.col("of").alias("grp"), F.col("leaf").alias("group_root"), "proof"
    )
    ways = _ways(nodes).join(above, ["named", "grp"]).withColumn("steps", F.concat("steps", "proof")).drop("proof")
    named = F.when(F.col("named"), F.col("grp")).alias("grp")
    others = [c for c in rows.columns if c not in ("named", "grp")]
    return _proofs(leaves, ways, block_levels).select(named, *others, "group_root", F.lit(root["hash"] if root else None).alias("root"), "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: node_hash(step["before"], node, step["after"]))


def siblings(proof: Column) -> Column:
    """All hashes of a proof as one text, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
