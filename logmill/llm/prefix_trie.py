"""A trie over the beginnings of conversations, some of which borrow their head from another.

No rebuilt conversation is ever written out.  Every turn is reduced to a digest
that refers to it, and the fingerprint of a sequence combines one hash per
(depth, turn) by exclusive or.  Parts combine the same way, so the fingerprint
of any beginning of a rebuilt conversation is that of the borrowed head combined
with that of its own turns after it.  Equal fingerprints form a node; a node
is confirmed by comparing the digests of its members' last turns and their
fingerprints one turn earlier, which by induction compares whole sequences.

Sums over subtrees need no pass per level.  A node belongs to its smallest
member; that conversation also owns all nodes further down its own path.  So a
node's subtree consists of what its owner owns from there on, and of everything
that its other members own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.common import stored, word_count
from logmill.llm.places import dealt_by_range, place_in_slot, slots

NODE = ["depth", "f1", "f2"]
# Depths per slot when sums run along a conversation, and ids per row of a node's list of ends.
_DEPTHS, _IDS = 4096, 512


def _mark(depth: Column, turn: Column) -> list[Column]:
    """Two independent 64-bit hashes of a turn at a depth."""
    return [F.xxhash64(depth, turn), F.xxhash64(turn, depth, F.lit("second"))]


def _xor(*values: Column) -> Column:
    found = values[0]
    for v in values[1:]:
        found = found.bitwiseXOR(v)
    return found


def _running(rows: DataFrame, keys: list[str], slot: str, order: Column, how, columns: dict[str, str], join) -> DataFrame:
    """Add running aggregates ``columns`` (new name: column) within ``keys``, slot by slot.

    Slots follow the order, so that a group of any length is summed up in parts.
    """
    so_far = Window.partitionBy(*keys, slot).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, slot).agg(*(how(c).alias(n) for n, c in columns.items()))
    before = parts.select(*keys, slot, *(F.coalesce(how(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in columns))
    within = rows.withColumns({n: how(c).over(so_far) for n, c in columns.items()})
    joined = within.join(before, [*keys, slot])
    return joined.withColumns({n: join(F.col(n), F.col(f"{n}_before")) for n in columns}).drop(*(f"{n}_before" for n in columns))


def _rebuilt_turns(turns: DataFrame, base: Column, borrowed: Column, most: int) -> DataFrame:
    """A row per conversation and depth, 0 included: ``conv_id``, node, the parent's fingerprint, ``turn, words, last``."""
    text = lambda c: F.coalesce(c, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")), 256)
    slim = stored(turns.select("conv_id", "turn", F.unhex(digest).alias("digest"), word_count(F.col("text")).alias("words")), "turns")
    order = [F.col("turn").asc_nulls_first(), F.col("digest")]
    placed = dealt_by_range(slim, ["conv_id"], ["turn", "digest"], "turns")
    parts = slots(placed, ["conv_id"])
    own = parts.groupBy("conv_id").agg(F.first("size").alias("n_own"))
    n_base = own.select(F.col("conv_id").alias("base_id"), F.col("n_own").alias("n_base"))
    # The first turns of the conversations that others borrow from.
    numbered = placed.withColumn("nth", place_in_slot(["conv_id"], order) + 1)
    starts = numbered.join(parts, ["conv_id", "slot"]).withColumn("nth", (F.col("nth") + F.col("before")).cast("int")).drop("before", "size")
    x1, x2 = _mark(F.col("nth"), F.col("digest"))
    upto = Window.partitionBy("conv_id").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    heads = starts.where(F.col("nth") <= most).select("conv_id", "nth", "digest", "words", x1.alias("x1"), x2.alias("x2"))
    heads = heads.select(F.col("conv_id").alias("base_id"), F.col("nth").alias("depth"), F.bit_xor("x1").over(upto).alias("f1"),
                         F.bit_xor("x2").over(upto).alias("f2"), "x1", "x2", "digest", "words")
    heads = stored(heads, "heads")
    convs = own.select("conv_id", "n_own", base.alias("base_id"), borrowed.cast("int").alias("h")).join(n_base, "base_id", "left")
    head = F.least("h", F.coalesce("n_base", F.lit(0))).cast("int")
    convs = convs.withColumn("head", head).withColumn("n_turns", (F.col("head") + F.greatest(F.col("n_own") - F.col("h"), F.lit(0))).cast("int"))
    ends = heads.select("base_id", F.col("depth").alias("head"), F.col("f1").alias("h1"), F.col("f2").alias("h2"))
    convs = stored(convs.join(ends, ["base_id", "head"], "left").fillna(0, ["h1", "h2"]), "conversations")
    no_turn = [F.lit(0).cast("long").alias(c) for c in ("f1", "f2", "x1", "x2")]
    root = convs.select("conv_id", F.lit(0).alias("depth"), *no_turn, F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("words"), "n_turns")
    borrowed_turns = convs.drop("f1", "f2").join(heads, "base_id").where(F.col("depth") <= F.col("head"))
    # What a conversation borrows is joined per slot, so that one with very many turns stays spread out.
    kept = starts.join(parts.select("conv_id", "slot").join(convs, "conv_id"), ["conv_id", "slot"]).where(F.col("nth") > F.col("h"))
    kept = kept.withColumn("depth", F.col("nth") - F.col("h") + F.col("head"))
    x1, x2 = _mark(F.col("depth"), F.col("digest"))
    kept = _running(kept.withColumns({"x1": x1, "x2": x2}), ["conv_id"], "slot", F.col("depth"), F.bit_xor, {"f1": "x1", "f2": "x2"}, _xor)
    kept = kept.withColumns({"f1": _xor(F.col("f1"), F.col("h1")), "f2": _xor(F.col("f2"), F.col("h2"))})
    every = root.union(borrowed_turns.select(root.columns)).union(kept.select(root.columns))
    return every.select("conv_id", *NODE, _xor(F.col("f1"), F.col("x1")).alias("p1"), _xor(F.col("f2"), F.col("x2")).alias("p2"),
                        "digest", "words", (F.col("depth") == F.col("n_turns")).alias("last"))


def _nodes(rows: DataFrame) -> DataFrame:
    """One row per node, confirmed to hold equal sequences only."""
    same = lambda c: F.min(c) == F.max(c)
    found = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"),
        F.min("last").alias("childless"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
        (same("digest") & same("p1") & same("p2")).alias("equal"),
    )
    clash = F.raise_error(F.lit("different conversations share a fingerprint")).cast("boolean")
    return found.where(F.when(F.col("equal"), True).otherwise(clash)).drop("equal")


def _parents(nodes: DataFrame, children: DataFrame, share: int = 1000) -> DataFrame:
    """Each node's parent's conversation: ``depth, f1, f2, parent_conv_id``; the root has none.

    At most ``share`` nodes have more than one in ``share`` of all children;
    these are broadcast, so that none of them gathers its children in one task.
    """
    up = ["depth", "p1", "p2"]
    owners = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    many = children.where(F.col("n_children") > nodes.count() // share).select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"))
    large = stored(owners.join(F.broadcast(many), up, "left_semi"), "large_parents")
    below = nodes.where("depth > 0").select(*NODE, "p1", "p2").join(F.broadcast(large), up, "left")
    rest = below.where("parent_conv_id is null").drop("parent_conv_id").join(owners, up)
    return below.where("parent_conv_id is not null").select(*NODE, "parent_conv_id").union(rest.select(*NODE, "parent_conv_id"))


def _subtrees(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sums over each node's subtree: ``depth, f1, f2, n_leaves, saved_tokens``."""
    slot = F.expr(f"depth div {_DEPTHS}").cast("int")
    owned = nodes.select("conv_id", *NODE, F.col("childless").cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    below = _running(owned.withColumns({"slot": -slot, "back": -F.col("depth")}), ["conv_id"], "slot", F.col("back"), F.sum,
                     {"n_leaves": "leaf", "saved_tokens": "saved"}, lambda a, b: a + b)
    total = owned.groupBy("conv_id").agg(F.min("depth").alias("since"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    # Members meet what they own only at the depths above it, where others own the nodes.
    spread = total.where("since > 0").withColumn("slot", F.explode(F.sequence(F.lit(0), F.expr(f"(since - 1) div {_DEPTHS}").cast("int"))))
    guests = rows.select("conv_id", *NODE, slot.alias("slot")).join(spread, ["conv_id", "slot"]).where(F.col("depth") < F.col("since"))
    columns = [*NODE, "n_leaves", "saved_tokens"]
    return below.select(columns).union(guests.select(columns)).groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, of the conversations that end at a node."""
    bucket = F.floor(F.col("conv_id") / _IDS).alias("bucket")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    lists = rows.where("last").groupBy(*NODE, bucket).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    state.update(f",{ids}".encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
            yield from packed(done)
        if node:
            yield from packed([(*node, state.hexdigest())])

    def packed(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            columns = [pa.array(c, t) for c, t in zip(zip(*done), (pa.int32(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*NODE, "ends_sha256"])

    in_order = lists.repartition(*NODE).sortWithinPartitions(*NODE, "bucket").select(*NODE, "ids")
    return in_order.mapInArrow(digest, "depth int, f1 long, f2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column, borrowed: Column, most: int) -> DataFrame:
    """The trie of all rebuilt conversations, a row per node.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``base`` and ``borrowed`` are expressions of ``conv_id``: a conversation's
    first ``borrowed`` turns, ``most`` at most, are replaced by those of the
    conversation ``base``, by fewer if that has fewer or doesn't exist.

    Returns ``conv_id`` (the smallest member), ``depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens, ends_sha256``: subtree sums
    include the node itself, and ``saved_tokens`` counts the words that storing
    each shared turn once saves.  Turns are in the order of ``turn``, NULL first;
    rows that share one follow a fixed order of their contents, repeated rows
    are turns each.  NULL role or text counts as empty; rows without ``conv_id``
    are left out.  An empty table has no nodes.
    """
    rows = stored(_rebuilt_turns(turns.where("conv_id is not null"), base, borrowed, most), "rebuilt_turns")
    nodes = stored(_nodes(rows), "trie_nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("f1"), F.col("p2").alias("f2"))
    children = stored(children.agg(F.count(F.lit(1)).alias("n_children")), "trie_children")
    found = nodes.select("conv_id", *NODE, "n_convs").join(_subtrees(rows, nodes), NODE).join(children, NODE, "left")
    found = found.join(_parents(nodes, children), NODE, "left").join(_ends(rows), NODE, "left")
    nobody = hashlib.sha256(b"").hexdigest()
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
    )
