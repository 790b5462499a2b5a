"""Conversation tries, Merkle manifests and token counts against plain definitions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logmill.llm import jobs, merkle, prefix_trie, token_counts
from tests.llm.reference import WORD

TURNS = "conv_id long, turn long, role string, text string, digest int, f1 string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(rows, every: int):
    """All nodes from the rebuilt conversations, written out."""
    convs = defaultdict(list)
    digest = lambda role, text: hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            convs[conv_id].append((turn is not None, turn or 0, digest(role or "", text or ""), role or "", text or ""))
    convs = {c: [t[3:] for t in sorted(ts)] for c, ts in convs.items()}
    rebuilt = {}
    for c, own in convs.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(convs.get(c - c % every, [])[:h] + own[h:])
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, m in members.items():
        if node:
            children[node[:-1]] += 1
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(m) - 1) * len(WORD.findall(node[-1][1])) if node else 0
    return sorted((
        min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children.get(n, 0), leaves[n], saved[n],
        sha(",".join(map(str, sorted(c for c in m if len(rebuilt[c]) == len(n))))),
    ) for n, m in members.items())


def trie_key(row):
    return tuple(-1 if v is None else v for v in row)


def built_trie(frame, every: int):
    c = F.col("conv_id")
    return sorted(map(tuple, prefix_trie.prefix_trie(frame, c - c % every, jobs.fold_of("conv_id", 4), 3).collect()), key=trie_key)


def test_trie_equals_the_written_out_conversations(spark):
    rng = random.Random(11)
    say = lambda n: [(("user", "assistant", None)[i % 3], f"made up {rng.randrange(2)} words") for i in range(n)]
    common = say(9)
    rows = []
    for c in rng.sample(range(1, 400), 150):  # some bases are absent
        turns = common[: rng.randrange(9)] + say(rng.randrange(1, 5)) if c % 3 else common
        rows += [(c, t, *turn) for t, turn in enumerate(turns)]
    rows += [(400, None, "user", None), (400, None, "user", None), (400, 1, None, ""), (400, 1, "", None), (None, 1, "user", "lost")]
    rows += [(401, t, "user", f"{t} long") for t in range(300)] + [(402, t, "user", f"{t} long") for t in range(290)]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], TURNS).repartition(6)
    for every in (5, 20):
        assert built_trie(frame, every) == sorted(plain_trie(rows, every), key=trie_key)


def test_trie_over_tables_and_without_rows(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert sorted(map(tuple, jobs.conversation_trie(spark, base).collect()), key=trie_key) == sorted(plain_trie(rows, 20), key=trie_key)
    assert built_trie(spark.createDataFrame([], TURNS), 20) == []


def up(level: list[str]) -> list[str]:
    return [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]


def plain_manifest(rows):
    """Group roots, root and the siblings of every leaf, level by level."""
    groups = defaultdict(list)
    for i, g, leaf in rows:
        groups[g].append((i is not None, i or 0, leaf))

    def tree(leaves):
        ways, level, at = [""] * len(leaves), leaves, list(range(len(leaves)))
        while len(level) > 1:
            for k, a in enumerate(at):
                ways[k] += "".join(level[a - a % 3 : a]) + "".join(level[a + 1 : a - a % 3 + 3])
            level, at = up(level), [a // 3 for a in at]
        return level[0], ways

    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    found = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = tree([found[g][0] for g in names])
    return sorted(
        (-1 if not known else i, leaf, found[g][0], root, way + above[k])
        for k, g in enumerate(names) for (known, i, leaf), way in zip(sorted(groups[g]), found[g][1])
    )


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_the_plain_tree(spark, levels):
    rows = [(i, ("a", "b", "", None, "ü", "Z")[min(5, i % 17)], sha(str(i))) for i in range(200)]
    rows += [(None, "b", sha("none")), (7, "b", sha("again")), (7, "b", sha("again")), (1, "only", sha("one"))]
    frame = spark.createDataFrame(rows, "id long, grp string, leaf string").repartition(5)
    found = merkle.manifest(frame, levels).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof")))
    got = found.select("id", "leaf", "group_root", "root", merkle.siblings(F.col("proof")).alias("way"), "folded").collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((-1 if r.id is None else r.id, *r[1:5]) for r in got) == plain_manifest(rows)
    assert merkle.manifest(frame.limit(0)).collect() == []


def test_changed_documents_fail_to_verify(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = [(r.doc_id, r.source, sha("".join(map(written, r)))) for r in docs]
    changed = {r.doc_id for r in docs if zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (r.text or "")}
    got = jobs.proven_documents(spark, base).collect()
    assert changed and all(r.verified == (r.doc_id not in changed) for r in got)
    want = [(d, leaf, sub, root, sha(way)) for d, leaf, sub, root, way in plain_manifest(leaves)]
    assert sorted(tuple(r)[:5] for r in got) == want


def test_token_counts_equal_the_library(spark, data_dir):
    path = jobs.vocabulary("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    blanks = [" ", "  ", "   ", "\n", " \n ", "\t ", "\x1c", "\x85 ", "　", "  ", "\r\n"]
    rng = random.Random(2)
    made = ["".join(rng.choice([*blanks, "a", "it's", "'S", "ÄÖ", "12", "-", "😀", "<|endoftext|>", "語", "́"]) for _ in range(30)) for _ in range(500)]
    texts = [None, "", " ", "a", " a", "a ", *made, " ".join(made) * 20, "語" * 3000]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "lost id", 0, "x"), (3, "a", 0, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, n_tokens string").repartition(3)
    count = lambda t: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
    got = sorted(map(repr, map(tuple, token_counts.count_tokens(frame, path).collect())))
    assert got == sorted(repr((i, *count(t))) for i, t, *_ in rows)
    assert token_counts.count_tokens(frame.limit(0), path).collect() == []
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).collect()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.document_token_counts(spark, os.path.join(data_dir, "odd")).collect()}
    assert got == {r.doc_id: (*count(r.text), count(r.text)[1] > 1024) for r in docs}
