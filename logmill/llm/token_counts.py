"""Token counts of whole texts: only lengths leave the Arrow function that encodes them.

A byte-level vocabulary splits a text before each single blank that a visible
character follows, whatever stands around it, so the parts can be encoded apart
and their lengths added.  Parts repeat, as words do; those not met before are
encoded together in one batch.  Batches are cut by bytes rather than rows, so a
few long texts weigh as much as many short ones.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Text encoded at once, unless a single text is longer, and parts remembered per Python worker.
_BATCH_BYTES = 4_000_000
_REMEMBERED_PARTS = 1_000_000
# Longer parts hardly repeat and are not remembered.
_LONG_PART = 64
_UNSAFE_BLANK = re.compile(r" (?=\s|\Z)")
_SAFE_BLANK = re.compile(r" (?=\S)")


class TokenCounter:
    """Counts the tokens of texts as the vocabulary file's own library does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = settings["pre_tokenizer"] or {}
        plain = [not (t["lstrip"] or t["rstrip"] or " " in t["content"]) for t in settings["added_tokens"]]
        self.by_part = (
            settings["normalizer"] is None and split.get("type") == "ByteLevel"
            and split["use_regex"] and not split["add_prefix_space"] and all(plain)
        )
        self.after_blank: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if not self.by_part:
            return self._encoded(texts)
        known = self.after_blank
        parts = [_SAFE_BLANK.split(t) if _UNSAFE_BLANK.search(t) else t.split(" ") for t in texts]
        counts = self._encoded([p[0] for p in parts])  # nothing stands before a text's first part
        if len(known) > _REMEMBERED_PARTS:
            known.clear()
        new = list(set().union(*(p[1:] for p in parts)).difference(known))
        known.update(zip(new, self._encoded([f" {p}" for p in new])))
        counts = [n + sum(map(known.__getitem__, p[1:])) for n, p in zip(counts, parts)]
        for p in new:
            if len(p) > _LONG_PART:
                del known[p]
        return counts


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, loaded once per Python worker."""
    return TokenCounter(path)


def by_bytes(texts: pa.Array, most: int = _BATCH_BYTES) -> Iterable[list[str]]:
    """Consecutive texts (NULL as ``''``) in lists of at most ``most`` bytes, or of one longer text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield texts.slice(at, to - at).to_pylist()
        at = to


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Counts
    cover whole texts without begin or end tokens; a special token's name inside
    a text counts as that token.  NULL and empty texts have no bytes and no
    tokens, repeated rows and rows without an id are counted each, and an empty
    table gives no rows.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary).count
        for batch in batches:
            n = [x for texts in by_bytes(batch.column("text")) for x in count(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", size, "text").mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
