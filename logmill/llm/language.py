"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three
characters.  A text gets the language whose profile its own most frequent
n-grams are least out of place in: the sum of differences in rank, with the
full length of a profile for an n-gram that it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CODES = (1 << 21) + (1 << 14) + (1 << 7)  # of three, two and one characters in 7 bits each
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """7-bit class of every character: 0 if not a letter, own classes for a-z and neighbours, shared ones beyond."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    c = np.arange(0x110000)
    return np.where(letter, np.where((c >= 97) & (c <= 122), c - 96, 27 + c % 101), 0).astype(np.uint32)


def ngram_codes(text: str) -> np.ndarray | None:
    """Codes of all n-grams of a text, other characters counting as one blank; None without a letter."""
    c = _classes()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not c.any():
        return None
    c = np.concatenate([[np.uint32(0)], c, [np.uint32(0)]])
    c = c[np.append(True, (c[1:] != 0) | (c[:-1] != 0))]
    two = c[:-1] << np.uint32(7) | c[1:]
    return np.concatenate([two[:-1] << np.uint32(7) | c[2:], two + np.uint32(1 << 21), c + np.uint32((1 << 21) + (1 << 14))])


def learn_profiles(docs: DataFrame, size: int = 400) -> dict[str, np.ndarray]:
    """N-gram codes of each language by falling frequency, from ``text`` and non-NULL ``lang`` of all rows.

    Repeated rows count each; an empty table gives no profiles.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(_CODES, np.int64)
        for batch in batches:
            # One language after the other, so that a single table of counts serves any number of them.
            texts, langs = batch.column(0), batch.column(1).dictionary_encode()
            numbers = langs.indices.to_numpy()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                n[:] = 0
                for i in np.flatnonzero(numbers == number).tolist():
                    codes = ngram_codes(texts[i].as_py())
                    if codes is not None:
                        np.add.at(n, codes, 1)
                code = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(code), pa.string()), pa.array(code), pa.array(n[code])], names=["lang", "code", "n"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    total = known.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    profiles: dict[str, list[int]] = {}
    for row in total.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return {lang: np.array(codes) for lang, codes in profiles.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``doc_id`` of every row.

    ``lang_pred`` is ``und`` when the text is NULL or has no letter, or when no
    profile exists.  ``score`` is 1 minus the distance as a share of the
    largest possible one, 0 for ``und``.  Ties go to the first name.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.zeros(0, np.int64)
    size = max((len(p) for p in profiles.values()), default=0)
    # The first column is for n-grams in no profile; -1 marks what a profile lacks.
    ranks = np.full((len(langs), len(known) + 1), -1, np.int32)
    for row, lang in zip(ranks, langs):
        row[np.searchsorted(known, profiles[lang]) + 1] = np.arange(len(profiles[lang]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.zeros(_CODES, np.int32)
        place[known] = np.arange(1, len(known) + 1)
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 256):
                for text in batch.column(1).slice(at, 256).to_pylist():
                    codes = ngram_codes(text) if text and langs else None
                    if codes is None:
                        found.append((UNDETERMINED, 0.0))
                        continue
                    code, n = np.unique(codes, return_counts=True)
                    top = code[np.argsort(-n, kind="stable")[:size]]
                    rank = ranks[:, place[top]]
                    far = np.where(rank < 0, size, np.abs(rank - np.arange(len(top)))).sum(axis=1)
                    best = int(far.argmin())
                    found.append((langs[best], 1.0 - float(far[best]) / (size * len(top))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
