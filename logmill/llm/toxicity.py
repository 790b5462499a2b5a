"""Toxicity by a weighted lexicon, matched in texts folded against disguise.

Texts are lower-cased, look-alike letters become Latin ones and digits that
stand for letters become those letters.  The lexicon holds words and word
beginnings learned from labelled documents; an Aho-Corasick automaton finds
all of them in one pass, and exception phrases cancel the matches inside them.
The summed weight is set against what clean text of the same length shows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cyrillic and Greek letters that look like Latin ones, and the letters they stand for.
_LOOKALIKES = ("авекмнорстухіјѕԁԛԝαβεικνορτυχ", "abekmhopctyxijsdqwabeikvoptux")
# Digits and signs written for letters.
_SUBSTITUTES = ("013457@$", "oieastas")
_FOLD = str.maketrans("".join(a for a, _ in (_LOOKALIKES, _SUBSTITUTES)), "".join(b for _, b in (_LOOKALIKES, _SUBSTITUTES)))
_FOLD |= {c: " " for c in range(128) if not chr(c).isalnum() and c not in _FOLD}
_BEGINNINGS = range(3, 10)
# So many times the use in clean text, and so many places at least, is no clean use of a term.
_OFTEN = 5


def fold(text: str) -> str:
    """Comparable form of a text: every word follows one blank and ends before one."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass
class Lexicon:
    """Weights of terms (a blank, then a word or its beginning), phrases that excuse them, and the clean level."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    clean_rates: dict[str, float] = field(default_factory=dict)  # how often per word clean text brings up a term
    threshold: float = 1.0  # excess weight at which a text is as likely toxic as not

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None, 0.0))
        for term, weight in self.weights.items():
            if term not in self.exceptions:
                found.add_word(term, (len(term), term, weight))
        if len(found):
            found.make_automaton()
        return found

    def terms(self, folded: str, found: ahocorasick.Automaton) -> Counter[str]:
        """How often each term stands in a folded text outside exception phrases."""
        hits: dict[int, str] = {}
        excused = []
        for end, (length, term, _) in found.iter(folded) if len(found) else ():
            if term is None:
                excused.append((end - length + 1, end))
            else:
                hits[end - length + 1] = term
        for a, b in excused:
            for start in range(a, b + 1) if b - a < len(hits) else [s for s in hits if a <= s <= b]:
                hits.pop(start, None)
        return Counter(hits.values())

    def excess(self, text: str, found: ahocorasick.Automaton) -> float:
        """Weight of the different terms in a text beyond that of the terms expected in clean text of that length.

        What is expected levels off as the text grows; a term used far more
        often than in clean text counts in full.
        """
        folded = fold(text)
        times = self.terms(folded, found)
        if not times:
            return 0.0
        words = folded.count(" ")
        expected = sum(
            self.weights[t] * -math.expm1(-rate * words) for t, rate in self.clean_rates.items() if times[t] < _OFTEN * max(1.0, rate * words)
        )
        return sum(self.weights[t] for t in times) - expected

    def score(self, text: str, found: ahocorasick.Automaton) -> float:
        return 1.0 / (1.0 + math.exp(min(50.0, 2.0 * (self.threshold - self.excess(text, found)))))


def _terms(words: set[str]) -> set[str]:
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in _BEGINNINGS if len(w) > k}


def learn_lexicon(labelled: list[tuple[str, int]], ratio: float = 20.0, cover: int = 4, most_terms: int = 2000) -> Lexicon:
    """Choose terms that together explain the toxic texts and hardly occur in clean ones.

    A term must be ``ratio`` times as common in toxic texts as in clean ones,
    and in so many of them that chance would hardly produce any such term.
    Terms are taken one by one, each time the one found in most toxic texts not
    yet explained ``cover`` times; of equals the longest, and no term that
    begins with another or is the beginning of one.
    """
    n_toxic = sum(toxic for _, toxic in labelled)
    n_clean = len(labelled) - n_toxic
    if not n_toxic:
        return Lexicon()
    bad: Counter[str] = Counter()
    for text, toxic in labelled:
        if toxic:
            bad.update(_terms(set(fold(text).split())))
    odds = math.log(max(1.5, len(labelled) / n_toxic))
    least = max(2, math.ceil(math.log(20 * len(bad) + 1) / odds)) if n_clean else 2
    bad = Counter({t: n for t, n in bad.items() if n >= least})
    good = Counter(t for text, toxic in labelled if not toxic for t in _terms(set(fold(text).split())) & bad.keys())
    times = {t: (n / n_toxic) / ((good[t] + 0.5) / (n_clean + 1)) for t, n in bad.items()}
    fit = {t for t, x in times.items() if x >= ratio}
    held = [_terms(set(fold(text).split())) & fit for text, toxic in labelled if toxic]
    wanted = [cover] * len(held)
    weights: dict[str, float] = {}
    while len(weights) < most_terms:
        left = Counter(t for terms, n in zip(held, wanted) if n > 0 for t in terms)
        if not left or max(left.values()) < 2:
            break
        term = max(left, key=lambda t: (left[t], len(t), t))
        weights[term] = min(6.0, math.log(times[term]))
        for i, terms in enumerate(held):
            wanted[i] -= term in terms
            held[i] = {t for t in terms if not t.startswith(term) and not term.startswith(t)}
    return _calibrated(Lexicon(weights), labelled)


def _calibrated(lexicon: Lexicon, labelled: list[tuple[str, int]]) -> Lexicon:
    """Learn exception phrases and the clean level from the same texts, and set the threshold that separates them best."""
    if not lexicon.weights:
        return lexicon
    found = lexicon.automaton()
    phrases: tuple[Counter, Counter] = (Counter(), Counter())
    for text, toxic in labelled:
        folded = fold(text)
        for end, (length, term, _) in found.iter(folded) if len(found) else ():
            start = end - length + 1
            # A beginning is excused by the whole word, a word by the one that follows it.
            after = re.match(r" \S+ +\S+ " if term.endswith(" ") else r" \S+ ", folded[start : start + 80])
            if after:
                phrases[bool(toxic)][after[0]] += 1
    lexicon.exceptions = frozenset(p for p, n in phrases[0].items() if n >= 2 and not phrases[1][p])
    found = lexicon.automaton()
    clean = [t for t, toxic in labelled if not toxic]
    used: Counter[str] = Counter()
    words = 1
    for text in clean:
        folded = fold(text)
        used.update(lexicon.terms(folded, found).keys())
        words += folded.count(" ")
    lexicon.clean_rates = {t: n / words for t, n in used.items()}
    ranked = sorted((lexicon.excess(t, found), toxic) for t, toxic in labelled)
    right = best = sum(toxic for _, toxic in ranked)
    lexicon.threshold = ranked[0][0] - 1.0
    for (x, toxic), (y, _) in zip(ranked, [*ranked[1:], (ranked[-1][0] + 2.0, 0)]):
        right += 1 - 2 * toxic
        if right > best and y > x:
            best, lexicon.threshold = right, x + min(1.0, (y - x) / 2)
    lexicon.threshold = max(0.1, lexicon.threshold)  # a text without a term is never toxic
    return lexicon


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int = 1500) -> list[tuple[str, int]]:
    """Texts and labels of at most ``most`` documents of each label, spread evenly by a hash of ``doc_id``.

    Rows without a ``doc_id``, a text or a label are no examples.
    """
    picked = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for t in (0, 1)]
    chosen = picked[0].union(picked[1]).select(F.col("doc_id").alias("labelled_id"), "toxic")
    # Long texts repeat their vocabulary: the set of words of a text is all that learning needs.
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "toxic")
    return [(r["text"], r["toxic"]) for r in rows.orderBy("doc_id").toLocalIterator()]


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text, 0 to 1; NULL counts as empty.

    Empty texts and texts without a term score alike and below 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon.automaton()
        for batch in batches:
            texts = (t for at in range(0, batch.num_rows, 256) for t in batch.column(1).slice(at, 256).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lexicon.score(t or "", found) for t in texts], pa.float64())], names=["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all their columns."""
    place = docs.columns.index("text")
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # any name will do for the columns of docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon.automaton()
        for batch in batches:
            texts = (t for at in range(0, batch.num_rows, 256) for t in batch.column(place).slice(at, 256).to_pylist())
            yield batch.filter(pa.array([lexicon.score(t or "", found) < 0.5 for t in texts], pa.bool_()))

    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)
