"""Quality rules whose thresholds follow the data of each language and source.

Fixed cut-offs punish sources that are merely different.  Here each rule's
limit comes from the distribution of its measure among the documents of the
same language and source, held in quantile sketches that merge across tasks.
The fewer documents a group has, the more the limits of its language count, and
likewise those of all documents for a rare language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.common import BLANKS, stored

# Measure -> quantile its limit starts from.  Good texts agree in symbols and word lengths, so a
# tenth of junk must not set the limit; repeats have a long tail among good texts.
RULES = {"symbol_share": 0.9, "dup_line_share": 0.99, "repeat_share": 0.99, "mean_word": 0.9}


def _with(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, which may read it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _covered(places: Column) -> Column:
    """Words in the windows of three that start at the given sorted places."""
    step = lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))).cast("long"))
    return F.aggregate(_with(places, step), F.lit(0).cast("long"), lambda a, x: a + x)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more in ``words``."""
    three = lambda w, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    placed = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(three(w, i).alias("h"), i.cast("long").alias("i"))
    )
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    twice = lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
    places = F.transform(_with(F.sort_array(_with(words, placed)), twice), lambda x: x["i"])
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(_covered(F.sort_array(places)))


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; NULL counts as empty."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{BLANKS}]"))
    return _with(
        F.array_remove(F.split(text, f"[{BLANKS}]+", -1), ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _with(lines, F.size).cast("long").alias("n_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def thresholds(measured: DataFrame, prior: int = 100, spread: float = 3.0, accuracy: int = 2000) -> DataFrame:
    """Limits per ``lang`` and ``source``: a high quantile plus ``spread`` times its distance from the median.

    They are the mean of the group's own limits, weighted by its documents, and
    those of its language, which count as ``prior`` documents.  The limits of a
    language are weighted with those of all documents in the same way.
    """
    quantiles = [F.percentile_approx(m, [0.5, q], accuracy).alias(m) for m, q in RULES.items()]
    limits = [(F.col(m)[1] + spread * (F.col(m)[1] - F.col(m)[0])).alias(m) for m in RULES]
    merged = measured.rollup("lang", "source").agg(F.grouping_id().alias("level"), F.count("*").alias("n"), *quantiles)
    merged = stored(merged.select("lang", "source", "level", "n", F.struct(*limits).alias("limits")), "limits")
    own = merged.where("level = 0").select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.col("n").alias("own_n"), F.col("limits").alias("own"))
    language = merged.where("level = 1").select("lang", F.col("n").alias("language_n"), F.col("limits").alias("language"))
    everything = merged.where("level = 3").select(F.col("limits").alias("everything"))
    found = own.join(language, F.col("of_lang").eqNullSafe(F.col("lang"))).crossJoin(everything)
    mean = lambda n, limit, wider: (F.col(n) * limit + prior * wider) / (F.col(n) + prior)
    blended = lambda m: mean("own_n", F.col("own")[m], mean("language_n", F.col("language")[m], F.col("everything")[m]))
    return found.select("of_lang", "of_source", *(blended(m).alias(f"{m}_limit") for m in RULES))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, prior: int = 100) -> DataFrame:
    """Measure every document and say whether to keep it.

    ``docs`` has ``doc_id, text, lang, source``; other columns are ignored.
    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``.  ``base_failed`` marks texts of under
    ``min_words`` words or with over ``max_repeat_percent`` percent repeated
    ones; the others are kept unless a measure exceeds the limit of their
    language and source (see :func:`thresholds`) by more than chance: a few
    symbols or repeats are no outlier where others have none.  NULL texts count as empty; NULL languages and sources
    are groups of their own.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", "lang", "source", text_measures(text).alias("m")).select("doc_id", "lang", "source", "m.*")
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    measured = stored(measured, "measures").withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "mean_word": share("word_chars", "n_words"),
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    })
    limits = thresholds(measured.where(~F.col("base_failed")), prior)
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    parts = {"symbol_share": "n_symbols", "dup_line_share": "n_dup_lines", "repeat_share": "n_repeat_words"}
    within = F.lit(True)
    for m in RULES:
        # A count varies by about its square root.
        chance = 2 * F.coalesce(F.try_divide(F.col(m), F.sqrt(parts[m])), F.lit(0.0)) if m in parts else F.lit(0.0)
        within = within & (F.col(m) - chance <= F.col(f"{m}_limit"))
    return measured.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
    )
