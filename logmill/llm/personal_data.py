"""Find personal data by known formats and by the contexts such data appears in.

Four formats are matched everywhere: e-mail addresses, IP addresses, payment
cards and phone numbers.  They are the seeds of a bootstrap, together with long
random values in quotes, as keys and tokens are written.  The word before a
seed becomes a lexical pattern, patterns and the values found behind them form
a graph, and confidence passes back and forth between the two.  Words with a
digit behind trusted patterns are reported as identifiers of unknown format.
All of it is joins and aggregates over the few places with seeds or digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.common import BLANKS, stored, whole_rows

KINDS = ("email", "ip", "card", "phone", "id")
# Spans belong to a text, not just to an id: rows may repeat an id with another text or lack one.
TEXT_KEY = ("doc_id", "text_hash")
# A match may start where the last one ended or where its run of characters starts; possessive
# quantifiers keep the search linear on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Groups of digits that follow a word belong to it, as in (202) 555-0100.
    "id": rf"(?:\G|(?<=[{BLANKS}]))[^{BLANKS}0-9]*+[0-9][^{BLANKS}]*+(?:\x20[0-9]++(?:-[0-9]++)*+(?=[{BLANKS}]|\z))*+",
}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# A quoted random value.  It may be a checksum as well as a credential, so only a trusted context makes it personal.
_CREDENTIAL = r"""^["'](?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_-]{32,}+["']"""
# The last word with a letter or digit, and what follows it.
_LAST_WORD = rf"([^{BLANKS}\p{{L}}\p{{N}}]*+[\p{{L}}\p{{N}}][^{BLANKS}]*+)[^\p{{L}}\p{{N}}]*+\z"
# Signs around a word that are no part of it.
_SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
# A value with so many digits is hardly met by chance: it is the same identifier wherever it stands.
_DISTINCT_DIGITS = 6


def _with(value: Column, use) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _as_context(word: Column) -> Column:
    return F.lower(F.btrim(word, F.lit(_SIGNS)))


def _matches(text: Column, kind: str) -> Column:
    """Matches of a kind as structs: ordinal, characters since the last match, the match, the word before it."""
    pattern = PATTERNS[kind]
    # The word before may hold the last match; signs such as a bracket, a quote or " = " may stand between.
    before = lambda gaps, all_found, i: F.concat(*(F.coalesce(x, F.lit("")) for x in (F.get(gaps, i - 1), F.get(all_found, i - 1), F.get(gaps, i))))
    # The end of a long gap nearly always holds the whole word; only then is it enough.
    near = lambda part: F.nullif(F.regexp_extract(F.right(part, F.lit(60)), f"[{BLANKS}]{_LAST_WORD}", 1), F.lit(""))
    context = lambda part: _as_context(F.coalesce(near(part), F.regexp_extract(part, f"(?<![^{BLANKS}]){_LAST_WORD}", 1)))
    row = lambda gaps, all_found: lambda m, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"), F.length(F.get(gaps, i)).cast("long").alias("gap"), m.alias("value"),
        context(before(gaps, all_found, i)).alias("context"),
    )
    found = _with(
        F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all")),
        lambda x: F.transform(x["all"], row(x["gaps"], x["all"])),
    )
    return F.when(text.contains({"email": "@", "phone": "+", "ip": "."}.get(kind, "")), found)


def _passes_luhn(digits: Column) -> Column:
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digit = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, doubled(digit(i))).otherwise(digit(i))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == KINDS.index("ip"), value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z"))
        .when(kind == KINDS.index("card"), F.when(n.between(14, 19), _passes_luhn(digits)).otherwise(False))
        .when(kind == KINDS.index("phone"), n.between(10, 15))
        .otherwise(True)
    )


def format_matches(docs: DataFrame) -> DataFrame:
    """Valid matches of the four formats, and words with a digit as candidates of kind ``id``.

    Columns: ``doc_id, text_hash, kind`` (number in ``KINDS``), ``start, end``
    in characters, ``value, context``.  Repeated rows are searched once.
    """
    text = F.col("text")
    every = F.flatten(F.array_compact(F.array(*(_matches(text, k) for k in KINDS))))
    rows = docs.where(text.rlike("[0-9@]")).select("doc_id", F.xxhash64(text).alias("text_hash"), F.inline(every))
    rows = rows.repartition(*TEXT_KEY).dropDuplicates([*TEXT_KEY, "kind", "nth"])
    in_order = Window.partitionBy(*TEXT_KEY, "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(in_order)
    placed = rows.select(*TEXT_KEY, "kind", (end - F.length("value")).alias("start"), end.alias("end"), "value", "context")
    return placed.where(_valid(F.col("kind"), F.col("value")))


def _free_candidates(found: DataFrame) -> DataFrame:
    """Mark each row with ``known``: whether it is a format match or overlaps one."""
    base = F.col("kind") < KINDS.index("id")
    order = Window.partitionBy(*TEXT_KEY).orderBy("start", "kind")
    so_far = F.max(F.when(base, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    next_one = F.min(F.when(base, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    overlaps = F.coalesce(so_far > F.col("start"), F.lit(False)) | F.coalesce(next_one < F.col("end"), F.lit(False))
    # A format match that starts at the same place sorts first, so it is among the earlier ones.
    return found.withColumn("known", base | overlaps)


def telling_words(docs: DataFrame, share: float = 0.1) -> DataFrame:
    """Words as ``context`` that a word with a digit or ``@`` follows in at least ``share`` of all places.

    Any frequent word stands before some personal data; only these foretell it.
    Signs that stand alone are no words.
    """
    pair = lambda words: F.transform(words, lambda w, i: F.struct(w.alias("word"), F.coalesce(F.get(words, i + 1).rlike("[0-9@]"), F.lit(False)).alias("hit")))
    between = rf"[{BLANKS}]++(?:[^{BLANKS}\p{{L}}\p{{N}}]++(?:[{BLANKS}]++|\z))*+"
    pairs = docs.select(F.inline(_with(F.array_remove(F.split("text", between, -1), ""), pair)))
    counted = pairs.groupBy(_as_context(F.col("word")).alias("context")).agg(F.count_if("hit").alias("hits"), F.count("*").alias("places"))
    return counted.where((F.col("hits") > 0) & (F.col("hits") >= share * F.col("places"))).select("context")


def discover_identifiers(found: DataFrame, telling: DataFrame, rounds: int = 2, trust: float = 0.5, support: int = 3) -> DataFrame:
    """Candidates that trusted contexts vouch for: ``doc_id, text_hash, kind, start, end``.

    ``found`` has the columns of :func:`format_matches` and ``known``; only the
    contexts in ``telling`` can be trusted.  A context's confidence is the mean score of the different values behind it,
    counted against it by one unknown value; it needs ``support`` values.  A
    format match and a quoted random value score 1.  A value with many digits scores the best confidence
    among its contexts and is reported wherever it stands; a short one, which
    other places hold by chance, only behind a trusted context.
    """
    base = F.col("kind") < KINDS.index("id")
    candidates = found.where(~F.col("known"))
    seed = base | F.col("value").rlike(_CREDENTIAL)
    distinct = F.length(F.regexp_replace("value", "[^0-9]", "")) >= _DISTINCT_DIGITS
    pairs = found.where((base | ~F.col("known")) & (F.col("context") != "")).groupBy("context", "value").agg(F.max(seed.cast("double")).alias("seed"))
    edges = stored(pairs.join(telling, "context", "left_semi"), "contexts")
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = scored.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count("*").alias("n"))
        trusted = patterns.where((F.col("confidence") >= trust) & (F.col("n") >= support))
        values = edges.where(distinct).join(trusted, "context").groupBy("value").agg(F.max("confidence").alias("confidence"))
        scored = edges.join(values, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("confidence", F.lit(0.0)))).drop("confidence")
    new = candidates.join(trusted, "context", "left_semi").select(*TEXT_KEY, "kind", "start", "end")
    return new.union(candidates.join(values, "value", "left_semi").select(*TEXT_KEY, "kind", "start", "end")).distinct()


def personal_spans(docs: DataFrame) -> DataFrame:
    """Every span of personal data: ``doc_id, text_hash, kind, start, end, order``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Offsets
    count characters and ``end`` is exclusive.  Texts that are NULL, empty or
    without digits and ``@`` have no spans.  Repeated rows have their spans once
    here and each of them in what is made from the spans.
    """
    found = stored(_free_candidates(format_matches(docs)), "identifiers")
    base = found.where(F.col("kind") < KINDS.index("id")).select(*TEXT_KEY, "kind", "start", "end")
    named = F.get(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return base.union(discover_identifiers(found, telling_words(docs))).withColumn("order", F.col("kind")).withColumn("kind", named)


def _same_text() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash"))


def summarise_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Per document the number of spans of each format, their checksum and all spans as text."""
    written = F.concat_ws(":", "kind", "start", "end")
    item = F.struct("start", "order", written.alias("text"))
    listed = lambda items: F.array_join(F.transform(F.sort_array(items), lambda x: x["text"]), ",")
    base = F.col("order") < KINDS.index("id")
    lists = spans.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")).agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS[:4]),
        listed(F.collect_list(F.when(base, item))).alias("base"), listed(F.collect_list(item)).alias("spans"),
    )
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(lists, _same_text(), "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS[:4]),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` by its kind in brackets; overlapping spans become one.

    All rows and columns of ``docs`` stay, whatever their names.
    """
    order = Window.partitionBy(*TEXT_KEY).orderBy("start", "order")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    apart = apart.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = apart.groupBy(*TEXT_KEY, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "order")).alias("kind"))
    cuts = runs.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")).agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("cuts"))
    # Four bytes a character make every cut direct instead of a search from the start of the text.
    piece = lambda wide, a, b: F.decode(F.substring(wide, (4 * a + 1).cast("int"), (4 * (b - a)).cast("int")), "UTF-32")
    since = lambda all_cuts, i: F.when(i == 0, F.lit(0).cast("long")).otherwise(F.get(all_cuts, i - 1)["end"])
    kept = lambda wide, all_cuts: F.transform(
        all_cuts, lambda c, i: F.concat(piece(wide, since(all_cuts, i), c["start"]), F.lit("["), F.upper(c["kind"]), F.lit("]"))
    )
    rest = lambda wide: piece(wide, F.element_at("cuts", -1)["end"], F.octet_length(wide) / 4)
    cut_text = _with(
        F.encode("row.text", "UTF-32"),
        lambda wide: F.concat(_with(F.col("cuts"), lambda c: F.array_join(kept(wide, c), "")), rest(wide)),
    )
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(cut_text)
    columns = [(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns]
    rows = whole_rows(docs, F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    return rows.join(cuts, _same_text(), "left").select(*columns)
