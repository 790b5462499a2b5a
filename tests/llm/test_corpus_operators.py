"""The corpus operators against plain definitions, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from logmill.llm import jobs, language, mixing, near_duplicates, neighbours, orc_ids, packing, personal_data, quality, toxicity, warc
from logmill.llm.components import connected_components
from logmill.llm.tokens import encoder
from tests.llm import reference

DOCUMENTS = "doc_id long, text string, lang string, source string, part int"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: prose, copies, near copies, odd characters, empty, NULL and very long ones."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("lo", "mi", "tar", "ven", "qu") for b in ("ra", "sel", "on", "dix", "um", "é")]
    prose = [" ".join(rng.choices(words, k=rng.randrange(5, 300))) for _ in range(30)]
    near = [p.replace(" ", "\n", 3) + " end" for p in prose[:8]]
    odd = [None, "", " \t\n ", "one", "One  two", "😀 <|endoftext|> ΑΣ\x1c x", prose[0], prose[0], " ".join(rng.choices(words, k=30_000))]
    return dict(enumerate([*prose, *near, *odd]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, (None, "aa", "bb")[i % 3], (None, "s1", "s2")[i % 3], i) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_encoder_equals_the_tokenizer(texts):
    whole = Tokenizer.from_file(jobs.vocabulary())
    for t in [*texts.values(), *(f"{chr(c)}a{chr(c)}'s" for c in range(0x250))]:
        ids = np.frombuffer(encoder(jobs.vocabulary()).encode(t or ""), "<u4")
        assert ids.tolist() == whole.encode(t or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, none, texts):
    capacity, rows = 512, packing.pack_documents(docs, jobs.vocabulary(), 512, end_id=1).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        whole.setdefault(r.doc_id, []).extend(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    encode = encoder(jobs.vocabulary()).encode
    assert whole == {d: [*np.frombuffer(encode(t or ""), "<u4").tolist(), 1] for d, t in texts.items()}
    for places in map(sorted, sequences.values()):
        assert places[0][0] == 0 and places[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(places, places[1:]))
    assert len(sequences) <= reference.best_fit([r.length for r in rows], capacity)
    assert packing.pack_documents(none, jobs.vocabulary()).count() == 0


def test_exact_complements_are_found():
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 50, 30, 20, 100]] = [3, 2, 1, 2, 2, 1]
    plan = packing.plan_sequences(counts, 100)
    assert plan["first_sequence"].max() + 1 == 6  # 510 tokens fill five sequences and a tenth of one more


def test_token_ids_round_trip(spark, docs, none, texts, scratch):
    path = orc_ids.write_token_ids(docs, f"{scratch}/ids", jobs.vocabulary())
    rows = orc_ids.read_token_ids(spark, path).orderBy("doc_id").collect()
    encode, start = encoder(jobs.vocabulary()).encode, 0
    for r, (d, t) in zip(rows, sorted(texts.items()), strict=True):
        assert (r.doc_id, r.start, r.ids) == (d, start, [*np.frombuffer(encode(t or ""), "<u4").tolist(), 2])
        start += r.n_tokens
    assert orc_ids.read_token_ids(spark, path, [3]).first().ids == rows[3].ids
    assert orc_ids.read_token_ids(spark, orc_ids.write_token_ids(none, f"{scratch}/none", jobs.vocabulary())).count() == 0


def test_archives_round_trip(spark, scratch):
    # Made-up pages; two share their payload and one has neither URL nor text.
    pages = spark.createDataFrame(
        [(1, "http://a.example/x", "<p>é</p>"), (2, None, None), (3, "http://b.example:81/?q=1", "<p>é</p>"), (4, "http://[bad", "")],
        "page_id long, url string, html string",
    )
    shards = warc.write_index(warc.write_archives(pages, f"{scratch}/warc"), f"{scratch}/index")
    found = {r.page_id: r for r in warc.find_captures(spark, shards, pages).collect()}
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 2, 3, 4)] == [("revisit", 3), ("revisit", 4), ("response", None), ("response", None)]
    assert bytes(found[3].payload).decode() == "<p>é</p>" and found[1].payload is None and found[1].payload_bytes == 9
    assert found[1].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    missing = spark.createDataFrame([(9, "http://a.example/x")], "page_id long, url string")
    assert warc.find_captures(spark, shards, missing).count() == 0


def test_archives_equal_a_plain_definition(spark, scratch):
    # Made-up pages: shared and lone payloads, one very long, a third of them under one URL.
    rng = random.Random(9)
    html = {i: rng.choice([None, "", "é" * (i % 5), f"<p>{i % 60}</p>", f"<b>{i}</b>"]) for i in range(600)}
    html[7] = "long " * 1_000_000
    url = lambda i: "http://hot.example/" if i % 3 == 0 else f"http://h{i % 11}.example/{i}"
    pages = spark.createDataFrame([(i, url(i), h) for i, h in html.items()], "page_id long, url string, html string").repartition(4)
    latest = {h or "": i for i, h in html.items()}
    shards = warc.write_index(warc.write_archives(pages, f"{scratch}/warc"), f"{scratch}/index")
    found = warc.find_captures(spark, shards, pages)
    want = []
    for i, h in html.items():
        first, payload = latest[h or ""], (h or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((i, len(payload), digest, *(("response", None) if first == i else ("revisit", first))))
    got = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").orderBy("page_id")
    assert [tuple(r) for r in got.collect()] == want
    empty = pages.limit(0)
    shards = warc.write_index(warc.write_archives(empty, f"{scratch}/none"), f"{scratch}/none_index")
    assert warc.find_captures(spark, shards, pages).count() == 0


def test_near_duplicates_equal_all_pairs(docs, none, texts):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {d: len(reference.shingles(t)) for d, t in texts.items()}
    assert {r.doc_id: r.component_id for r in rows} == reference.groups(texts)
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_large_candidate_sets_are_split_into_tiles(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 300)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == reference.groups(texts)


def test_many_short_texts_with_a_common_phrase_are_compared_quickly():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 1 << 63, 7, np.uint64)
    sets = [np.sort(np.append(shared, x)) for x in rng.integers(0, 1 << 63, 20_000, np.uint64)]
    sets += [np.append(sets[5][:-1], sets[5][-1]), shared[:6]]
    started = time.process_time()
    links = near_duplicates.verified_links(np.arange(len(sets)), sets, 80)
    assert {tuple(sorted(x)) for x in links} == {(5, 20_000)} and time.process_time() - started < 60


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges).count() == 201


def test_language_profiles(spark):
    # Made-up sentences in two invented languages.
    rows = [(i, ("wokka tuk wokkat " if i % 2 else "silé masilén ") * 9, ("wo", "si")[i % 2 == 0], "s", 0) for i in range(20)]
    train = spark.createDataFrame(rows, DOCUMENTS)
    ask = spark.createDataFrame([(1, "tuk wokka"), (2, "masilé"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(ask, language.learn_profiles(train)).collect()}
    assert found == {1: "wo", 2: "si", 3: "und", 4: "und", 5: "und"}
    assert {r.lang_pred for r in language.identify_language(ask, {}).collect()} == {"und"}


def test_unlearned_scripts_score_near_zero(spark):
    # Made-up sentences; no profile knows the letters of the second text.
    train = spark.createDataFrame([(1, "the river runs past the old mill and the town " * 5, "en", "s", 0)], DOCUMENTS)
    ask = spark.createDataFrame([(1, "the old town and the river"), (2, "река течёт мимо старой мельницы и города")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language.identify_language(ask, language.learn_profiles(train)).collect()}
    assert score[2] < 0.1 < 0.5 < score[1]


def test_many_languages_and_odd_texts(spark, none):
    # Forty invented languages, each with an ending of its own; their texts lie mixed in every partition.
    say = lambda k, n: f"{chr(97 + k % 26)}{'aeiou'[k // 26]}{chr(97 + k * 7 % 26)}os " * n
    train = spark.createDataFrame([(i, say(i % 40, 20), f"l{i % 40:02}", "s", 0) for i in range(200)], DOCUMENTS).repartition(4)
    profiles = language.learn_profiles(train)
    rows = [(k, say(k, 5)) for k in range(40)] + [(90, say(3, 100_000)), (91, say(3, 5)), (91, say(3, 5)), (None, say(3, 5))]
    found = language.identify_language(spark.createDataFrame(rows, "doc_id long, text string"), profiles).collect()
    assert len(profiles) == 40 and sorted((r.doc_id or 0, r.lang_pred) for r in found) == sorted(
        [(k, f"l{k:02}") for k in range(40)] + [(90, "l03"), (91, "l03"), (91, "l03"), (0, "l03")]
    )
    assert language.learn_profiles(none) == {} and language.identify_language(none, profiles).count() == 0


def test_held_out_language_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = jobs.document_languages(spark, base).where("held_out").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_toxicity_sees_through_disguise(spark):
    # Made-up labelled texts; "grobnik" plays the insult.
    clean = [(f"calm words number {i} about rivers and towns", 0) for i in range(80)]
    lexicon = toxicity.learn_lexicon([*clean, *((f"you grobnik number {i} and towns", 1) for i in range(30))])
    rows = [(1, "such a GR0BNIK!"), (2, "such a grоbnik"), (3, "rivers and towns"), (4, None), (5, "")]
    asked = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.score >= 0.5 for r in toxicity.score_toxicity(asked, lexicon).orderBy("doc_id").collect()] == [True, True, False, False, False]
    assert [r.doc_id for r in toxicity.drop_toxic(asked, lexicon).orderBy("doc_id").collect()] == [3, 4, 5]
    assert toxicity.drop_toxic(asked, toxicity.learn_lexicon([])).count() == 5


def test_long_texts_are_judged_like_short_ones():
    # Made-up labelled texts; "grobnik" plays the insult, which one clean text mentions.
    clean = [(f"calm words number {i} about rivers and towns", 0) for i in range(300)] + [("the word grobnik is rude", 0)]
    lexicon = toxicity.learn_lexicon([*clean, *((f"calm grobnik number {i} and towns", 1) for i in range(30))])
    found = lexicon.automaton()
    assert lexicon.score("calm grobnik and towns " * 50_000, found) >= 0.5
    assert lexicon.score("calm words about rivers and towns " * 50_000 + "grobnik", found) < 0.5


def test_exception_phrases_cancel_matches():
    lexicon = toxicity.Lexicon({" grob ": 5.0}, frozenset({" grob county "}))
    found = lexicon.automaton()
    assert lexicon.score("the grob county fair", found) < 0.5 < lexicon.score("what a grob day", found)


def test_credentials_are_found_by_what_they_are_assigned_to(spark):
    # Made-up tokens; the checksums stand behind a word that is mostly followed by prose.
    token = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'the token = "{token(i)}" of') for i in range(9)] + [(20, 'Token: "k7-short" now'), (21, f'lone "{token(21)}" here'), (22, "token = none")]
    # Contexts of any length count, however far away they stand.
    far, long_word = " " * 90, "reference" * 12
    rows += [(30 + i, f"{long_word}{far}192.0.2.{i}") for i in range(9)] + [(40, f"{long_word}{far}AB-77"), (41, f"{long_word[1:]}{far}AB-77")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.summarise_spans(docs, personal_data.personal_spans(docs)).collect()}
    assert all(got[i] == "id:12:54" for i in range(9))
    assert [got[i] for i in (20, 21, 22, 40, 41)] == ["id:7:17", "", "", "id:198:203", ""]


def test_mix_equals_a_plain_queue(docs, none):
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source", F.xxhash64("doc_id", F.lit(7)).alias("at")), "doc_id").collect()
    budget = round(1.5 * sum(r.size for r in rows))
    buckets = int(len(rows) ** 0.5)
    packets, taken = [], dict.fromkeys((r.doc_id for r in rows), 0)
    for source in (None, "s1", "s2"):
        own = sorted((r for r in rows if r.source == source), key=lambda r: (r.at % buckets, r.at))
        target, sent = own[0].target, 0
        packet = max(1, int(target / 1000))
        assert own[0].source_size == sum(r.size for r in own) and target <= 2 * own[0].source_size
        for r in own * 2:
            for at in range(0, r.size, packet):
                words = min(packet, r.size - at)
                if sent < target:
                    packets.append(((sent + words) / target, r.at, r.doc_id, words))
                sent += words
    left = budget
    for _, _, doc_id, words in sorted(packets):
        taken[doc_id] += min(words, left)
        left -= min(words, left)
    assert left == 0 and {r.doc_id: r.taken for r in rows} == taken
    for source in (None, "s1", "s2"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(1, own[0].target / 1000)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(budget, abs=1)
    assert mixing.mix_sources(none).count() == 0


def test_known_formats_and_contexts(spark, none):
    # Made-up personal data in documentation ranges; the last id is only known by its context.
    rows = [(i, f"é reach badge 4111 1111 1111 1111 or ref 192.0.2.{i} today") for i in range(12)] + [
        (20, "ref 77-33-1299-X and x@a.example, +1 (202) 555-0100 or 999.1.1.1"), (21, None), (22, "7" * 50_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = personal_data.personal_spans(docs)
    got = {r.doc_id: r for r in personal_data.summarise_spans(docs, spans).collect()}
    assert got[0].spans == "card:14:33,ip:41:50" and got[21].spans == got[22].spans == ""
    assert got[20].spans == "id:4:16,email:21:32,phone:34:51"
    assert got[20].base_sha256 == hashlib.sha256(b"email:21:32,phone:34:51").hexdigest()
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs, spans).collect()}
    assert redacted[0] == "é reach badge [CARD] or ref [IP] today" and redacted[21] is None and len(redacted[22]) == 50_000
    assert personal_data.redact(none, personal_data.personal_spans(none)).count() == 0


def test_every_format_teaches_its_contexts(spark):
    # Made-up personal data; the last rows hold values of no known format behind the same words.
    rows = [(i, f"phone +1 (202) 555-01{i:02} mail <user{'abcdefghijkl'[i]}@a.example> card 4111 1111 1111 1111 host 192.0.2.{i} since") for i in range(12)]
    rows += [(20, "phone 2025550199 now"), (21, "phone (202) 555-0199 now"), (22, "mail jo3[at]a.example"), (23, "host h-7 and room 7 or h-7"), (24, "gate 2025550199")]
    # "the" stands before known formats too, but mostly before other words.
    rows += [(30 + i, f"the 192.0.2.{i} " + "the river and the town " * 9) for i in range(9)] + [(40, "the 7086638319846192 of")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.summarise_spans(docs, personal_data.personal_spans(docs)).collect()}
    assert [got[i] for i in range(20, 25)] == ["id:6:16", "id:6:20", "id:5:21", "id:5:8", "id:5:15"]
    assert not any("id:" in got[i] for i in (*range(12), *range(30, 39), 40))


def test_quality_measures(docs, none, texts):
    rows = quality.judge_quality(docs).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.n_words == len(reference.WORD.findall(text)) and r.n_repeat_words == reference.repeated_words(text)
        lines = [x for x in text.split("\n") if reference.WORD.search(x)]
        assert r.word_chars == sum(map(len, reference.WORD.findall(text))) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert len(rows) == len(texts) and quality.judge_quality(none).count() == 0


def test_windows_with_close_hashes_are_no_repeats(spark):
    # The hashes of these two windows agree in their lower 43 bits.
    words = F.split(F.lit("w2438216 b c and w11221500 b c"), " ")
    assert spark.range(1).select(quality.repeated_words(words)).first()[0] == 0


def test_limits_follow_the_group(spark):
    # Made-up texts of 60 words: prose without symbols, a source that writes a symbol in every fourth word, and lone documents.
    text = lambda i, symbols: " ".join(f"word{chr(97 + k % 26)}{i}x{k}" + "#" * (k < symbols) for k in range(60))
    rows = [(i, text(i, 0), "aa", "prose", 0) for i in range(60)] + [(100 + i, text(i, 15), "aa", "code", 0) for i in range(60)]
    rows += [(200, text(0, 15), "aa", "prose", 0), (201, text(0, 1), "aa", "prose", 0), (202, text(0, 60).replace("#", "####"), None, "rare", 0)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, DOCUMENTS), prior=5).collect()}
    assert [d for d, k in sorted(kept.items()) if not k] == [200, 202]


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(np.round(rng.normal(size=(700, 4)), 1))]
    vectors[5:9] = [(5, None), (6, [0.0] * 4), (7, [1.0, None, 0.0, 0.0]), (8, [float("nan")] * 4)]
    vectors[30:60] = [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(30, 60)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=10, shard_rows=250).orderBy("query_id", "rank").collect()
    use = {i: np.float32(v).astype(float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    for q in (i for i in use if i % 20 == 0):
        score = {i: float(np.einsum("d,d->", use[q], v)) for i, v in use.items() if i != q}
        best = sorted(score, key=lambda i: (-round(score[i], 12), i))[:10]
        mine = [r for r in got if r.query_id == q]
        assert [r.rank for r in mine] == list(range(1, 11))
        assert [round(r.score, 9) for r in mine] == [round(score[i], 9) for i in best]


def test_a_looser_bound_still_finds_most_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(4000, 6)))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = lambda factor: {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 40 = 0"), factor=factor).collect()}
    exact = found(1.0)
    assert len(exact) == 2000 and len(exact & found(1.2)) >= 0.9 * len(exact)
    assert neighbours.nearest_neighbours(frame.limit(0), frame).count() == 0


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: without an id, repeated whole, repeating an id with another text, and with columns named like those of joined tables."""
    names = ["of", "hash", "cuts", "taken_id", "times", "labelled_id", "toxic", "component_id", "a.b"]
    mail, ip = "one two three four five six seven x@a.example", "this text has 192.0.2.77 in it and no more"
    rows = [(None, mail), (None, None), (1, mail), (1, mail), (2, ip), (2, mail + " end"), (3, ""), (4, mail), (5, ip)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` int" for n in names)
    return spark.createDataFrame([(*r, None, "s", *range(len(names))) for r in rows], schema).repartition(3)


def test_odd_rows_have_defined_groups(odd):
    rows = near_duplicates.near_duplicate_groups(odd).collect()
    # Both texts of document 2 make it one node: it links with 1 and 4 by the one and with 5 by the other.
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.n_shingles) == [(0, None), (1, 1), (1, 1), (2, 1), (2, 1), (4, 1), (5, 1)]
    assert all(r.component_id is None for r in rows if r.doc_id is None) and len(rows) == odd.count()


def test_odd_rows_keep_their_own_personal_data(odd):
    spans = personal_data.personal_spans(odd)
    got = sorted((r.doc_id or 0, r.spans) for r in personal_data.summarise_spans(odd, spans).collect())
    mail, ip = "email:34:45", "ip:14:24"
    assert got == sorted([(0, mail), (0, ""), (1, mail), (1, mail), (2, ip), (2, mail), (3, ""), (4, mail), (5, ip)])
    redacted = personal_data.redact(odd, spans)
    assert redacted.columns == odd.columns and redacted.where("text like '%[EMAIL]%'").count() == 5


def test_odd_pages_and_vectors(spark, scratch):
    pages = spark.createDataFrame([(None, "http://a.example", "x"), (1, None, "x"), (1, None, "x"), (2, "http://a.example", "y")], "page_id long, url string, html string")
    found = warc.find_captures(spark, warc.write_index(warc.write_archives(pages, f"{scratch}/w"), f"{scratch}/i"), pages).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found) == [(0, "revisit", 1), *[(1, "response", None)] * 2, (2, "response", None)]
    rows = [(None, [9.0, 9.0]), (0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 1.0]), (1, [5.0, 5.0]), (2, [3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3.0)]


def test_packing_leaves_no_words_in_worker_memory(spark):
    docs = spark.range(0, 400, 1, 8).selectExpr("id as doc_id", "concat('word', id, ' another', id) as text")
    path = jobs.vocabulary()
    packing.pack_documents(docs, path).collect()

    def held(batches):
        for batch in batches:
            words = encoder(path)
            yield pa.record_batch({"id": pa.array([len(words) + len(words.older) + len(words.pieces)] * batch.num_rows, pa.int64())})

    assert {r.id for r in spark.range(0, 400, 1, 8).mapInArrow(held, "id long").collect()} == {0}
