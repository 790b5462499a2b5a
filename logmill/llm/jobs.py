"""The corpus operators applied to stored tables: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.context import new_run_dir
from logmill.llm import (
    language, merkle, mixing, near_duplicates, neighbours, orc_ids, packing, personal_data, prefix_trie, quality, token_counts, toxicity, warc
)
from logmill.llm.common import stored
from logmill.sources.tables import read_table_named


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file, by default the one the corpus jobs tokenize with, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_of(doc_id: str, folds: int) -> Column:
    """A stable fold of each document, to keep some labelled rows out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens go when the corpus is packed into sequences of 4096 tokens."""
    docs = read_table_named(spark, base_dir, "documents")
    pieces = stored(packing.token_pieces(docs, vocabulary(), 4096, end_id=1).drop("ids"), "pieces")
    return packing.assign_sequences(pieces, 4096)


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token ids in document order and report what the files hold."""
    docs = read_table_named(spark, base_dir, "documents")
    path = orc_ids.write_token_ids(docs, new_run_dir(spark, "token_ids"), vocabulary(), end_id=2)
    return orc_ids.with_checksum(orc_ids.read_token_ids(spark, path))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as a WARC record, index the archives, and look every page up again."""
    pages = read_table_named(spark, base_dir, "pages")
    run = new_run_dir(spark, "archives")
    shards = warc.write_index(warc.write_archives(pages, f"{run}/warc"), f"{run}/index")
    found = warc.find_captures(spark, shards, pages)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table_named(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table_named(spark, base_dir, "documents")
    held_out = fold_of("doc_id", 4) == 2
    found = language.identify_language(docs, language.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table_named(spark, base_dir, "documents")
    held_out = fold_of("doc_id", 5) == 0
    labels = read_table_named(spark, base_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(toxicity.sample_labelled(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_sources(read_table_named(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spans of personal data in every document."""
    docs = read_table_named(spark, base_dir, "documents")
    return personal_data.summarise_spans(docs, personal_data.personal_spans(docs))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality measures of every document and whether its language and source keep it."""
    return quality.judge_quality(read_table_named(spark, base_dir, "documents"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = read_table_named(spark, base_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def conversation_trie(spark: SparkSession, base_dir: str) -> DataFrame:
    """The beginnings that conversations share when up to three first turns come from every twentieth one."""
    conv_id = F.col("conv_id")
    borrowed = fold_of("conv_id", 4)
    return prefix_trie.prefix_trie(read_table_named(spark, base_dir, "conversations"), conv_id - conv_id % 20, borrowed, most=3)


def proven_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in a hash tree, and whether half of them still verify once their line breaks are lost."""
    leaf = lambda text: merkle.row_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    altered = F.when(fold_of("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = read_table_named(spark, base_dir, "documents")
    rows = docs.select(F.col("doc_id").alias("id"), F.col("source").alias("grp"), leaf(F.col("text")).alias("leaf"), leaf(altered).alias("now"))
    proven = merkle.manifest(rows).withColumn("folded_root", merkle.folded(F.col("now"), F.col("proof")))
    return proven.select(
        F.col("id").alias("doc_id"), "leaf", F.col("group_root").alias("subroot"), "root",
        F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts.count_tokens(read_table_named(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
