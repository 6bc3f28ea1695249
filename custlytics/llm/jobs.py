"""Corpus jobs: each applies one operation to a whole table and returns a row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.llm import bpe_transducer, content_sort, language_id, order_minhash, packing, page_archive, \
    personal_data, quality_rules, repeated_spans, source_mixing, trie_token_counts
from custlytics.session import shared_dir

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _vocabulary(name: str) -> str:
    """A file in the folder of public tokenizers, which ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements, failed rules and the keep-or-drop verdict of every document."""
    rows = quality_rules.ledger(_table(spark, root, "documents"))
    base = F.col("failed_rules").bitwiseAND(F.lit(quality_rules.rule_mask(["too_few_words", "repeated_words"]))) != 0
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & quality_rules.passes("standard")).alias("kept"), "failed_rules")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts and whether it is the copy to keep."""
    return content_sort.duplicate_groups(_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in training sequences of up to 1024 tokens, with a checksum of its ids."""
    return packing.pack(_table(spark, root, "documents"), _vocabulary(BYTE_BPE_FILE)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_group")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return trie_token_counts.token_counts(_table(spark, root, "documents"), _vocabulary(PIECE_FILE))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = _table(spark, root, "documents")
    model = language_id.fit(docs.filter(~held_out))
    return language_id.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    vocabulary = _vocabulary(BYTE_BPE_FILE)
    coded = bpe_transducer.decode(
        bpe_transducer.encode(_table(spark, root, "documents"), vocabulary), vocabulary)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document, with the words that reveal it."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    counts = [personal_data.count_spans("base_spans", kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.describe_spans(F.col("base_spans")), 256).alias("base_sha256"),
        personal_data.describe_spans(F.array_sort(F.concat("base_spans", "term_spans"))).alias("spans"))


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read the archive back: payload size, digest and kind of each record."""
    folder = shared_dir(spark, "page_archive")
    page_archive.write_archive(_table(spark, root, "pages"), folder)
    return page_archive.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicates and whether it is the one to keep."""
    return order_minhash.near_duplicate_classes(_table(spark, root, "documents")).select(
        "doc_id", "class_id", "class_size", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the rest."""
    return repeated_spans.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's share of a weighted mixture and the words that the mixture takes from it."""
    documents, pieces = source_mixing.mix(_table(spark, root, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.count_distinct("shard").alias("n_shards"))
    return documents.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("n_shards", F.lit(0)).alias("n_shards"))
