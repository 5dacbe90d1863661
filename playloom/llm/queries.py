"""Corpus queries: each applies one operator to the whole ``documents`` table of a folder.

Every function takes the session and the folder, and returns one row per document. Contents are compared by
digests: SHA-256 of lists written with commas, and of texts in UTF-8.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.llm import bpe, decontaminate, licenses, near_dedup, pii, quality, secrets, sharding, token_counts, toxicity
from playloom.sources.tables import read_table


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def _sha256(text) -> "F.Column":
    return F.sha2(F.encode(text, "utf-8"), 256)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    definition = vocabulary()
    coded = bpe.encode_texts(_documents(spark, base).select("doc_id", "text"), definition).drop("text")
    return bpe.decode_texts(coded, definition).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials and random strings in every document, by kind and place."""
    docs = _documents(spark, base).select("doc_id", "text")
    model = secrets.fit_random_strings(secrets.sample_strings(docs))
    found = secrets.find_secrets(docs, model).drop("text")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        _sha256(places(F.filter("secrets", lambda s: s["kind"] != "random"))).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"), count("random").alias("n_random"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document stand in runs of ten words of a benchmark item, and of which items."""
    found = decontaminate.find_benchmark_runs(_documents(spark, base).select("doc_id", "text"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", decontaminate.hit_words("hit_ranges").alias("n_hit"),
                        F.size("hit_items").cast("bigint").alias("n_items"), _sha256(F.array_join("hit_items", ",")).alias("items_sha256"),
                        (F.size("hit_ranges") > 0).alias("contaminated"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.find_licenses(_documents(spark, base).select("doc_id", "text")).drop("text")
    phrases = F.transform("phrases", lambda p: p["label"])
    labels = F.concat(phrases, F.transform("licenses", lambda r: r["label"]))
    sure = F.concat(F.transform("phrases", lambda p: F.lit(1.0)), F.transform("licenses", lambda r: r["score"]))
    return found.select("doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
                        F.array_min("phrases")["word"].alias("first_word"), F.array_max("phrases")["word"].alias("last_word"),
                        F.array_join(F.array_sort(F.array_distinct(phrases)), ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
                        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"))


def surrogate_documents(spark: SparkSession, base: str, key: bytes = b"example key") -> DataFrame:
    """Every document with personal data replaced by surrogates, and how much there was. Pass a key of your own."""
    found = pii.replace_personal_data(_documents(spark, base).select("doc_id", "text"), key)
    return found.select("doc_id", F.size("entities").cast("bigint").alias("n_entities"), (F.size("entities") > 0).alias("has_personal_data"),
                        F.array_join(F.array_sort(F.array_distinct(F.transform("entities", lambda e: e["kind"]))), ",").alias("kinds"), "text")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 80 per cent similar."""
    return near_dedup.near_duplicates(_documents(spark, base), shingle_words=4, percent=80)


def line_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_section_tokens(_documents(spark, base).select("doc_id", "text"), vocabulary()).drop("text")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones: 0 harmless, 1 toxic."""
    docs = _documents(spark, base).select("doc_id", "text")
    grades = read_table(spark, base, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.score_severity(docs, toxicity.fit_severity_model(docs, grades)).drop("text")


def document_shards(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """A shard and a place in it for every document, with equal numbers of documents in all shards."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, base).select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    return sharding.assign_shards(rows, shards, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts, probability and verdict of every document."""
    docs = _documents(spark, base).select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_table(spark, base, "labels"))
    return quality.score_quality(docs, model).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                     "base_failed", "kept", "quality")
