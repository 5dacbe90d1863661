"""From raw documents to token ids: a pipeline of five stages.

Each stage reads what the one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.llm import bpe, decontaminate, near_dedup, quality, secrets
from playloom.llm.queries import vocabulary
from playloom.llm.tables import written
from playloom.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules and the classifier keep."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.where("kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; rows without an id come last."""
    # Ids may repeat or be missing, so rows are numbered, and kept on disk so that their numbers stay.
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "_row").alias("key"), "text")
    groups = near_dedup.near_duplicates(keyed, id_col="key")
    dropped = groups.where("NOT kept").select(F.col("key._row").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no full run of words of a benchmark item; items too short for one, which any text may hold, drop none."""
    found = decontaminate.find_benchmark_runs(docs, read_table(spark, sf_dir, "benchmark"), least_words=decontaminate.WINDOW_WORDS)
    return found.where(F.size("hit_ranges") == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    model = secrets.fit_random_strings(secrets.sample_strings(docs))
    clean = secrets.redact_secrets(secrets.find_secrets(docs, model))
    changed = F.size("secrets") > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    coded = bpe.encode_texts(docs, vocabulary())
    return coded.select("doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_text),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, writing each one's result before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
