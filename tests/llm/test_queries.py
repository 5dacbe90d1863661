"""Each corpus query against a plain Python version, on tables with odd rows."""

import os
import random
import zlib

import pytest

import corpus_pipeline
from playloom.llm import queries as Q
from playloom.llm import secrets


def rows(df, *columns):
    got = df.select("doc_id", *columns).collect()
    assert len({r[0] for r in got}) == len(got)
    return {r[0]: tuple(r[1:]) for r in got}


def test_random_strings_are_found_whole_after_any_neighbour(spark):
    keys = ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYzR8kQ2mT4v", "q7Zt9XbK2mVw4RjL8sPd6GhN"]  # made up for the test
    around = ["AWS_SECRET_ACCESS_KEY={}", "private_key={} ", "auth={}&x=1", "https://files.example.org/a?sig={}", "\u201c{}\u201d", "\u5bc6\u94a5\uff1a{}\u3002",
              "\u5bc6\u94a5{}\u7684", "see {}, please"]
    texts = [(form.format(key), form.format("[SECRET]")) for form in around for key in keys]
    plain = "name=internationalization_settings \u201cmisunderstandings\u201d"
    rng = random.Random(3)
    samples = [("".join(rng.choices(secrets.SYMBOLS, k=40)), True) for _ in range(500)]
    samples += [(w, False) for w in "international settings misunderstandings localization name https files example private access".split()] * 200
    fitted = secrets.fit_random_strings(spark.createDataFrame(samples, "text string, is_random boolean"))
    found = secrets.redact_secrets(secrets.find_secrets(spark.createDataFrame([*texts, (plain, plain)], "text string, expected string"), fitted))
    assert [r.text for r in found.collect()] == [e for _, e in texts] + [plain]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (Q.encoded_documents, Q.document_secrets, Q.benchmark_overlap, Q.document_licenses, Q.surrogate_documents, Q.near_duplicate_documents,
                  Q.line_token_counts, Q.document_toxicity, Q.document_shards, Q.document_quality, corpus_pipeline.run):
        assert query(spark, str(tmp_path)).count() == 0
