"""Operators keep columns of the given table, whatever their names. The text is made up for the test."""

import pytest
from pyspark.sql import functions as F

from playloom.llm import bpe, fingerprints, licenses, periodic_runs, pii, secrets, sharding, token_counts
from playloom.llm.queries import vocabulary

NAMES = ["first", "after", "arc", "_line", "row", "step", "start", "end", "kind", "label", "word", "found", "at", "last", "total", "bin", "_at", "_arc", "_rank"]
TEXT = "released under the mit license, password=hunter2hunter2 by ann.lee@mail.example.org"
OPERATORS = {
    "encoding": lambda df: bpe.encode_texts(df, vocabulary()),
    "secrets": lambda df: secrets.redact_secrets(secrets.find_secrets(df, secrets.fit_random_strings(df.select("text", F.lit(False).alias("is_random")))), mark="-"),
    "licenses": licenses.find_licenses,
    "personal data": lambda df: pii.replace_personal_data(df, b"key"),
    "token counts": lambda df: token_counts.count_section_tokens(df, vocabulary()),
    "shards": lambda df: sharding.assign_shards(df, 2, ["after", "text"]),
    "fingerprints": fingerprints.add_fingerprints,
    "periodic runs": periodic_runs.find_periodic_runs,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_stay(spark, name):
    df = spark.createDataFrame([(TEXT, *range(len(NAMES))), (None, *[None] * len(NAMES))], f"text string, {', '.join(f'{n} int' for n in NAMES)}")
    got = OPERATORS[name](df)
    assert sorted((tuple(r) for r in got.select(*NAMES).collect()), key=str) == sorted([tuple(range(len(NAMES))), (None,) * len(NAMES)], key=str)
    assert len(got.columns) > len(df.columns)
