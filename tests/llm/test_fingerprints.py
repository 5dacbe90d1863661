"""Fingerprints: their likeness against shared shingles counted one by one. All texts are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from playloom.llm.fingerprints import add_fingerprints, as_text, likeness


def shingles(text, n=5):
    words = text.split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string").repartition(4)
    both = add_fingerprints(add_fingerprints(rows, "a", "fa"), "b", "fb")
    return [tuple(r[1:]) for r in sorted(both.select("i", likeness("fa", "fb"), as_text("fa"), as_text("fb")).collect())]


def test_likeness_estimates_shared_shingles(spark):
    rng, pairs = random.Random(8), []
    for _ in range(300):  # from a few words, which leave most bins empty, to thousands
        words = [str(rng.randrange(10**6)) for _ in range(rng.choice([8, 30, 100, 400, 3000]))]
        changed = int(len(words) * rng.random())
        pairs.append((" ".join(words), " ".join([str(rng.randrange(10**6)) for _ in range(changed)] + words[changed:])))
    errors = []
    for (a, b), (near, *_) in zip(pairs, compared(spark, pairs)):
        a, b = shingles(a), shingles(b)
        errors.append(near - len(a & b) / len(a | b))
    assert np.std(errors) < 0.06 and abs(np.mean(errors)) < 0.02


def test_odd_texts(spark):
    long = " ".join(str(i % 977) for i in range(50_000))
    pairs = [("", None), ("", " \t\n"), ("word", ""), ("one two", " one\n two "), ("one two", "two one"), ("a " * 500, "a " * 5), ("été 日本", "été 日本"), (long, long + "."), ("x" * 100_000, "y" * 100_000)]
    got = compared(spark, pairs)
    assert [round(near, 1) for near, *_ in got] == [1, 1, 0, 1, 0, 1, 1, 1, 0]
    assert [(len(a), len(b)) for _, a, b in got] == [(0, 0), (0, 0), (128, 0)] + [(128, 128)] * 6


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "same words here", "x", 5), (1, "same words here", "x", 5), (2, None, None, None)], "`row` long, `the.text` string, step string, fingerprint long")
    got = add_fingerprints(docs, "the.text")
    assert got.columns == ["row", "the.text", "step", "fingerprint"]
    rows = got.orderBy("row").collect()
    assert rows[0] == rows[1] and len(rows[0].fingerprint) == 8 and rows[2].fingerprint == []
    assert add_fingerprints(docs.limit(0), "the.text").count() == 0


def test_only_column_expressions(spark):
    plan = add_fingerprints(spark.createDataFrame([("a",)], "text string").select(F.upper("text").alias("text")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
