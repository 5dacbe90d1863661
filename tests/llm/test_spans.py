"""Places of matches and what replaces them, against Python's own expressions, also with thousands of matches in one text."""

import random
import re

import pytest
from pyspark.sql import functions as F

from playloom.llm import licenses, secrets
from playloom.llm.spans import CHUNK, match_spans, without_spans

SIZES = [0, 1, CHUNK - 1, CHUNK, CHUNK + 1, 5000]


@pytest.mark.parametrize("n", SIZES)
def test_matches_and_their_removal(spark, n):
    pick = random.Random(n)
    text = "".join(pick.choice(["xx", "é", " ", "\n", "日本"]) + "a" * pick.randrange(1, 5) for _ in range(n)) + "end"
    col = F.col("text")
    found = match_spans(col, "a+", lambda hit: F.length(hit) > 1)
    row = spark.createDataFrame([(text,)], "text string").select(found.alias("spans"), without_spans(col, found, "[]").alias("left")).first()
    assert [tuple(s) for s in row.spans] == [m.span() for m in re.finditer("a+", text) if len(m[0]) > 1]
    assert row.left == re.sub("aa+", "[]", text)


def test_overlapping_spans_leave_one_mark(spark):
    spans = F.array(*(F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in [(1, 6), (2, 4), (5, 7), (7, 8)]))
    assert spark.createDataFrame([("0123456789",)], "text string").select(without_spans(F.col("text"), spans, "#")).first()[0] == "0##89"


def test_text_of_fifty_thousand_credentials(spark):
    # Made-up access key ids.
    keys = [f"AKIAABCDEFGH{i:08d}" for i in range(50_000)]
    docs = spark.createDataFrame([(" ; ".join(keys),)], "text string")
    model = secrets.RandomStrings((0,) * len(secrets.SYMBOLS) ** 2)
    row = secrets.redact_secrets(secrets.find_secrets(docs, model)).select(F.size("secrets").alias("n"), "text").first()
    assert row.n == len(keys) and row.text == " ; ".join(["[SECRET]"] * len(keys))


def test_contained_licenses_go(spark):
    pick = random.Random(1)
    priorities = sorted({r["priority"] for r in licenses.rules()})
    hits = [(a, a + pick.randrange(1, 30), pick.choice(priorities), pick.choice("ab"), 0.5) for a in (pick.randrange(900) for _ in range(700))]
    out = "array<struct<start:int,end:int,priority:int,label:string,score:double>>"
    got = spark.createDataFrame([(hits,)], f"hits {out}").select(licenses._without_contained(F.col("hits"), out)).first()[0]
    hides = lambda b, a: b[0] <= a[0] and b[1] >= a[1] and (b[2] < a[2] or (b[2] == a[2] and b[1] - b[0] > a[1] - a[0]))
    assert [tuple(h) for h in got] == sorted(a for a in hits if not any(hides(b, a) for b in hits))


def test_text_of_thousands_of_license_names(spark):
    docs = spark.createDataFrame([("\n".join(["Under the MIT license."] * 10_000),)], "text string")
    row = licenses.find_licenses(docs).select("phrases", F.size("licenses").alias("n")).first()
    assert [p.word for p in row.phrases] == list(range(0, 40_000, 4)) and row.n == 10_000
