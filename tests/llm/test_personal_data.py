"""Surrogates of numbers and addresses. All persons, numbers and addresses are made up for the test."""

import itertools
import re

from playloom.llm import pii


def replaced(spark, texts):
    rows = pii.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "i long, text string"), b"key of the test").collect()
    return [r.text for r in sorted(rows)]


def test_a_number_has_one_surrogate_in_any_format(spark):
    numbers = ["+44 1632 960961", "+441632960961", "+44-1632-960961", "+1 988 555 2485", "+19885552485", "+353 20 915 1234", "+353209151234"]
    digits = [re.sub(r"\D", "", t) for t in replaced(spark, numbers)]
    assert digits[0] == digits[1] == digits[2] and digits[3] == digits[4] and digits[5] == digits[6]
    assert (digits[0][:2], digits[3][0], digits[5][:3]) == ("44", "1", "353")
    assert not set(digits) & {re.sub(r"\D", "", n) for n in numbers}


def test_different_originals_never_share_a_surrogate():
    surrogates = pii.Surrogates(b"key of the test")
    phones = [f"+4416329{i:05}" for i in range(20_000)]
    assert len({surrogates.of("phone", p) for p in phones}) == len(phones)
    addresses = [f"10.{a}.{b}.7" for a, b in itertools.product(range(100), range(100))]
    assert len({surrogates.of("ip", a) for a in addresses}) == len(addresses)


def test_long_words_are_passed_quickly(spark):
    texts = ["A1b2" * 250_000, "a-b_" * 250_000, "x" * 1_000_000 + " ann.lee@mail.example.org", "9" * 1_000_000]
    got = replaced(spark, texts)
    assert got[0] == texts[0] and got[1] == texts[1] and got[3] == texts[3]
    assert got[2].startswith("x" * 1_000_000 + " ") and "ann.lee" not in got[2] and got[2].endswith(".org")
