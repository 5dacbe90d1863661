"""Periodic runs against trying every period at every place. All texts are made up for the test."""

import random

import numpy as np
import pytest

from playloom.llm.batches import word_hashes
from playloom.llm.periodic_runs import SquareCatcher, find_periodic_runs, word_runs


def every_run(words, shortest=24, repeats=3):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(shortest, repeats * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng):
    """Words of a small vocabulary, with phrases said between one and six times, themselves repetitive at times."""
    words, letters = [], rng.choice(["a", "ab", "abc", "abcde"])
    for _ in range(rng.randint(0, 12)):
        phrase = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 9, 12, 13, 16, 17, 24, 25, 33, 40]))
        if rng.random() < 0.2:
            phrase = ["a"] * len(phrase) + ["b"]
        words += (phrase * 6)[:int(len(phrase) * rng.uniform(1, 6))] + rng.choices(letters, k=rng.randint(0, 9))
    return [w.encode() for w in words]


def test_runs_equal_every_period_tried():
    rng, total = random.Random(4), 0
    for _ in range(800):
        words = repetitive(rng)
        expected = every_run(words)
        assert word_runs(words) == expected
        total += len(expected)
    assert total > 800


def test_pieces_of_any_size_give_the_same_runs():
    rng = random.Random(9)
    for _ in range(100):
        words, catcher = repetitive(rng), SquareCatcher()
        hashes, at = word_hashes(words), 0
        while at < len(hashes):
            step = rng.choice([1, 2, 7, 60])
            catcher.append(hashes[at:at + step])
            at += step
        assert catcher.runs() == word_runs(words)


def test_long_texts_take_time_in_proportion():
    same, cycle = np.zeros(300_000, np.uint64), np.arange(300_000, dtype=np.uint64) % np.uint64(70_001)
    for words, expected in ((same, [(0, 300_000, 1)]), (cycle, [(0, 300_000, 70_001)])):
        catcher = SquareCatcher()
        catcher.append(words)
        assert catcher.runs() == expected


def test_fewer_periods_than_the_catchers_need_are_refused():
    with pytest.raises(ValueError):
        word_runs([b"a"] * 30, repeats=2)


def test_texts_keep_one_period(spark):
    told = "once upon a time " * 7
    texts = [f"it began {told}and  ended", told, "a b " * 11, "", None, " \t\n", "short", "x " * 24 + "é " * 30]
    # Columns named like the results are replaced, others stay.
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in enumerate([*texts, texts[0]])], "id long, body string, runs string, start long").repartition(3)
    got = {r.id: r for r in find_periodic_runs(docs, "body").collect()}
    runs = {i: [(r.start, r.length, r.period) for r in row.runs] for i, row in got.items()}
    assert runs == {0: [(2, 28, 4)], 1: [(0, 28, 4)], 2: [], 3: [], 4: [], 5: [], 6: [], 7: [(0, 24, 1), (24, 30, 1)], 8: [(2, 28, 4)]}
    assert [got[i].collapsed for i in range(8)] == ["it began once upon a time and ended", "once upon a time", "a b " * 10 + "a b", "", "", "", "short", "x é"]
    assert [got[i].body for i in range(9)] == [*texts, texts[0]] and got[5].start == 5
    assert find_periodic_runs(docs.limit(0), "body").count() == 0
