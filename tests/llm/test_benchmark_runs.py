"""The search for benchmark runs against a comparison of all windows of words."""

import random

import pytest

from playloom.llm.decontaminate import BenchmarkSearch, plain_words


def expected(items, length, text):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(length, len(own))
        runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), hit, sorted(x for x in found if x is not None)


@pytest.mark.parametrize("seed", range(40))
def test_all_runs_are_found(seed):
    pick = random.Random(seed)
    vocabulary = ["a", "bb", "the", "naïve", "слово", "x" * pick.choice([5, 40, 300]), "longerword", "7"][:pick.randrange(2, 9)]
    some = lambda most: pick.choice([" ", ", ", "\n"]).join(pick.choice(vocabulary) for _ in range(pick.randrange(most)))
    items = [(pick.choice(["p", "q", None, str(i)]), some(pick.choice([4, 30]))) for i in range(12)]
    search = BenchmarkSearch(items, length=pick.choice([3, 10]))
    for text in [some(200), some(12), "", None, "  ", some(40) + items[3][1] + some(40)]:
        n, ranges, found = search.find(text, None, None)
        covered = {i for r in ranges for i in range(r["first"], r["after"])}
        assert (n, covered, found) == expected(items, search._length, text)


def test_no_words_to_find():
    assert BenchmarkSearch([("a", "?!")], 10).find("some words", None, None) == (2, [], [])
    assert BenchmarkSearch([], 10).find(None, None, None) == (0, [], [])
