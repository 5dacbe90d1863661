"""Stretches of words that repeat with a period, such as a phrase said over and over, found while the words arrive.

Catchers wait on blocks of words. A catcher holds the words of three or four neighbouring blocks of a power-of-two size, set up as
soon as they are complete, and looks for the next copy of these words, about as far away as they are long. Every word
that arrives ends one suffix of each catcher length, and at each distance only one catcher is due for it, so a word costs two
comparisons per block size. A copy makes a square, and squares of neighbouring catchers at the same distance
merge into a run. As a catcher is at least as long as the period it watches for, the nearest copy inside a
run of three periods lies exactly one period away.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from playloom.llm.batches import mixed, space_words, with_computed, word_hashes

# The shortest run, in words, and how often its period has to fit into it. The catchers rely on at least these.
SHORTEST, REPEATS = 24, 3
_PIECE = 1 << 16
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


class SquareCatcher:
    """Runs in a sequence of 64-bit word hashes that arrives in pieces of any size."""

    def __init__(self) -> None:
        # Hashes of all stretches of 1, 2, 4, ... words, by start.
        self._windows = [np.empty(0, np.uint64)]
        # For each (block size, catcher length): the next suffix to compare, and the squares caught as (catcher, distance).
        self._next: dict[tuple[int, int], int] = {}
        self._squares: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}

    def append(self, words: np.ndarray) -> None:
        """Take in the next words, and catch the squares that they complete."""
        self._windows[0] = np.concatenate([self._windows[0], words])
        n = len(self._windows[0])
        level = 1
        while 1 << level <= n:
            if level == len(self._windows):
                self._windows.append(np.empty(0, np.uint64))
            half, known = self._windows[level - 1], self._windows[level]
            new = half[len(known):n - (1 << level) + 1], half[len(known) + (1 << level - 1):]
            self._windows[level] = np.concatenate([known, mixed(new[0] * _ODD + new[1])])
            level += 1
        for block, length in _catchers(n):
            self._catch(block, length, n)

    def _catch(self, block: int, length: int, n: int) -> None:
        first = self._next.get((block, length), length - block + 1)
        suffixes = np.arange(first, n - length + 1)
        if not len(suffixes):
            return
        self._next[block, length] = n - length + 1
        due = -(-suffixes // block) * block - length
        suffixes, due = suffixes[due >= 0], due[due >= 0]
        size = length.bit_length() - 1
        same = self._windows[size][due] == self._windows[size][suffixes]
        if length != 1 << size:
            rest, skip = self._windows[size - 1], 1 << size
            same &= rest[due + skip] == rest[suffixes + skip]
        due, gaps = due[same], (suffixes - due)[same]
        if len(due):
            self._squares.setdefault((block, length), []).append((due, gaps))

    def runs(self, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run so far, by start, then period. A run is as long as it can be, has its
        smallest period, at least ``shortest`` words and ``repeats`` periods."""
        if shortest < SHORTEST or repeats < REPEATS:
            raise ValueError(f"runs are found from {SHORTEST} words and {REPEATS} periods on")
        words, periods = self._windows[0], {}
        # From short distances to long ones: a run that is met again at a multiple of its period is known by then.
        for block, length in sorted(self._squares, key=lambda key: key[1]):
            caught, gaps = (np.concatenate(part) for part in zip(*self._squares[block, length]))
            caught, nearest = np.unique(caught, return_index=True)
            gaps = gaps[nearest]
            breaks = np.flatnonzero((np.diff(caught) != block) | (np.diff(gaps) != 0))
            firsts, lasts = np.append(0, breaks + 1), np.append(breaks, len(caught) - 1)
            most = caught[lasts] - caught[firsts] + length + gaps[firsts] + 2 * block
            long_enough = most >= np.maximum(shortest, repeats * gaps[firsts])
            for i, j in zip(firsts[long_enough], lasts[long_enough]):
                period, start, end = int(gaps[i]), int(caught[i]), int(caught[j]) + length
                start -= _agreeing(words[:start][::-1], words[period:start + period][::-1])
                end += period + _agreeing(words[end:len(words) - period], words[end + period:])
                if end - start >= max(shortest, repeats * period):
                    periods.setdefault((start, end), period)
        return sorted((start, end - start, period) for (start, end), period in periods.items())


def _catchers(n: int):
    """(block size, catcher length) of all catchers that can belong to a run within ``n`` words."""
    yield 8, 8  # for periods up to 8 words; the others watch for more than length - block, up to length
    block = 4
    while REPEATS * (2 * block + 1) <= n:
        yield block, 3 * block
        yield block, 4 * block
        block *= 2


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal in two arrays of one length."""
    at, size = 0, 64
    while at < len(a):
        differ = a[at:at + size] != b[at:at + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 2
    return len(a)


def word_runs(words: list[bytes], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a list of words."""
    if len(words) < shortest:
        return []
    catcher = SquareCatcher()
    hashes = word_hashes(words)
    for at in range(0, len(hashes), _PIECE):
        catcher.append(hashes[at:at + _PIECE])
    return catcher.runs(shortest, repeats)


def find_periodic_runs(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of each text, and ``collapsed``, its words with only the first period of each run.

    Words stand between ASCII white space and are numbered from 0. ``collapsed`` joins the words that stay by single spaces. Runs may
    overlap; a word goes if any of them repeats it. A null or short text has no runs. Columns of ``docs`` with these names are replaced.
    """
    def build():
        def describe(text):
            words = space_words(text)
            runs = word_runs(words, shortest, repeats)
            repeated = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                repeated[start + period] += 1
                repeated[start + length] -= 1
            kept = words if not runs else [w for w, r in zip(words, np.cumsum(repeated).tolist()) if not r]
            return [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(kept).decode("utf-8", "surrogatepass")
        return describe

    return with_computed(docs, [text_col], "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", build)
