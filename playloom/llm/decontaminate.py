"""Benchmark decontamination: find where documents contain runs of words of benchmark items.

Texts are reduced to lower-case words with one space between, so a run of words is a byte
string. All runs of all items are sought at once: a table says for each short block of bytes how far the
search may jump when the block ends the current position, blocks that no run contains
allow the longest jump, and only where a run may end are the runs with that ending compared. Documents
are read in a single pass without a shuffle; a benchmark larger than ``block_bytes`` is split over several passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.llm.batches import mixed, with_computed

WINDOW_WORDS = 10
# Benchmark text, in UTF-8 bytes, whose runs are sought in one pass and held by every Python process.
BLOCK_BYTES = 16_000_000

# Lower-case ASCII letters, digits and every byte of a non-ASCII character are parts of words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
# Runs shorter than this are sought apart, since the shortest run limits every jump.
_SHORT = 24


def plain_words(text: str | None) -> list[bytes]:
    """The text's lower-case words without punctuation."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


class RunSearch:
    """Finds every occurrence of many byte strings, jumping over text that can't hold any.

    The strings are stretches ``[start, end)`` of ``buffer``. They stay there: what is kept for each is its place, in arrays.
    """

    def __init__(self, buffer: bytes, starts: np.ndarray, ends: np.ndarray):
        self._least = least = int((ends - starts).min())
        self._block = block = min(8, least)
        self._back = min(block, least - block)
        # Eight places for each byte of text, so that few blocks share one by chance; sharing only shortens jumps.
        self._bits = max(10, (8 * len(buffer)).bit_length())
        grams = self._grams(buffer)
        self._jump = np.full(1 << self._bits, min(255, least - block + 1), np.uint8)
        for end in range(max(block, least - 254), least + 1):  # later, shorter jumps replace longer ones
            self._jump[self._places(grams[starts + (end - block)])] = least - end
        endings = self._endings(grams, starts + (least - block))
        order = np.argsort(endings, kind="stable")
        self._buffer, self._starts, self._ends, self._runs, self._keys = buffer, starts[order], ends[order], order, endings[order]

    def _grams(self, text: bytes) -> np.ndarray:
        """The block that begins at each byte, as a number."""
        whole = np.ndarray(len(text) - self._block + 1, "<u8", text + bytes(8), strides=(1,))
        return whole & np.uint64((1 << 8 * self._block) - 1)

    def _places(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)

    def _endings(self, grams: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A hash of the two blocks up to the end of those that begin ``at``."""
        return mixed(grams[at] + mixed(grams[at - self._back]))

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, number of the string) of every occurrence, overlapping ones included."""
        if len(text) < self._least:
            return
        grams = self._grams(text)
        jumps = self._jump[self._places(grams)].tobytes()
        at, stop, ended = self._least - self._block, len(jumps), []
        while at < stop:
            step = jumps[at]
            if not step:
                ended.append(at)
                step = 1
            at += step
        if not ended:
            return
        ended = np.array(ended)
        keys = self._endings(grams, ended)
        low, high = np.searchsorted(self._keys, keys), np.searchsorted(self._keys, keys, "right")
        for i in np.flatnonzero(high > low):
            start = int(ended[i]) + self._block - self._least
            for k in range(low[i], high[i]):
                run = self._buffer[self._starts[k]:self._ends[k]]
                if text.startswith(run, start):
                    yield start, start + len(run), int(self._runs[k])


class BenchmarkSearch:
    """The runs of benchmark items, prepared for search once in each Python process that holds this object."""

    def __init__(self, items: list[tuple[str | None, str]], length: int):
        self._items, self._length = items, length

    @cached_property
    def _searches(self) -> list[tuple[RunSearch, np.ndarray]]:
        lines, starts, ends, owners, offset = [], [], [], [], 0
        for number, (_, text) in enumerate(self._items):
            line = b" %s " % b" ".join(plain_words(text))
            spaces = _spaces(line)
            if len(line) == 2:
                continue
            last = min(self._length, len(spaces) - 1)
            # Each different run of the item once.
            runs = {line[a:b + 1]: (a, b + 1) for a, b in zip(spaces[:-last].tolist(), spaces[last:].tolist())}
            places = np.array(list(runs.values()), np.int64) + offset
            starts.append(places[:, 0])
            ends.append(places[:, 1])
            owners.append(np.full(len(places), number, np.int64))
            lines.append(line)
            offset += len(line)
        if not lines:
            return []
        buffer, starts, ends, owners = b"".join(lines), *map(np.concatenate, (starts, ends, owners))
        short = ends - starts < _SHORT
        return [(RunSearch(buffer, starts[part], ends[part]), owners[part]) for part in (short, ~short) if part.any()]

    def find(self, text: str | None, ranges, found):
        """(n_words, hit ranges, item ids) of a text, added to what earlier passes found."""
        words = plain_words(text)
        line = b" %s " % b" ".join(words)
        hits = [(start, end, owners[run]) for search, owners in self._searches for start, end, run in search.find(line)]
        ranges, found = [(r["first"], r["after"]) for r in ranges or ()], set(found or ())
        if hits:
            bounds = np.searchsorted(_spaces(line), [(start, end - 1) for start, end, _ in hits])
            ranges += map(tuple, bounds.tolist())
            found.update(item for item in {self._items[owner][0] for _, _, owner in hits} if item is not None)
        return len(words), [{"first": a, "after": b} for a, b in _merged(ranges)], sorted(found)


def _spaces(line: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(line, np.uint8) == 32)


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined."""
    out: list[tuple[int, int]] = []
    for first, after in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], after))
        else:
            out.append((first, after))
    return out


def find_benchmark_runs(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS, text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text",
                        block_bytes: int = BLOCK_BYTES, least_words: int = 1) -> DataFrame:
    """``docs`` with the benchmark text found in each row.

    Adds ``n_words BIGINT``, ``hit_ranges ARRAY<STRUCT<first, after>>`` (word positions covered
    by any run, from 0, ``after`` exclusive, joined and in order) and ``hit_items
    ARRAY<STRING>`` (ids of the items found, distinct and sorted as strings). An item of fewer than ``length`` words counts
    as one run; an item without words, or a null text, is never found and has no words. An item without an id
    marks ranges but isn't listed. Items of fewer than ``least_words`` words are left out. Repeated items count once. All other columns of ``docs`` stay.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where(
        F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) >= least_words)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    fields = "n_words bigint, hit_ranges array<struct<first:bigint,after:bigint>>, hit_items array<string>"
    none = {"hit_ranges": F.array().cast("array<struct<first:bigint,after:bigint>>"), "hit_items": F.array().cast("array<string>")}
    found = docs.drop("n_words", *none).withColumns(none) if text_col not in none else docs
    for block in range(n_blocks):
        rows = [(r.id, r.text) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkSearch(rows, length))
        found = with_computed(found, [text_col, "hit_ranges", "hit_items"], fields, lambda shared=shared: shared.value.find)
    return found


def hit_words(ranges) -> "F.Column":
    """How many words the ranges cover."""
    return F.aggregate(ranges, F.lit(0).cast("bigint"), lambda n, r: n + r["after"] - r["first"])
