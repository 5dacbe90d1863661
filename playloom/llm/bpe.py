"""Byte-pair encoding and decoding of whole texts.

A byte-pair encoding has a useful property: the encoding of each prefix of a word ends with one
particular token, and cutting that token off leaves the encoding of a shorter prefix. So an
automaton over the vocabulary lists the tokens that end at each byte, and the first
one that may follow the last token of what is left is stored as that prefix's last token. Two tokens
may stand side by side if merging their joined bytes would never join across the border.
Following the stored tokens back from the word's end gives the ids of merging pairs by rank, in time
linear in the word's length.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from playloom.llm.batches import with_computed

# White space as Unicode has it; the byte-level split is defined with it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How byte-level vocabularies split a text before merging.
_SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                       rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# A space before anything else than white space always starts a new piece.
_CUT = re.compile(r" (?=\S)")
_NEVER = 1 << 60

# Entries that each of a task's caches takes before it lets go of unused ones.
MAX_CACHED = 120_000


def _byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class _Known(dict):
    """Results of a function of one key, computed on first use. When it is full, only
    results that are asked for again before it next fills up are kept."""

    def __init__(self, compute):
        super().__init__()
        self._compute, self._older = compute, {}

    def __missing__(self, key):
        found = self._older.get(key)
        if found is None:
            found = self._compute(key)
        if len(self) >= MAX_CACHED:
            self._older = dict(self)
            self.clear()
        if len(key) < 64:
            self[key] = found
        return found


class BytePairCoder:
    """Encoder of one byte-level vocabulary, given as the text of its tokenizer.json.

    Marker tokens such as an end-of-text mark are recognised in the text and become their own id.
    Raises ``ValueError`` for settings that change the split or the merges.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]
                or not split.get("use_regex", True) or any(model.get(k) for k in (
                    "dropout", "ignore_merges", "byte_fallback", "continuing_subword_prefix", "end_of_word_suffix"))):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        marks = spec["added_tokens"]
        if any(m["single_word"] or m["lstrip"] or m["rstrip"] for m in marks):
            raise ValueError("marker tokens that take in white space are not supported")
        self.marks = {m["content"]: m["id"] for m in marks}
        self._marks = re.compile("(" + "|".join(map(re.escape, sorted(self.marks, key=len, reverse=True))) + ")") if marks else None

        ids = model["vocab"]
        byte_of = {c: chr(b) for b, c in enumerate(_byte_alphabet())}
        self._length = {i: len(t) for t, i in ids.items()}
        self._rank, self._made_of = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self._rank.setdefault(pair, rank)
            self._made_of.setdefault(whole, (*pair, rank))
        self._ends = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self._made_of:
                # Bytes are written as the characters of the same number.
                self._ends.add_word("".join(map(byte_of.__getitem__, token)), (i, len(token)))
        self._ends.make_automaton()
        self._follows = _Known(self._may_follow)
        self._pieces = _Known(self._piece)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge (0: left, 1: right) of a token while it is merged, from a byte to
        the whole, each with the rank of the merge that takes it in."""
        edge = [(token, _NEVER)]
        while (parts := self._made_of.get(edge[-1][0])) is not None:
            edge.append((parts[side], parts[2]))
        return edge[::-1]

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens."""
        lefts, rights = self._edge(pair[0], 1), self._edge(pair[1], 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            # On equal ranks the merge further left comes first.
            rank = self._rank.get((a, b), _NEVER)
            if rank < a_until and rank <= b_until and rank < _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _word(self, word: str) -> bytes:
        """Ids of one split-off word."""
        shown = word if word.isascii() else word.encode("utf-8", "surrogatepass").decode("latin-1")
        last: list[int] = []  # the last token of each prefix
        follows = self._follows
        for end, (token, length) in self._ends.iter(shown):
            if len(last) == end and (end < length or follows[last[end - length], token]):
                last.append(token)
        ids, at = [], len(last)
        while at:
            ids.append(last[at - 1])
            at -= self._length[ids[-1]]
        return array("i", reversed(ids)).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece in self.marks:
            return np.int32(self.marks[piece]).tobytes()
        words = [piece] if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()) else _SPLIT.findall(piece)
        return self._word(piece) if len(words) == 1 else b"".join(map(self._pieces.__getitem__, words))

    def pieces(self, text: str) -> list[str]:
        """The text in parts whose ids don't depend on each other. Markers are parts of their own."""
        parts: list[str] = []
        for part in self._marks.split(text) if self._marks else [text]:
            if part in self.marks:
                parts.append(part)
            elif part:
                first, *rest = _CUT.split(part)
                parts += [first] if first else []
                parts += [" " + x for x in rest]
        return parts

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self.pieces(text))), np.int32)


class TokenBytes:
    """Decoder of one byte-level vocabulary, given as the text of its tokenizer.json."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = {c: b for b, c in enumerate(_byte_alphabet())}
        self._of = {i: bytes(map(byte_of.__getitem__, t)) for t, i in spec["model"]["vocab"].items()}
        self._of.update((m["id"], m["content"].encode()) for m in spec["added_tokens"])
        self.lengths = np.zeros(max(self._of) + 1, np.int64)
        self.lengths[list(self._of)] = list(map(len, self._of.values()))

    def decode(self, ids) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self._of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def coder(definition: str) -> BytePairCoder:
    """This process's encoder for a vocabulary, built on first use and kept for later tasks."""
    return BytePairCoder(definition)


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> TokenBytes:
    """This process's decoder, likewise."""
    return TokenBytes(definition)


def read_definition(path: str) -> str:
    """A tokenizer.json as text. Jobs read it once on the Spark driver and send it to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids ARRAY<INT>``, the ids of the whole text. A null text counts as empty
    and has no ids. Columns of the same name are replaced, all others stay. No shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def build():
        encode = coder(shared.value).encode
        return lambda text: (encode(text or ""),)

    return with_computed(docs, [text_col], "token_ids array<int>", build)


def decode_texts(encoded: DataFrame, definition: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded STRING``, the text of each row's ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def build():
        decode = token_bytes(shared.value).decode
        return lambda ids: (decode(ids or ()),)

    return with_computed(encoded, [ids_col], "decoded string", build)
