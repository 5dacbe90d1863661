"""Personal data replaced by keyed surrogates of the same type and format.

A surrogate is a keyed one-to-one mapping of the original within its format: letters stay letters of
the same case, digits digits, address octets octets, and check digits stay as right or wrong as they were. Listed
names are mapped one to one within names of the same gender and script, other names letter by letter. So the same person or number has the same
surrogate everywhere, different ones never share one, and no table of originals is kept or joined.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.llm.batches import with_computed
from playloom.llm.names import find_names, name_groups

KINDS = {
    # The part before the @ has at most 64 characters, so a long word without one is passed in a time in proportion.
    "email": r"[A-Za-z0-9][\w.%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w])",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}-\d{4}|(?<![\w.-])\d{3}[-.]\d{3}[-.]\d{4})(?!\d)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
# Country calling codes have one, two or three digits, told apart by the first ones.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d)")
_ROUNDS = 8
# First letter and length of the alphabets within which names are mapped.
_ALPHABETS = [(ord("A"), 26), (ord("a"), 26), (ord("А"), 32), (ord("а"), 32)]


class Surrogates:
    """The one-to-one mappings of one secret key."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key).digest()
        self._names = {}
        for group in name_groups():
            circle = sorted(group, key=lambda n: self._numbers("name", group[n].encode(), 8))
            self._names.update(zip(circle, circle[1:] + circle[:1]))

    def _numbers(self, use: str, data: bytes, n: int) -> bytes:
        return hashlib.shake_128(self._key + use.encode() + b"\0" + data).digest(n)

    def _mapped(self, use: str, digits: list[int], sizes: list[int]) -> list[int]:
        """A keyed one-to-one mapping of digits with the given number systems: each half in turn is
        shifted by amounts that depend on the other half only."""
        digits = list(digits)
        half = len(digits) // 2
        for turn in range(_ROUNDS):
            moved, fixed = (range(half), range(half, len(digits))) if turn % 2 else (range(half, len(digits)), range(half))
            shifts = self._numbers(f"{use}{turn}{sizes}", bytes(digits[i] for i in fixed), 4 * len(moved))
            for k, i in enumerate(moved):
                digits[i] = (digits[i] + int.from_bytes(shifts[4 * k:4 * k + 4])) % sizes[i]
        return digits

    def _characters(self, use: str, text: str) -> str:
        """ASCII letters and digits mapped within their kind, everything else as it stands."""
        at = [i for i, c in enumerate(text) if c.isascii() and c.isalnum()]
        bases = [ord("0") if text[i].isdigit() else ord("A" if text[i].isupper() else "a") for i in at]
        new = self._mapped(use, [ord(text[i]) - b for i, b in zip(at, bases)], [10 if b == 48 else 26 for b in bases])
        out = list(text)
        for i, b, d in zip(at, bases, new):
            out[i] = chr(b + d)
        return "".join(out)

    def _name(self, text: str) -> str:
        """An unlisted name with its letters mapped, again and again until the result is no listed name."""
        at = [(i, *block) for i, c in enumerate(text) for block in _ALPHABETS if 0 <= ord(c) - block[0] < block[1]]
        out = list(text)
        while True:
            new = self._mapped("name", [ord(out[i]) - first for i, first, _ in at], [size for *_, size in at])
            for (i, first, _), d in zip(at, new):
                out[i] = chr(first + d)
            if "".join(out) not in self._names:
                return "".join(out)

    def of(self, kind: str, text: str) -> str:
        if kind == "name":
            return self._names.get(text) or self._name(text)
        if kind == "ip":
            return ".".join(map(str, self._mapped(kind, [int(x) for x in text.split(".")], [256] * 4)))
        if kind == "email":
            body, dot, top = text.rpartition(".")
            return self._characters(kind + top, body) + dot + top
        if kind == "phone" and text[0] == "+":
            country = _COUNTRY.match(text)[0]
            return country + self._characters(kind + country, text[len(country):])
        if kind == "card":
            body, last = text[:-1], int(text[-1])
            new = self._characters(kind, body)
            return new + str((last - _check_digit(body) + _check_digit(new)) % 10)
        return self._characters(kind, text)


def _check_digit(text: str) -> int:
    """The digit that makes a card number valid when it follows ``text``."""
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return -sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)) % 10


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced, and ``entities``. One pass, no shuffle.

    ``entities ARRAY<STRUCT<start, end, kind, surrogate>>`` tells where each stood in the original text, in characters.
    E-mail addresses, bank and card numbers, telephone numbers, IPv4 addresses and personal names are found. A null text
    stays null and has none. A column named ``entities`` is replaced, all others stay.
    """
    def build():
        surrogates = Surrogates(key)

        def replace(text):
            found, parts, at = [], [], 0
            spans = [(m.start(), m.end(), m.lastgroup) for m in _ANY.finditer(text or "")]
            # Names within an address are part of it.
            rest = _ANY.sub(lambda m: "\0" * len(m[0]), text or "")
            spans += [(start, end, "name") for start, end in find_names(rest)]
            for start, end, kind in sorted(spans):
                new = surrogates.of(kind, text[start:end])
                found.append({"start": start, "end": end, "kind": kind, "surrogate": new})
                parts += [text[at:start], new]
                at = end
            return (text if not found else "".join(parts) + text[at:]), found
        return replace

    return with_computed(docs, [text_col], f"`{text_col}` string, entities array<struct<start:int,end:int,kind:string,surrogate:string>>", build)


def colliding_surrogates(docs: DataFrame, replaced: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Surrogates that stand for more than one original: (kind, surrogate, originals). Empty if all is well."""
    e = replaced.select(id_col, F.explode("entities").alias("e"))
    originals = e.join(docs.select(id_col, F.col(text_col).alias("_text")), id_col).select(
        "e.kind", "e.surrogate", F.expr("substring(_text, e.start + 1, e.end - e.start)").alias("original"))
    return (originals.distinct().groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("originals")).where("originals > 1"))
