"""Short fingerprints of texts, whose likeness estimates how many word shingles two texts share.

One-permutation min-hashing: each shingle is hashed once. The first bits of the hash name one of 128 bins, and each bin keeps its smallest
hash. An empty bin borrows from the first filled bin in an order of its own, drawn at random but the same
for every text, so two texts borrow alike. A fingerprint holds the lowest four bits of each bin, packed sixteen to a number.
Unrelated bins agree in four bits once in sixteen times, which the likeness allows for.

Everything is a column expression, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS, VALUE_BITS = 7, 4
BINS, VALUES_IN_LONG = 1 << BIN_BITS, 64 // VALUE_BITS
# Parts of a bin's slot, and how many other bins an empty one tries.
_VALUE, _FILLED, _TRIES = (1 << VALUE_BITS) - 1, 1 << VALUE_BITS, 6
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BIN_BITS)


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _from(values: Column, first: int, dropped: int) -> Column:
    """``values`` without ``dropped`` of them, from position ``first`` on."""
    return F.slice(values, F.lit(first + 1), F.greatest(F.size(values) - dropped, F.lit(0)))


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    """Hashes of all runs of ``shingle_words`` word hashes; fewer words are one run, none have none."""
    places = F.arrays_zip(*(_from(words, i, shingle_words - 1).alias(f"word_{i}") for i in range(shingle_words)))
    n = F.size(words)
    return F.when(n >= shingle_words, F.transform(places, lambda run: F.xxhash64(run))).when(n > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))


def _bin_minima(ordered: Column) -> Column:
    """The smallest hash of each bin that has any: the one that follows a hash of another bin in ``ordered``."""
    before = F.concat(F.transform(F.slice(ordered, 1, 1), lambda x: F.bitwise_not(x)), _from(ordered, 0, 1))
    return F.array_compact(F.zip_with(ordered, before, lambda x, y: F.when(_bin(x) != _bin(y), x)))


def _slots(minima: Column) -> Column:
    """A number for each bin, in order: the bin, then a one if it has a hash, then the hash's lowest bits."""
    own = F.transform(minima, lambda x: F.shiftleft(_bin(x), VALUE_BITS + 1).bitwiseOR(x.bitwiseAND(_long(_VALUE))).bitwiseOR(_long(_FILLED)))
    empty = F.array_except(F.sequence(_long(0), _long(BINS - 1)), F.transform(minima, lambda x: _bin(x)))
    return F.sort_array(F.concat(own, F.transform(empty, lambda k: F.shiftleft(k, VALUE_BITS + 1))))


def _values(slots: Column) -> Column:
    """The value of each bin. An empty bin tries others in an order of its own, and after a few misses takes the filled one that comes first in a second order."""
    def filled(slot):
        return slot.bitwiseAND(_long(_FILLED)) != 0

    def of_bin(slot, k):
        tried = (F.get(slots, _bin(F.xxhash64(k, F.lit(turn))).cast("int")) for turn in range(_TRIES))
        first = F.array_min(F.transform(F.filter(slots, filled), lambda s: F.struct(
            F.xxhash64(k, F.shiftright(s, VALUE_BITS + 1)).alias("turn"), s.alias("slot"))))["slot"]
        return F.coalesce(F.when(filled(slot), slot), *(F.when(filled(s), s) for s in tried), first).bitwiseAND(_long(_VALUE))

    return F.transform(slots, of_bin)


def _packed(values: Column) -> Column:
    return F.array(*(F.aggregate(F.slice(values, at + 1, VALUES_IN_LONG), _long(0), lambda packed, v: F.shiftleft(packed, VALUE_BITS).bitwiseOR(v))
                     for at in range(0, BINS, VALUES_IN_LONG)))


def add_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of each text as column ``name``, an array of eight numbers.

    Words stand between ASCII white space, and case counts. A text of fewer than ``shingle_words`` words is one shingle. A
    null text, or one without words, has an empty array. A column of ``docs`` called ``name`` is replaced.
    """
    # The other columns travel in one struct, so that none can clash with the steps' own.
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    text = F.btrim(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit(_WHITE_SPACE))
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "[\\x20\\x09-\\x0D]+"))
    step = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.transform(words, lambda w: F.xxhash64(w)).alias("step"))
    # Each step uses the one before more than once, so Spark keeps them apart and computes each once.
    for of in (lambda hashes: F.sort_array(_shingle_hashes(hashes, shingle_words)), _bin_minima,
               lambda minima: F.when(F.size(minima) > 0, _slots(minima)), _values):
        step = step.select("row", of(F.col("step")).alias("step"))
    packed = F.when(F.col("step").isNull(), F.array().cast("array<bigint>")).otherwise(_packed(F.col("step")))
    return step.select(*(F.col("row")[c].alias(c) for c in kept), packed.alias(name))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share, from 0 to 1, of all shingles of two texts that both have, by their fingerprints.

    Equal fingerprints give 1. A text without words is unlike every text with words.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    ones = _long(sum(1 << at for at in range(0, 64, VALUE_BITS)))  # the lowest bit of each value

    def differing(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        for shift in (1, 2):
            d = d.bitwiseOR(F.shiftrightunsigned(d, shift))
        return F.bit_count(d.bitwiseAND(ones))

    agreeing = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n) / BINS
    chance = 2.0 ** -VALUE_BITS
    return (F.when(a == b, 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (agreeing - chance) / (1 - chance))))


def as_text(fingerprint: str | Column) -> Column:
    """The fingerprint as hexadecimal digits, one for each bin; '' for a text without words."""
    f = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    return F.lower(F.array_join(F.transform(f, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
