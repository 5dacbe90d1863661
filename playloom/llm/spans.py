"""Places of regular-expression matches, as column expressions.

A running total over an array copies what it has gathered at each step, so long arrays are handled in chunks: a
text with very many matches then takes time nearly in proportion to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements gathered before they are added to the rest.
CHUNK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def chunks(items: Column) -> Column:
    """The array cut into arrays of ``CHUNK`` elements; none for an empty array."""
    def cut(all_items):
        starts = F.sequence(F.lit(1), F.size(all_items), F.lit(CHUNK))
        return F.when(F.size(all_items) <= CHUNK, F.filter(F.array(all_items), lambda x: F.size(x) > 0)).otherwise(
            F.transform(starts, lambda i: F.slice(all_items, i, F.lit(CHUNK))))

    return bound(items, cut)


def running(items: Column, zero: Column, step: Callable[[Column, Column], tuple[Column, Column]], out: str) -> Column:
    """An array of type ``out``: walks over ``items`` with a state that begins as ``zero``.

    ``step(state, item)`` gives the next state and an array of results for the item.
    """
    none = F.array().cast(out)

    def pack(state, found):
        return F.struct(state.alias("state"), found.alias("found"))

    def add(s, item):
        state, found = step(s["state"], item)
        return pack(state, F.concat(s["found"], found))

    def add_chunk(s, chunk):
        return F.aggregate(chunk, pack(s["state"], none), add, lambda r: pack(r["state"], F.concat(s["found"], r["found"])))

    return F.aggregate(chunks(items), pack(zero, none), add_chunk, lambda s: s["found"])


def match_spans(text: Column, pattern: Column | str, keep: Callable[[Column], Column] | None = None,
                measure: Callable[[Column], Column] = F.length) -> Column:
    """``ARRAY<STRUCT<start INT, end INT>>`` of the leftmost non-overlapping matches, in characters, end exclusive.

    ``keep`` tells from a match's text whether it counts. The text between the matches and the matches themselves
    alternate, so their lengths add up to the positions; ``measure`` gives these lengths, if not in characters.
    Texts without a match skip all of that.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    spans = "array<struct<start:int,end:int>>"
    parts = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1),
                       lambda hit, gap: F.struct(hit.alias("hit"), measure(gap).alias("gap"), measure(hit).alias("size")))

    def step(at, part):
        start = at + part["gap"]
        end = start + part["size"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return end, span if keep is None else F.when(keep(part["hit"]), span).otherwise(F.array().cast(spans))

    found = running(F.filter(parts, lambda p: p["hit"].isNotNull()), F.lit(0), step, spans)
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(spans))


def without_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with each of the spans, sorted by start, replaced by ``mark``; overlapping ones by a single mark."""
    kept = "array<struct<start:int,end:int>>"

    def step(at, span):
        # The text between the spans so far and this one, unless they overlap.
        gap = F.array(F.struct(at.alias("start"), span["start"].alias("end")))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, gap).otherwise(F.array().cast(kept))

    def part(whole, start, end):
        return F.substring(whole, start + 1, end - start)

    def joined(gaps):
        # Each chunk takes its stretch of the text once and cuts it up from there.
        first, last = F.element_at(gaps, 1)["start"], F.element_at(gaps, -1)["end"]
        return bound(part(text, first, last), lambda stretch: F.array_join(F.transform(
            gaps, lambda g: F.concat(part(stretch, g["start"] - first, g["end"] - first), F.lit(mark))), ""))

    gaps = running(spans, F.lit(0), step, kept)
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(F.array_join(F.transform(chunks(gaps), joined), ""), rest))
