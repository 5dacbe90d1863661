"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections on their own gives other tokens at their borders. Here every token has its place in
the whole text and is counted for the section in which it starts, so the counts
always add up to the tokens of the text.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from playloom.llm.batches import with_computed
from playloom.llm.bpe import coder, token_bytes

# A section starts at the beginning and after each match.
LINES = "\n"


def section_starts(text: str, border: re.Pattern) -> np.ndarray:
    """First byte of each section in the text's UTF-8 form."""
    ends = [0, *(m.end() for m in border.finditer(text))]
    return np.cumsum([len(text[a:b].encode("utf-8", "surrogatepass")) for a, b in zip([0, *ends], ends)])


def count_section_tokens(docs: DataFrame, definition: str, border: str = LINES, crossing: str = "first",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens BIGINT`` and ``section_tokens ARRAY<BIGINT>``, one count for each section in order.

    A token that reaches over a border counts for the section of its first byte, or of its last with
    ``crossing="last"``. A null or empty text has no tokens and one section. Columns of
    these names are replaced, others stay. No shuffle.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing is 'first' or 'last'")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def build():
        encode, lengths, pattern = coder(shared.value).encode, token_bytes(shared.value).lengths, re.compile(border)

        def count(text):
            ids = encode(text or "")
            ends = np.cumsum(lengths[ids])
            places = ends - lengths[ids] if crossing == "first" else ends - 1
            starts = section_starts(text or "", pattern)
            return len(ids), np.bincount(np.searchsorted(starts, places, "right") - 1, minlength=len(starts))
        return count

    return with_computed(docs, [text_col], "n_tokens bigint, section_tokens array<bigint>", build)
