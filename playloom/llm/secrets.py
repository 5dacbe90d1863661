"""Secret scan: known credential forms, and strings that look random rather than like a name.

Two first-order Markov models give the probability of each character after the one before it, in
random strings and in ordinary identifiers. A long string is reported if its log-likelihood
ratio speaks clearly for the random model. Only column expressions are used.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.llm.secret_samples import default_samples
from playloom.llm.spans import match_spans, without_spans

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
# Strings of at least so many symbols are scored. Any other character, such as "=", a quote or a letter of another script, bounds them.
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
# Log-likelihood ratio, in nats, from which a string counts as random.
RANDOM_FROM = 10.0
# At most so many different documents with known credentials, chosen by a hash of their text, give samples for the models.
MAX_SAMPLE_DOCUMENTS = 2000


@dataclass(frozen=True)
class RandomStrings:
    """Log-likelihood ratios, in hundredths, of each symbol after each other one, row by row of ``SYMBOLS``."""

    ratios: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """The ratio of a string of ``SYMBOLS``, positive if it looks random."""
        table = F.from_json(F.lit(json.dumps(self.ratios)), "array<int>")
        places = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
        state = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(F.filter(places, lambda p: p >= 0), state, lambda s, p: F.struct(p.alias("last"), F.when(
            s["last"] < 0, 0).otherwise(s["total"] + F.get(table, s["last"] * len(SYMBOLS) + p)).alias("total")),
            lambda s: s["total"] / 100)


def fit_random_strings(samples: DataFrame) -> RandomStrings:
    """Fit on the default samples and ``samples(text, is_random)``."""
    pairs = (samples.where("length(text) > 1 AND is_random IS NOT NULL")
             .select("is_random", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1),
                                                        lambda i: F.substring("text", i, F.lit(2)))).alias("pair")))
    # At most one row for each pair of characters seen that are both known symbols.
    known = pairs.where(F.regexp_like("pair", F.lit(r"^[A-Za-z0-9+/_-]{2}$")))
    counts = Counter((kind, text[i:i + 2]) for text, kind in default_samples() for i in range(len(text) - 1))
    for r in known.groupBy("is_random", "pair").count().collect():
        counts[r.is_random, r.pair] += r["count"]

    def log_share(kind, a, b, total):
        return math.log((counts[kind, a + b] + 0.5) / (total + 0.5 * len(SYMBOLS)))

    ratios = []
    for a in SYMBOLS:
        random, plain = (sum(counts[kind, a + b] for b in SYMBOLS) for kind in (True, False))
        ratios += [round(100 * (log_share(True, a, b, random) - log_share(False, a, b, plain))) for b in SYMBOLS]
    return RandomStrings(tuple(ratios))


def _known_forms(text: Column) -> dict[str, Column]:
    """Spans of each known form."""
    return {"assign": match_spans(text, _ASSIGN, lambda hit: F.length(F.regexp_extract(hit, _ASSIGN, 2)) >= 8),
            "access": match_spans(text, "AKIA[A-Z0-9]{12,}"), "hex": match_spans(text, "(?<![0-9a-f])[0-9a-f]{32,}")}


def sample_strings(docs: DataFrame, text_col: str = "text", max_documents: int = MAX_SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled samples (text, is_random) from documents that hold credentials of known form: their values
    as random strings, the other words as ordinary ones."""
    texts = docs.select(F.col(text_col).alias("text")).withColumn("hash", F.xxhash64("text"))
    known = F.col("text").rlike(rf"{_ASSIGN}|AKIA[A-Z0-9]{{12,}}|[0-9a-f]{{32,}}")
    # Only hashes are sorted; at most max_documents of them are broadcast, and only their texts are read again, one of each.
    chosen = texts.where(known).select("hash").distinct().orderBy("hash").limit(max_documents)
    some = texts.join(F.broadcast(chosen), "hash", "left_semi").groupBy("hash").agg(F.first("text").alias("text"))
    values = F.concat(F.filter(F.regexp_extract_all("text", F.lit(_ASSIGN), F.lit(2)), lambda v: F.length(v) >= 8),
                      F.regexp_extract_all("text", F.lit("AKIA[A-Z0-9]{12,}"), F.lit(0)),
                      F.regexp_extract_all("text", F.lit("[0-9a-f]{32,}"), F.lit(0)))
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9=\"])[A-Za-z_]+(?![A-Za-z0-9=\"])"), F.lit(0))
    return (some.select(F.explode(values).alias("text"), F.lit(True).alias("is_random"))
            .unionByName(some.select(F.explode(words).alias("text"), F.lit(False).alias("is_random"))))


def find_secrets(docs: DataFrame, model: RandomStrings, text_col: str = "text", random_from: float = RANDOM_FROM) -> DataFrame:
    """``docs`` with ``secrets ARRAY<STRUCT<start, rank, end, kind>>`` in order, positions in characters, ``end`` exclusive.

    Kinds are ``assign`` (a named credential with a value of 8 or more characters), ``access`` (access key ids),
    ``hex`` (32 or more lower-case hex digits) and ``random``; ``rank`` is the kind's place in that list.
    A null text counts as empty. A column named ``secrets`` is replaced, all others stay. No shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = {**_known_forms(text), "random": match_spans(text, _CANDIDATE, lambda hit: model.score(hit) >= random_from)}

    def named(kind, found):
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                     s["end"].alias("end"), F.lit(kind).alias("kind")))

    return docs.withColumn("secrets", F.array_sort(F.concat(*(named(*x) for x in spans.items()))))


def redact_secrets(found: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The result of ``find_secrets`` with each secret in the text replaced by ``mark``. Null texts stay null."""
    return found.withColumn(text_col, without_spans(F.col(text_col), F.col("secrets"), mark))
