"""License scan: ordered signature rules over a document's words.

Each rule is a regular expression with a keyword that any match contains; a rule is only tried where its
keyword occurs. Where detections overlap, one that lies inside another of better priority, or inside a
longer one of the same priority, is dropped. Only column expressions are used.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.llm.license_signatures import BODIES, IDENTIFIERS, NAMES, TEXTS, VERSION
from playloom.llm.spans import match_spans, running

# Characters between words: ASCII other than letters and digits.
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label, keyword that every name of the license has, and a pattern of its names in lower-case words.
LICENSES = [
    ("mit", "mit", "mit(?: x11)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?{v}1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?{v}2(?: 0)?"),
    ("agpl-3", "affero", "gnu affero general public license{v}(?:3)?"),
    ("gpl-2", "general public", "gnu general public license{v}2"),
    ("gpl-3", "general public", "gnu general public license{v}3"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser general", "gnu lesser general public license{v}2 1"),
    ("lgpl-3", "lesser general", "gnu lesser general public license{v}3"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("mpl-1.1", "mozilla", "mozilla public license{v}1 1"),
    ("mpl-2", "mozilla", "mozilla public license{v}2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public license{v}1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public license{v}2(?: 0)?"),
    ("cddl-1", "common development", "common development and distribution license{v}(?:1(?: [01])?)?"),
    ("eupl-1.2", "european union public", "european union public licen[cs]e{v}1 2"),
    ("artistic-2", "artistic", "artistic license{v}2(?: 0)?"),
    ("boost-1", "boost", "boost software license{v}(?:1(?: 0)?)?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl{v}(?:2)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", "cc by(?= (?:[1-4] \\d|license|licence) )"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd"),
    ("ofl-1.1", "open font", "sil open font license{v}(?:1 1)?"),
]
# Ways to put a work under a license, best priority first, and how sure each one is.
NOTICES = [
    (1.0, "spdx license identifier {}"),
    (0.95, "licensed under (?:the terms of )?(?:the )?{}(?: licen[cs]e)?"),
    (0.95, "(?:released|distributed|published|available|provided) under (?:the terms of )?(?:the )?{}(?: licen[cs]e)?"),
    (0.9, "subject to (?:the terms of )?(?:the )?{}(?: licen[cs]e)?"),
    (0.85, "licen[cs]e (?:is )?(?:the )?{}"),
    (0.8, "{} licen[cs]ed?"),
]
# Forms of their own: label, keyword, pattern, certainty.
OTHER_RULES = [
    ("proprietary", "all rights reserved", "(?:copyright (?:c )?(?:\\d{4} )?(?:\\S+ ){0,6})?all rights reserved", 0.6),
    ("public-domain", "public domain", "(?:dedicated to|released into|placed in|in) the public domain", 0.7),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy", 0.9),
    ("isc", "permission to use copy", "permission to use copy modify and or distribute this software for any purpose", 0.9),
]
# How sure the sentences of a license or its notice, its identifier and its name alone are.
TEXT_SCORE, IDENTIFIER_SCORE, NAME_SCORE = 0.95, 0.7, 0.6
# Texts that match no part of this hold no match of any rule or phrase.
_GATE = (r"(?i)licen[cs]|spdx|cc(?:0|[^0-9a-z]+by)|(?:released|distributed|published|available|provided)[^0-9a-z]+under|subject[^0-9a-z]+to"
         r"|all[^0-9a-z]+rights|public[^0-9a-z]*domain|permission|copyright|gpl|bsd|gfdl|cddl|eu?pl|[mc]pl[^a-uw-z]|wtfpl|(?:bu?s|of|ssp)l[^0-9a-z]"
         r"|psf[^0-9a-z]|odbl|opendata|apache|artistic|eclipse[^0-9a-z]+org|mozilla[^0-9a-z]+org|sil[^0-9a-z]+org|creative[^0-9a-z]*commons"
         r"|redistribut|advertising|unencumbered|fuck|software[^0-9a-z]+(?:is[^0-9a-z]+provided|developed)|altered[^0-9a-z]+source"
         r"|anyone[^0-9a-z]+is|mit[^0-9a-z]+no|outside[^0-9a-z]+its[^0-9a-z]+scope")


def rules() -> list[dict]:
    """All signature rules, best priority first: sentences, each way of naming a license, other forms, identifiers and names."""
    last = len(NOTICES) + 1
    made = [(0, label, text, text, TEXT_SCORE) for label, texts in TEXTS.items() for text in texts]
    made += [(0, *body, TEXT_SCORE) for body in BODIES]
    made += [(i, label, keyword, notice.format(name), score) for i, (score, notice) in enumerate(NOTICES, 1) for label, keyword, name in LICENSES]
    made += [(last, *rule) for rule in OTHER_RULES]
    # The digits of a longer version number, as of a program, are no identifier.
    made += [(last + 1, label, text, f"{text}(?! \\d)", IDENTIFIER_SCORE) for label, texts in IDENTIFIERS.items() for text in texts]
    made += [(last + 1, *name, NAME_SCORE) for name in NAMES]
    return [{"priority": priority, "label": label, "keyword": keyword, "pattern": pattern.replace("{v}", VERSION), "score": score}
            for priority, label, keyword, pattern, score in made]


def _whole_words(pattern: Column | str) -> Column:
    return F.concat(F.lit("(?<= )(?:"), F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(")(?= )"))


def _without_contained(hits: Column, out: str) -> Column:
    """The detections in order, without those inside another of better priority or inside a longer one of the same.

    Taken by start, longer ones first, whatever contains a detection comes before it. So it is enough to
    remember, for each priority, the one that reaches furthest.
    """
    in_turn = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), (-h["end"]).alias("back"), h["priority"].alias("priority"),
                                                                h["label"].alias("label"), h["score"].alias("score"))))
    priorities = sorted({r["priority"] for r in rules()})
    furthest = F.array(*(F.struct(F.lit(p).alias("priority"), F.lit(0).alias("start"), F.lit(-1).alias("end")) for p in priorities))

    def step(state, hit):
        end = -hit["back"]
        longer = lambda f: f["end"] - f["start"] > end - hit["start"]
        hidden = F.exists(state, lambda f: (f["end"] >= end) & (
            (f["priority"] < hit["priority"]) | ((f["priority"] == hit["priority"]) & longer(f))))
        this = F.struct(hit["priority"].alias("priority"), hit["start"].alias("start"), end.alias("end"))
        after = F.transform(state, lambda f: F.when((f["priority"] == hit["priority"]) & (end > f["end"]), this).otherwise(f))
        kept = F.array(F.struct(hit["start"].alias("start"), end.alias("end"), hit["priority"].alias("priority"),
                                hit["label"].alias("label"), hit["score"].alias("score")))
        return after, F.when(hidden, F.array().cast(out)).otherwise(kept)

    return F.when(F.size(hits) < 2, hits).otherwise(F.array_sort(running(in_turn, furthest, step, out)))


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words BIGINT``, ``phrases`` and ``licenses``.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII, in lower case.
    ``phrases ARRAY<STRUCT<word BIGINT, label STRING>>`` lists every place of a phrase of ``PHRASES`` by its first word,
    from 0. ``licenses ARRAY<STRUCT<start, end, priority, label, score>>`` lists what the rules found after
    overlaps are resolved, with character positions in the text reduced to words with one space around each.
    A null text counts as empty. Columns of these names are replaced, others stay. No shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    line = F.concat(F.lit(" "), F.regexp_replace(F.translate(text, _CAPITALS, _SMALL), f"[{_BETWEEN}]+", " "), F.lit(" "))
    line = F.regexp_replace(line, "^ +", " ")
    words = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    gated = docs.withColumns({"n_words": F.regexp_count(text, F.lit(f"[^{_BETWEEN}]+")).cast("bigint"),
                              words: F.when(text.rlike(_GATE), line)})
    line = F.col(words)

    def places(phrase, label):
        # Measured in spaces, a match starts at its first word's number plus one, for the space before the first word.
        found = match_spans(line, _whole_words(phrase), measure=lambda t: F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))))
        return F.transform(found, lambda s: F.struct((s["start"] - 1).cast("bigint").alias("word"), F.lit(label).alias("label")))

    phrases = [places(*x) for x in PHRASES.items()]
    table = F.from_json(F.lit(json.dumps(rules())), "array<struct<priority:int,label:string,keyword:string,pattern:string,score:double>>")
    hits = F.flatten(F.transform(
        F.filter(table, lambda r: F.contains(line, r["keyword"])),
        lambda r: F.transform(match_spans(line, _whole_words(r["pattern"])), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), r["priority"].alias("priority"), r["label"].alias("label"), r["score"].alias("score")))))

    none = {"phrases": "array<struct<word:bigint,label:string>>",
            "licenses": "array<struct<start:int,end:int,priority:int,label:string,score:double>>"}
    found = gated.withColumns({"phrases": F.when(line.isNotNull(), F.array_sort(F.concat(*phrases))), "licenses": F.when(line.isNotNull(), hits)})
    return (found.withColumns({"phrases": F.coalesce("phrases", F.array().cast(none["phrases"])),
                               "licenses": F.coalesce(_without_contained(F.col("licenses"), none["licenses"]), F.array().cast(none["licenses"]))}).drop(words))
