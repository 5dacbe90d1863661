"""Licenses are known by the original wording of their notices, texts, identifiers and names."""

import re

import pytest

from playloom.llm import licenses
from playloom.llm.license_signatures import IDENTIFIERS, TEXTS

GPL = """This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""
ADVERTISING = "\n3. All advertising materials mentioning features or use of this software must display the following acknowledgement: made by us."
ENDORSING = "\n* Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software."
WORDINGS = [
    (GPL.format("", 2), "gpl-2"), (GPL.format("", 3), "gpl-3"), (GPL.format("Lesser ", "2.1"), "lgpl-2.1"), (GPL.format("Lesser ", 3), "lgpl-3"),
    (GPL.format("Library ", 2), "lgpl-2"), (GPL.format("Affero ", 3), "agpl-3"),
    (BSD, "bsd-2-clause"), (BSD + ENDORSING, "bsd-3-clause"), (BSD + ADVERTISING + ENDORSING, "bsd-4-clause"),
    ("GPL version 2", "gpl-2"), ("GPLv2+", "gpl-2"), ("General Public License v3", "gpl-3"), ("the GNU General Public License", "gpl"), ("under the LGPL", "lgpl"),
    ("LGPL v2.1", "lgpl-2.1"), ("GNU Lesser General Public License, version 2.1", "lgpl-2.1"), ("AGPLv3", "agpl-3"),
    ("Apache License v2.0", "apache-2"), ("Apache License 2.0", "apache-2"), ("the Apache License", "apache"), ("BSD License", "bsd"), ("New BSD License", "bsd-3-clause"),
    ("MPL-2.0", "mpl-2"), ("EPL-2.0", "epl-2"), ("AGPL-3.0", "agpl-3"), ("GPL-2.0-or-later", "gpl-2"), ("BSD-3-Clause", "bsd-3-clause"), ("CC-BY-SA-4.0", "cc-by-sa"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.", "mpl-2"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0", "epl-1"),
    ("Distributed under the Boost Software License, Version 1.0.", "boost-1"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice", "isc"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "cc-by-nc-sa"), ("Creative Commons Attribution 4.0 International", "cc-by"),
    ("https://creativecommons.org/licenses/by-nc-nd/4.0/", "cc-by-nc-nd"),
    ("Covered by MPLv2.", "mpl-2"), ("MPL2", "mpl-2"),
    ("Apache 2.0.48 runs on FreeBSD and was developed at MIT", ""),
]


@pytest.fixture(scope="module")
def labels(spark):
    def find(texts):
        found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "i long, text string").repartition(4)).collect()
        return [{r.label for r in row.licenses} for row in sorted(found, key=lambda r: r.i)]
    return find


def test_original_wordings(labels):
    got = labels([text for text, _ in WORDINGS])
    assert [(text, ",".join(sorted(found))) for (text, _), found in zip(WORDINGS, got)] == WORDINGS


def test_every_sentence_and_identifier_is_found(labels):
    known = [(text, label) for table in (TEXTS, IDENTIFIERS) for label, texts in table.items() for text in texts]
    assert [(text, label) for (text, label), found in zip(known, labels([t for t, _ in known])) if label not in found] == []


def test_keywords_stand_in_their_patterns():
    for rule in licenses.rules():
        re.compile(rule["pattern"])
        assert rule["keyword"].split()[0] in rule["pattern"]


def test_the_gate_hides_no_wording_of_a_name():
    # Each pattern of a name with its choices written out: alone in a text, it has to pass the gate.
    def wordings(pattern):
        while (inner := re.search(r"\(\?<?[!:=]([^()]*)\)(\?)?", pattern)):
            around = pattern[:inner.start()], pattern[inner.end():]
            if inner[0][2] != ":":  # what stands around the name
                pattern = "".join(around)
                continue
            return [w for choice in (*inner[1].split("|"), *([""] if inner[2] else [])) for w in wordings(choice.join(around))]
        if (choice := re.search(r"\[(\w+)\](\?)?|(.)\?", pattern)):
            return [w for c in (*(choice[1] or choice[3]), *([""] if choice[2] or choice[3] else [])) for w in wordings(pattern[:choice.start()] + c + pattern[choice.end():])]
        return [pattern]

    names = [rule["pattern"] for rule in licenses.rules() if rule["score"] == licenses.NAME_SCORE and "\\" not in rule["pattern"]]
    hidden = [w for name in names for w in wordings(name) if not re.search(licenses._GATE, f" {w} ")]
    assert len(names) > 30 and hidden == []
