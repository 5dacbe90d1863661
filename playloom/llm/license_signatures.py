"""Wordings by which license texts, notices, identifiers and names are known, in lower-case words with single spaces."""

from __future__ import annotations

# Sentences that stand in the license itself or in the notice it asks for, by label.
TEXTS = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
            "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "mit-0": ["mit no attribution"],
    "x11": ["except as contained in this notice the name of the x consortium shall not be used in advertising"],
    "apache-1.1": ["this product includes software developed by the apache software foundation http www apache org",
                   "the names apache and apache software foundation must not be used to endorse or promote products"],
    "apache-2": ["licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
                 "apache license version 2 0 january 2004", "http www apache org licenses license 2 0", "https www apache org licenses license 2 0",
                 "licensed to the apache software foundation asf under one or more contributor license agreements"],
    "gpl-1": ["gnu general public license version 1 february 1989",
              "gnu general public license as published by the free software foundation either version 1"],
    "gpl-2": ["gnu general public license version 2 june 1991",
              "gnu general public license as published by the free software foundation either version 2",
              "gnu general public license as published by the free software foundation version 2",
              "gnu general public license version 2 as published by the free software foundation",
              "gnu general public license version 2 only as published by the free software foundation",
              "activities other than copying distribution and modification are not covered by this license they are outside its scope the act of running the program"],
    "gpl-3": ["gnu general public license version 3 29 june 2007",
              "gnu general public license as published by the free software foundation either version 3",
              "gnu general public license as published by the free software foundation version 3",
              "gnu general public license version 3 as published by the free software foundation",
              "the gnu general public license is a free copyleft license for software and other kinds of works"],
    "lgpl-2": ["gnu library general public license version 2 june 1991",
               "gnu library general public license as published by the free software foundation either version 2",
               "gnu lesser general public license as published by the free software foundation either version 2 of the license"],
    "lgpl-2.1": ["gnu lesser general public license version 2 1 february 1999",
                 "gnu lesser general public license as published by the free software foundation either version 2 1",
                 "gnu lesser general public license as published by the free software foundation version 2 1",
                 "gnu lesser general public license version 2 1 as published by the free software foundation"],
    "lgpl-3": ["gnu lesser general public license version 3 29 june 2007",
               "gnu lesser general public license as published by the free software foundation either version 3",
               "gnu lesser general public license as published by the free software foundation version 3",
               "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"],
    "agpl-3": ["gnu affero general public license version 3 19 november 2007",
               "gnu affero general public license as published by the free software foundation either version 3",
               "gnu affero general public license as published by the free software foundation version 3",
               "the gnu affero general public license is a free copyleft license for software and other kinds of works"],
    "gfdl": ["permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"],
    "bsd": ["governed by a bsd style license that can be found in the license file"],
    "0bsd": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is",
             "bsd zero clause license", "zero clause bsd"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",
            "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"],
    "mpl-1.1": ["the contents of this file are subject to the mozilla public license version 1 1"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla org mpl 2 0"],
    "epl-1": ["this program and the accompanying materials are made available under the terms of the eclipse public license v1 0", "eclipse org legal epl v10"],
    "epl-2": ["this program and the accompanying materials are made available under the terms of the eclipse public license 2 0",
              "this program and the accompanying materials are made available under the terms of the eclipse public license v 2 0", "eclipse org legal epl 2 0"],
    "cddl-1": ["the contents of this file are subject to the terms of the common development and distribution license"],
    "eupl-1.1": ["licensed under the eupl version 1 1"],
    "eupl-1.2": ["licensed under the eupl version 1 2", "licensed under the eupl v 1 2"],
    "artistic-1": ["the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control"],
    "artistic-2": ["this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"],
    "boost-1": ["distributed under the boost software license version 1 0", "boost org license 1 0 txt",
                "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "zlib": ["this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software",
             "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"],
    "unlicense": ["this is free and unencumbered software released into the public domain",
                  "anyone is free to copy modify publish use compile sell or distribute this software", "unlicense org"],
    "wtfpl": ["do what the fuck you want to public license", "you just do what the fuck you want to"],
    "psf-2": ["python software foundation license version 2", "psf license agreement for python"],
    "postgresql": ["permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"],
    "ms-pl": ["microsoft public license"],
    "ms-rl": ["microsoft reciprocal license"],
    "openssl": ["this product includes software developed by the openssl project for use in the openssl toolkit"],
    "ofl-1.1": ["this font software is licensed under the sil open font license version 1 1", "scripts sil org ofl"],
    "cc0": ["creativecommons org publicdomain zero 1 0", "creative commons zero", "cc0 1 0 universal",
            "to the extent possible under law the person who associated cc0 with this work has waived all copyright"],
    "public-domain": ["creativecommons org publicdomain mark 1 0", "the author disclaims copyright to this source code"],
    "cc-by": ["creativecommons org licenses by 1 0", "creativecommons org licenses by 2 0", "creativecommons org licenses by 2 5", "creativecommons org licenses by 3 0",
              "creativecommons org licenses by 4 0"],
    "cc-by-sa": ["creativecommons org licenses by sa", "creative commons attribution sharealike", "creative commons attribution share alike"],
    "cc-by-nd": ["creativecommons org licenses by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs",
                 "creative commons attribution no derivatives", "creative commons attribution no derivs"],
    "cc-by-nc": ["creativecommons org licenses by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"],
    "cc-by-nc-sa": ["creativecommons org licenses by nc sa", "creative commons attribution noncommercial sharealike",
                    "creative commons attribution noncommercial share alike", "creative commons attribution non commercial share alike"],
    "cc-by-nc-nd": ["creativecommons org licenses by nc nd", "creative commons attribution noncommercial noderivatives", "creative commons attribution noncommercial noderivs",
                    "creative commons attribution noncommercial no derivs", "creative commons attribution non commercial no derivatives"],
    "odbl-1": ["open data commons open database license", "opendatacommons org licenses odbl"],
    "sspl-1": ["server side public license"],
    "busl-1.1": ["business source license 1 1"],
}

# The BSD texts begin alike and differ in the clauses that follow within about a hundred words.
_BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
_ADVERTISING, _ENDORSING = " (?:\\S+ ){1,110}?all advertising materials mentioning", " (?:\\S+ ){1,110}?endorse or promote products"
BODIES = [
    ("bsd-4-clause", _BSD, f"{_BSD}(?={_ADVERTISING})"),
    ("bsd-3-clause", _BSD, f"{_BSD}(?!{_ADVERTISING})(?={_ENDORSING})"),
    ("bsd-2-clause", _BSD, f"{_BSD}(?!{_ADVERTISING})(?!{_ENDORSING})"),
]

# SPDX identifiers as words, by label; those that are also everyday words only count in a notice.
IDENTIFIERS = {
    "apache-1.1": ["apache 1 1"], "apache-2": ["apache 2 0"],
    "gpl-1": ["gpl 1 0", "gpl 1 0 only", "gpl 1 0 or later"], "gpl-2": ["gpl 2 0", "gpl 2 0 only", "gpl 2 0 or later"],
    "gpl-3": ["gpl 3 0", "gpl 3 0 only", "gpl 3 0 or later"], "lgpl-2": ["lgpl 2 0", "lgpl 2 0 only", "lgpl 2 0 or later"],
    "lgpl-2.1": ["lgpl 2 1", "lgpl 2 1 only", "lgpl 2 1 or later"], "lgpl-3": ["lgpl 3 0", "lgpl 3 0 only", "lgpl 3 0 or later"],
    "agpl-1": ["agpl 1 0", "agpl 1 0 only", "agpl 1 0 or later"], "agpl-3": ["agpl 3 0", "agpl 3 0 only", "agpl 3 0 or later"],
    "gfdl": ["gfdl 1 1", "gfdl 1 2", "gfdl 1 3", "gfdl 1 3 only", "gfdl 1 3 or later"],
    "bsd-2-clause": ["bsd 2 clause", "bsd 2 clause patent"], "bsd-3-clause": ["bsd 3 clause", "bsd 3 clause clear"], "bsd-4-clause": ["bsd 4 clause"], "0bsd": ["0bsd"],
    "mpl-1.0": ["mpl 1 0"], "mpl-1.1": ["mpl 1 1"], "mpl-2": ["mpl 2 0", "mpl 2 0 no copyleft exception"],
    "epl-1": ["epl 1 0"], "epl-2": ["epl 2 0"], "cpl-1": ["cpl 1 0"], "cddl-1": ["cddl 1 0", "cddl 1 1"], "eupl-1.1": ["eupl 1 1"], "eupl-1.2": ["eupl 1 2"],
    "artistic-1": ["artistic 1 0", "artistic 1 0 perl"], "artistic-2": ["artistic 2 0"], "boost-1": ["bsl 1 0"], "busl-1.1": ["busl 1 1"],
    "wtfpl": ["wtfpl"], "cc0": ["cc0 1 0"], "ofl-1.1": ["ofl 1 1"], "psf-2": ["psf 2 0"], "ms-pl": ["ms pl license"], "ms-rl": ["ms rl license"], "sspl-1": ["sspl 1 0"],
    "odbl-1": ["odbl 1 0"],
    **{f"cc-{kind.replace(' ', '-')}": [f"cc {kind} {version}" for version in ("1 0", "2 0", "2 5", "3 0", "4 0")]
       for kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")},
}

# What may stand between a name and its version.
VERSION = "(?: version| ver| v|v)? ?"
_LATER = "(?! (?:as published by the free software foundation (?:either )?)?(?:version |ver |v ?)?\\d(?!\\d))"
# Names on their own: label, a text that each of them holds, and a pattern. Without a version, the label has none either.
NAMES = [
    ("apache-2", "apache", "apache(?: software)? licen[cs]e{v}2(?: 0)?"),
    ("apache", "apache", "apache(?: software)? licen[cs]e" + _LATER),
    ("gpl-1", "general public", "(?:gnu )?general public licen[cs]e{v}1(?: 0)?"),
    ("gpl-2", "general public", "(?:gnu )?general public licen[cs]e{v}2(?: 0)?"),
    ("gpl-3", "general public", "(?:gnu )?general public licen[cs]e{v}3(?: 0)?"),
    ("gpl", "general public", "(?<!lesser )(?<!library )(?<!affero )(?:gnu )?general public licen[cs]e" + _LATER),
    ("gpl-2", "gpl", "(?:gnu )?gpl{v}2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl{v}3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl" + _LATER),
    ("lgpl-2", "general public", "(?:gnu )?(?:lesser|library) general public licen[cs]e{v}2(?: 0)?(?! 1)"),
    ("lgpl-2.1", "lesser general", "(?:gnu )?lesser general public licen[cs]e{v}2 1"),
    ("lgpl-3", "lesser general", "(?:gnu )?lesser general public licen[cs]e{v}3(?: 0)?"),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public licen[cs]e" + _LATER),
    ("lgpl-2", "lgpl", "(?:gnu )?lgpl{v}2(?: 0)?(?! 1)"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl{v}2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl{v}3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl" + _LATER),
    ("agpl-3", "affero", "(?:gnu )?affero general public licen[cs]e{v}3(?: 0)?"),
    ("agpl-3", "affero", "(?:gnu )?affero general public licen[cs]e" + _LATER),
    ("agpl-3", "agpl", "(?:gnu )?agpl{v}3(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl" + _LATER),
    ("bsd", "bsd", "(?<!clause )(?<!new )(?<!modified )(?<!revised )(?<!simplified )(?<!original )bsd(?: style)? licen[cs]ed?"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd licen[cs]e"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause|four clause) bsd licen[cs]e"),
    ("mit", "mit", "(?:mit|expat) licen[cs]ed?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e{v}1 1"),
    ("mpl-2", "mozilla", "mozilla public licen[cs]e{v}2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public licen[cs]e" + _LATER),
    ("mpl-2", "mpl", "mpl{v}2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public licen[cs]e{v}1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e{v}2(?: 0)?"),
    ("epl", "eclipse", "eclipse public licen[cs]e" + _LATER),
    ("cddl-1", "common development", "common development and distribution licen[cs]e"),
    ("eupl-1.2", "european union public", "european union public licen[cs]e{v}1 2"),
    ("eupl", "european union public", "european union public licen[cs]e" + _LATER),
    ("artistic-2", "artistic", "artistic licen[cs]e{v}2(?: 0)?"),
    ("artistic", "artistic", "artistic licen[cs]e" + _LATER),
    ("boost-1", "boost", "boost software licen[cs]e"),
    ("isc", "isc", "isc licen[cs]ed?"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[cs]e"),
    ("ofl-1.1", "open font", "(?:sil )?open font licen[cs]e"),
    ("cc-by", "creative commons attribution", "creative commons attribution(?= (?:\\d|licen[cs]e|international|unported|generic) )"),
    ("creative-commons", "creative commons", "creative commons licen[cs]e"),
]
