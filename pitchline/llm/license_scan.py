"""Licence recognition by sentences: known sentences become identifiers, and rules match ordered identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sentences of well-known licences and notices, by identifier. Case, punctuation and line breaks do not matter.
SENTENCES = {
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License",
                   "This project is licensed under the MIT License", "SPDX-License-Identifier: MIT"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software"],
    "as-is": ['The software is provided "as is", without warranty of any kind'],
    "apache2-notice": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "apache2-compliance": ["you may not use this file except in compliance with the License"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice"],
    "bsd-endorsement": ["may be used to endorse or promote products derived from this software without specific prior "
                        "written permission"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted"],
    "gpl3-notice": ["licensed under the GNU General Public License, version 3"],
    "gpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation"],
    "lgpl-grant": [f"you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License as "
                   "published by the Free Software Foundation" for kind in ("Lesser", "Library")],
    "agpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                   "published by the Free Software Foundation"],
    "gpl2-notice": ["licensed under the GNU General Public License, version 2",
                    "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"],
    "lgpl21-notice": ["licensed under the GNU Lesser General Public License, version 2.1"],
    "lgpl3-notice": ["licensed under the GNU Lesser General Public License, version 3"],
    "agpl3-notice": ["licensed under the GNU Affero General Public License, version 3"],
    "version-2": ["either version 2 of the License", "version 2 of the License"],
    "version-2.1": ["either version 2.1 of the License", "version 2.1 of the License"],
    "version-3": ["either version 3 of the License", "version 3 of the License"],
    "later": ["or (at your option) any later version"],
    "cc-by-nc-4": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                   "International License"],
    "cc-by-sa-4": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                   "International License"],
    "cc-by-4": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "mpl2-notice": ["subject to the terms of the Mozilla Public License, v. 2.0",
                    "Licensed under the Mozilla Public License 2.0", "Licensed under the Mozilla Public License, version 2.0"],
    "mpl11-notice": ["subject to the Mozilla Public License Version 1.1"],
    "epl2-notice": ["under the terms of the Eclipse Public License 2.0", "under the terms of the Eclipse Public License v2.0",
                    "under the terms of the Eclipse Public License v. 2.0"],
    "epl1-notice": ["under the terms of the Eclipse Public License 1.0", "under the terms of the Eclipse Public License v1.0"],
    "cc0-notice": ["CC0 1.0 Universal", "Licensed under CC0 1.0", "has waived all copyright and related or neighboring rights"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "boost-notice": ["Distributed under the Boost Software License, Version 1.0"],
    "boost-grant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                    "software and accompanying documentation covered by this license"],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial "
                   "applications, and to alter it and redistribute it freely"],
    "bsd3-notice": ["Licensed under the BSD 3-Clause License"],
    "bsd2-notice": ["Licensed under the BSD 2-Clause License"],
    "isc-notice": ["Licensed under the ISC License"],
    "cc-by-nd-4": ["Licensed under CC BY-ND 4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
                   "International License"],
    "cc-by-nc-sa-4": ["Licensed under CC BY-NC-SA 4.0", "licensed under a Creative Commons "
                      "Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "cc-by-nc-nd-4": ["Licensed under CC BY-NC-ND 4.0", "licensed under a Creative Commons "
                      "Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "cc-by-sa-3": ["Licensed under CC BY-SA 3.0", "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License"],
    "cc-by-3": ["Licensed under CC BY 3.0", "licensed under a Creative Commons Attribution 3.0 Unported License"],
    "reserved": ["All rights reserved"],
}
#: SPDX tags by licence, older spellings included. Those of MIT and Apache-2.0 stand above.
TAGS = {license_id: [license_id] for license_id in (
    "0BSD", "AFL-3.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "CC-BY-3.0", "CC-BY-4.0",
    "CC-BY-NC-4.0", "CC-BY-NC-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-ND-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0", "CC0-1.0",
    "CDDL-1.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2", "ISC", "MIT-0", "MPL-1.1", "MPL-2.0", "MS-PL", "NCSA", "OFL-1.1",
    "PostgreSQL", "Python-2.0", "Unlicense", "WTFPL", "Zlib")}
for _family in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
    TAGS |= {f"{_family}-only": [f"{_family}-only", _family], f"{_family}-or-later": [f"{_family}-or-later", f"{_family}+"]}
SENTENCES |= {f"spdx-{license_id}": [f"SPDX-License-Identifier: {tag}" for tag in tags] for license_id, tags in TAGS.items()}
#: Licences by the identifiers they consist of, in order.
RULES = [
    ("MIT", ("mit-grant", "mit-condition", "as-is")), ("MIT", ("mit-notice",)),
    ("Apache-2.0", ("apache2-notice", "apache2-compliance")), ("Apache-2.0", ("apache2-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant", "as-is")), ("ISC", ("isc-grant",)),
    ("GPL-2.0-or-later", ("gpl-grant", "version-2", "later")), ("GPL-3.0-or-later", ("gpl-grant", "version-3", "later")),
    ("GPL-2.0-only", ("gpl-grant", "version-2")), ("GPL-3.0-only", ("gpl-grant", "version-3")),
    ("GPL-3.0-only", ("gpl3-notice",)), ("GPL-2.0-only", ("gpl2-notice",)),
    ("LGPL-2.0-or-later", ("lgpl-grant", "version-2", "later")), ("LGPL-2.0-only", ("lgpl-grant", "version-2")),
    ("LGPL-2.1-or-later", ("lgpl-grant", "version-2.1", "later")), ("LGPL-2.1-only", ("lgpl-grant", "version-2.1")),
    ("LGPL-3.0-or-later", ("lgpl-grant", "version-3", "later")), ("LGPL-3.0-only", ("lgpl-grant", "version-3")),
    ("AGPL-3.0-or-later", ("agpl-grant", "version-3", "later")), ("AGPL-3.0-only", ("agpl-grant", "version-3")),
    ("LGPL-2.1-only", ("lgpl21-notice",)), ("LGPL-3.0-only", ("lgpl3-notice",)), ("AGPL-3.0-only", ("agpl3-notice",)),
    ("GPL-2.0-or-later", ("gpl2-notice", "later")), ("GPL-3.0-or-later", ("gpl3-notice", "later")),
    ("LGPL-2.1-or-later", ("lgpl21-notice", "later")), ("LGPL-3.0-or-later", ("lgpl3-notice", "later")),
    ("AGPL-3.0-or-later", ("agpl3-notice", "later")),
    ("MPL-2.0", ("mpl2-notice",)), ("MPL-1.1", ("mpl11-notice",)), ("EPL-2.0", ("epl2-notice",)), ("EPL-1.0", ("epl1-notice",)),
    ("CC0-1.0", ("cc0-notice",)), ("Unlicense", ("unlicense",)), ("BSL-1.0", ("boost-notice",)), ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant",)), ("BSD-3-Clause", ("bsd3-notice",)), ("BSD-2-Clause", ("bsd2-notice",)), ("ISC", ("isc-notice",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-4",)), ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-4",)), ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd-4",)),
    ("CC-BY-SA-3.0", ("cc-by-sa-3",)), ("CC-BY-3.0", ("cc-by-3",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)), ("CC-BY-SA-4.0", ("cc-by-sa-4",)), ("CC-BY-4.0", ("cc-by-4",)),
    ("all-rights-reserved", ("reserved",)),
    *[(license_id, (f"spdx-{license_id}",)) for license_id in TAGS],
]
#: Words between two identifiers of a licence within which others may stand.
REACH = 200
FOUND = "array<struct<license:string,first_word:int,end_word:int,sentences:array<string>>>"
_BETWEEN = re.compile(r"[^a-z0-9]+")
_OR_LATER = re.compile(r"(?<=[0-9])\+(?![a-z0-9])")


def normalise(text: str) -> str:
    """Lower-case words of letters and digits, with one space before each. A plus behind a version stays part of it."""
    return " " + _BETWEEN.sub(" ", _OR_LATER.sub("plus", text.lower())).strip(" ")


def _automaton(sentences: dict[str, list[str]]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for name, wordings in sentences.items():
        for wording in map(normalise, wordings):
            automaton.add_word(wording, (name, len(wording)))
    automaton.make_automaton()
    return automaton


def sentence_ids(text: str, automaton) -> list[tuple[str, int, int]]:
    """(identifier, first word, end word) of the known sentences of a text in order; the longest of overlapping ones."""
    words = normalise(text)
    hits = [(end + 1 - size, end + 1, name) for end, (name, size) in automaton.iter(words)
            if end + 1 == len(words) or words[end + 1] == " "]
    found: list[tuple[str, int, int]] = []
    upto, at, count = 0, 0, 0
    for start, end, name in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        if start >= upto:
            count += words.count(" ", at, start)
            at = upto = end
            size = words.count(" ", start, end)
            found.append((name, count, count + size))
            count += size
    return found


def match_rules(ids: list[tuple[str, int, int]], rules: list[tuple[str, tuple[str, ...]]]) -> list[tuple]:
    """Licences whose identifiers follow each other; from each place the longest rule, in order of their places.

    Identifiers of a licence stand within ``REACH`` words of each other. Others may stand between, unless they begin a licence that
    has the next identifier too. They count for licences of their own.
    """
    by_first: dict[str, list] = {}
    for license_id, wanted in rules:
        by_first.setdefault(wanted[0], []).append((wanted, license_id))
    used: set[int] = set()

    def following(at: int, name: str) -> int | None:
        for i in range(at + 1, len(ids)):
            if ids[i][1] - ids[at][2] > REACH:
                return None
            if ids[i][0] == name and i not in used:
                return i
            if any(name in wanted for wanted, _ in by_first.get(ids[i][0], [])):
                return None
        return None

    found = []
    for at, (first, start, _) in enumerate(ids):
        best: tuple[list[int], str] = ([], "")
        for wanted, license_id in by_first.get(first, []) if at not in used else []:
            places: list[int | None] = [at]
            for name in wanted[1:]:
                places.append(None if places[-1] is None else following(places[-1], name))
            if places[-1] is not None and len(places) > len(best[0]):
                best = places, license_id
        if best[0]:
            used.update(best[0])
            found.append((best[1], start, ids[best[0][-1]][2], [ids[i][0] for i in best[0]]))
    return found


def licenses(text: Column, sentences: dict[str, list[str]] | None = None, rules: list | None = None) -> Column:
    """Licences found in a text, in order, with their place in words and the identifiers that matched.

    An array of ``FOUND``; empty for null, empty and unlicensed texts. A sentence outside any rule gives nothing.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(sentences)
        keys = ("license", "first_word", "end_word", "sentences")
        for texts in batches:
            yield pd.Series([[dict(zip(keys, hit)) for hit in match_rules(sentence_ids(t or "", automaton), rules)]
                             for t in texts], dtype=object)

    return scan(text)
