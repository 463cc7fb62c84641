"""License notices in documents, found by patience alignment with known texts.

Words that occur once in the text and once in the template anchor the alignment: the longest series of
anchors in the same order is kept, and the gaps between them are aligned in the same way.  The share of
the template's words that were aligned is its coverage, so changed or missing words lower the score
instead of hiding the notice.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVERAGE = 0.8

GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
SPDX_NAMES = (
    "MIT Apache-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 MPL-2.0 ISC BSD-2-Clause BSD-3-Clause CC0-1.0 "
    "CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0"
).split()

# Common notices, file headers and tags, and the permission text of the MIT License.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software."
    ),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer."
    ),
    "CC0-1.0": "Licensed under CC0 1.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All-rights-reserved": "All rights reserved.",
    "Apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at"
    ),
    "GPL-2.0-header": GPL_HEADER.format(2),
    "GPL-3.0-header": GPL_HEADER.format(3),
    **{f"CC-{kind}-4.0-name": f"CC {kind} 4.0" for kind in "BY BY-SA BY-NC BY-ND BY-NC-SA BY-NC-ND".split()},
    **{f"{name}-tag": f"SPDX-License-Identifier: {name}" for name in SPDX_NAMES},
}

# Words that tell one license from another.  From the first to the last of them, a notice has to have the
# template's words with nothing between them.
DECIDING = {
    *b"mit apache gnu lesser affero general mozilla public version v cc cc0 by sa nc nd".split(),
    *b"gpl lgpl agpl mpl isc bsd clause".split(),
    *b"0 1 2 3 4 5".split(),
}

# Lower-cases A-Z and reads everything but letters, digits and the bytes of other scripts as a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


# Curly quotes, long dashes and the like (U+2010 to U+203F).
PUNCTUATION = re.compile(rb"\xe2\x80[\x90-\xbf]")


def words_of(text: str | None) -> list[bytes]:
    return PUNCTUATION.sub(b" ", (text or "").encode()).translate(WORD_BYTES).split()


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of (template, text) positions in template order, the longest series that rises in the text."""
    ends: list[int] = []
    chain: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, at) in enumerate(pairs):
        place = bisect_left(ends, at)
        before[i] = chain[place - 1] if place else -1
        ends[place : place + 1], chain[place : place + 1] = [at], [i]
    found, i = [], chain[-1] if chain else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def align(template: list[bytes], text: list[bytes]) -> list[tuple[int, int]]:
    """Aligned (template, text) positions, rising in both."""
    found, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        # Equal words right beside an anchor belong to it, unique or not.
        while a > 0 and a < a_end and b < b_end and template[a] == text[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a_end < len(template) and a < a_end and b < b_end and template[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a >= a_end or b >= b_end:
            continue
        wanted = Counter(template[a:a_end])
        places: dict[bytes, list[int]] = {}
        for i in range(b, b_end):
            if text[i] in wanted:
                places.setdefault(text[i], []).append(i)
        pairs = [
            (i, places[w][0]) for i, w in enumerate(template[a:a_end], a) if wanted[w] == 1 and len(places.get(w, ())) == 1
        ]
        anchors = _longest_rising(pairs)
        if not anchors:
            continue
        found += anchors
        edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
        gaps += [(i + 1, j, k + 1, n) for (i, k), (j, n) in zip(edges, edges[1:])]
    return sorted(found)


def same_license(template: list[bytes], pairs: list[tuple[int, int]]) -> bool:
    """Whether the template's deciding words are all aligned, with nothing between them."""
    deciding = [i for i, word in enumerate(template) if word in DECIDING]
    if not deciding:
        return True
    places = dict(pairs)
    shift = places.get(deciding[0], -1) - deciding[0]
    return deciding[0] in places and all(places.get(i) == i + shift for i in range(deciding[0], deciding[-1] + 1))


def notices(template: list[bytes], text: list[bytes]) -> list[tuple[int, int, int]]:
    """(aligned words, start, end) of each place in the text that has COVERAGE of the template."""
    first = {word: i for i, word in reversed(list(enumerate(template)))}
    counts = Counter(w for w in text if w in first)
    # So many words may be missing; of one word more, the rarest in the text, each notice has one.
    missing = len(template) - ceil(COVERAGE * len(template))
    rare = {w: first[w] for w in sorted(first, key=lambda w: (counts[w], first[w]))[: missing + 1]}
    slack, found = 1 + len(template) // 4, []
    for place in (i for i, w in enumerate(text) if w in rare):
        start = max(0, place - rare[text[place]] - slack)
        pairs = align(template, text[start : start + len(template) + 2 * slack])
        if len(pairs) >= COVERAGE * len(template) and same_license(template, pairs):
            found.append((len(pairs), start + pairs[0][1], start + pairs[-1][1] + 1))
    return found


def scan_text(words: list[bytes], templates: list[tuple[str, list[bytes]]]) -> list[dict]:
    """Notices in text order; of templates that fit the same place, the one with most words counts."""
    distinct, hits = set(words), []
    for name, template in templates:
        # Without enough of the template's words anywhere, no place can reach the coverage.
        if sum(w in distinct for w in template) >= COVERAGE * len(template):
            hits += [(n, n / len(template), -start, end, name) for n, start, end in notices(template, words)]
    kept: list[dict] = []
    for _, share, start, end, name in sorted(hits, reverse=True):
        if all(end <= other["word"] or other["end"] <= -start for other in kept):
            kept.append({"license": name, "coverage": share, "word": -start, "end": end})
    return sorted(kept, key=lambda hit: hit["word"])


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, text_col: str = "text") -> DataFrame:
    """`doc` (the row as a struct) and its `licenses`: name, coverage, and the words where each notice begins and ends.

    A notice counts from a coverage of COVERAGE.  Null and empty texts have none.
    """
    known = [(name, words_of(text)) for name, text in templates.items()]

    @F.arrow_udf("array<struct<license:string,coverage:double,word:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        fields = [("license", pa.string()), ("coverage", pa.float64()), ("word", pa.int32()), ("end", pa.int32())]
        return pa.array([scan_text(words_of(t.as_py()), known) for t in texts], pa.list_(pa.struct(fields)))

    return docs.select(F.struct("*").alias("doc"), scan(text_col).alias("licenses"))
