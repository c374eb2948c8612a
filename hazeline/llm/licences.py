"""Licence notices in texts, found by patience alignment with known wordings.

A text is aligned with every wording it may hold: words that occur exactly
once on both sides are anchors, the longest run of anchors in the same order
on both sides is kept, and the gaps between them are aligned again in the
same way.  A wording is present where the aligned words cover enough of it
and include all that tell licences apart: names, versions and variants.

Long texts are aligned in overlapping windows of one and a half times the
wording, so notices are found wherever and however often they occur.  Null
and empty texts hold none.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COVERAGE = 0.8

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
)
_BSD_2 = (
    f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement"
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
_MIT_REST = "and to permit persons to whom the Software is furnished to do so"

# Licence names and the wordings by which texts declare them.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT),
    ("MIT", f"{_MIT}, {_MIT_REST}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MIT-0", f"{_MIT}, {_MIT_REST}. THE SOFTWARE IS PROVIDED AS IS"),
    ("MIT-0", "Licensed under the MIT No Attribution License."),
    ("BSD", _BSD),  # all BSD licences begin like this
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_2} {_BSD_ADVERTISING} {_BSD_NAMES}"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
# Names as in "licensed under the ...": without a version or a number of clauses they stand for the family.
WORDINGS += [
    (licence, f"Licensed under the {name} License.")
    for licence, names in {
        "BSD": ["BSD"],
        "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
        "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
        "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "Original BSD"],
        "ISC": ["ISC"],
        "Zlib": ["zlib", "zlib/libpng"],
    }.items()
    for name in names
]
_VERSIONED = [
    ("Apache", ["Apache License", "Apache Software License"], ["1.0", "1.1", "2.0"]),
    ("GPL", ["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    ("LGPL", ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "Lesser GPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    ("AGPL", ["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    ("MPL", ["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    ("EPL", ["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    ("BSL", ["Boost Software License"], ["1.0"]),
    ("Artistic", ["Artistic License"], ["1.0", "2.0"]),
    ("EUPL", ["European Union Public License", "EUPL"], ["1.0", "1.1", "1.2"]),
]
for _family, _names, _versions in _VERSIONED:
    for _name in _names:
        WORDINGS.append((_family, f"Licensed under the {_name}."))
        for _version in _versions:
            _short = _version.removesuffix(".0")
            WORDINGS += [(f"{_family}-{_version}", f"Licensed under the {_name}{how}.") for how in (f", version {_short}", f" {_short}", f" v{_short}")]
            if _name == _family:
                WORDINGS.append((f"{_family}-{_version}", f"Licensed under the {_name}v{_short}."))
            if "GNU" in _names[0]:  # the reader may choose a later version only where the notice says so
                WORDINGS += [(f"{_family}-{_version}-or-later", f"Licensed under the {_name}{how}{_short} or later.") for how in (" version ", " v")]
                WORDINGS += [(f"{_family}-{_version}-only", f"Licensed under the {_name}{how}{_short} only.") for how in (" version ", " v")]
            if _name.startswith("GNU") and _name.endswith("License"):
                _terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name}"
                WORDINGS += [
                    (f"{_family}-{_version}-or-later", f"{_terms} as published by the Free Software Foundation, either version {_short} of the License, or (at your option) any later version."),
                    (f"{_family}-{_version}-only", f"{_terms} version {_short} as published by the Free Software Foundation."),
                    (f"{_family}-{_version}-only", f"{_terms} as published by the Free Software Foundation; version {_short} of the License."),
                ]
    # The version before the word "license", and the name before "licensed".
    for _version in _versions:
        _short = _version.removesuffix(".0")
        WORDINGS += [
            (f"{_family}-{_version}", text)
            for name in (f"{_family} {_short}", f"{_family} v{_short}", f"{_family}v{_short}")
            for text in (f"Licensed under the {name} License.", f"is {name} licensed")
        ]
WORDINGS += [(name, f"is {name} licensed") for name in ("MIT", "BSD", "ISC", "Zlib")]
# Creative Commons licences by their terms, which were spelt differently over time.
_TERMS = [
    {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"},
    {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivs", "SA": "ShareAlike"},
    {"BY": "Attribution", "NC": "Noncommercial", "ND": "No Derivative Works", "SA": "Share Alike"},
    {"BY": "Attribution", "NC": "Non-Commercial", "ND": "No Derivatives", "SA": "Share Alike"},
]
for _kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _spelt = sorted({"-".join(terms[x] for x in _kind.split("-")) for terms in _TERMS})
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        WORDINGS.append((f"CC-{_kind}-{_version}", f"Licensed under CC {_kind} {_version}."))
        WORDINGS += [
            (f"CC-{_kind}-{_version}", f"This work is licensed under a Creative Commons {name} {_version} {'International' if _version == '4.0' else 'Unported'} License.")
            for name in _spelt
        ]
        WORDINGS += [(f"CC-{_kind}-{_version}", f"Creative Commons {name} {_version} {'International' if _version == '4.0' else 'Unported'}") for name in _spelt]
# Of short wordings no word may be missing, so they also stand here without their article.
WORDINGS += [(licence, text.replace(" the ", " ")) for licence, text in WORDINGS if text.startswith("Licensed under the ") and len(text.split()) < 6]
WORDINGS += [(licence, f"SPDX-License-Identifier: {licence}") for licence in sorted({x for x, _ in WORDINGS})]

# Words that tell licences apart, as do all numbers.
TELLING = frozenset(
    "apache mit bsd isc gnu gpl lgpl agpl lesser library affero mozilla mpl eclipse epl boost bsl unlicense cc by creative commons attribution nc "
    "noncommercial commercial nd noderivs noderivatives derivs derivatives derivative sa sharealike share alike no new modified revised simplified "
    "original clause endorse advertising zlib artistic eupl european later only".split()
)
# Words that say the same in a notice.
SAME = {"released": "licensed", "distributed": "licensed", "available": "licensed", "licenced": "licensed", "licence": "license"}

_WORD = re.compile(r"\w+")
_VERSION = re.compile(r"\w+(?:\.\d+)*")


class Wording(NamedTuple):
    """A wording's words, and markers: without any of them a text cannot cover enough of it.

    ``telling`` has the places of the words that must be in the text, with the version that each number begins.
    """

    licence: str
    words: list[str]
    markers: frozenset[str]
    telling: dict[int, str]
    needed: frozenset[str]


def tells(word: str) -> bool:
    """Whether a word tells licences apart; a 0 does not, since 2.0 is also written 2."""
    return word in TELLING or (word != "0" and any(c.isdigit() for c in word))


def version_at(text: str, at: int) -> str:
    """The word or version number that begins at a place, without closing zeros."""
    word = _VERSION.match(text, at)[0].lower()
    while word.endswith(".0"):
        word = word[:-2]
    return word


def prepare(wordings: list[tuple[str, str]], min_coverage: float) -> list[Wording]:
    """Wordings as words; their longest words serve as markers."""
    out = []
    for licence, text in wordings:
        words = [SAME.get(w, w) for w in _WORD.findall(text.lower())]
        left, markers = len(words), set()
        for word, n in sorted(Counter(words).items(), key=lambda x: (-len(x[0]), x[0])):
            if left < min_coverage * len(words):
                break
            markers.add(word)
            left -= n
        telling = {j: version_at(text, m.start()) for j, m in enumerate(_WORD.finditer(text)) if tells(m[0].lower())}
        out.append(Wording(licence, words, frozenset(markers), telling, frozenset(words[j] for j in telling)))
    return out


def same_licence(pairs: list[tuple[int, int]], wording: Wording, text: str, spans: list[tuple[int, int]], words: list[str]) -> bool:
    """Whether all telling words are aligned, in the same version, and none stands beside them that the wording lacks."""
    telling = wording.telling
    if sum(j in telling for _, j in pairs) < len(telling):
        return False
    if any(j in telling and version_at(text, spans[i][0]) != telling[j] for i, j in pairs):
        return False
    return not any(
        (j in telling or next_j in telling) and any(map(tells, words[i + 1 : next_i])) for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
    )


def align(a: list[str], b: list[str], lo_a: int, hi_a: int, lo_b: int, hi_b: int) -> list[tuple[int, int]]:
    """Pairs of places in ``a[lo_a:hi_a]`` and ``b[lo_b:hi_b]`` with equal words, ascending on both sides."""
    head, tail = [], []
    while lo_a < hi_a and lo_b < hi_b and a[lo_a] == b[lo_b]:
        head.append((lo_a, lo_b))
        lo_a, lo_b = lo_a + 1, lo_b + 1
    while lo_a < hi_a and lo_b < hi_b and a[hi_a - 1] == b[hi_b - 1]:
        hi_a, hi_b = hi_a - 1, hi_b - 1
        tail.append((hi_a, hi_b))
    tail.reverse()
    if lo_a == hi_a or lo_b == hi_b:
        return head + tail
    in_a, in_b = Counter(a[lo_a:hi_a]), Counter(b[lo_b:hi_b])
    place = {b[j]: j for j in range(lo_b, hi_b) if in_b[b[j]] == 1}
    once = [(i, place[a[i]]) for i in range(lo_a, hi_a) if in_a[a[i]] == 1 and a[i] in place]
    if not once:
        return head + tail
    ends, best, before = [], [], []  # the longest ascending run of places in b
    for k, (_, j) in enumerate(once):
        at = bisect_left(ends, j)
        ends[at:at + 1], best[at:at + 1] = [j], [k]
        before.append(best[at - 1] if at else -1)
    run, k = [], best[-1]
    while k >= 0:
        run.append(once[k])
        k = before[k]
    found, from_a, from_b = head, lo_a, lo_b
    for i, j in [*reversed(run), (hi_a, hi_b)]:
        found += align(a, b, from_a, i, from_b, j)
        if i < hi_a:
            found.append((i, j))
        from_a, from_b = i + 1, j + 1
    return found + tail


def find_notices(text: str | None, wordings: list[Wording], min_coverage: float) -> list[dict]:
    """Licence, coverage and place (code points, end exclusive) of each notice; of overlapping ones the longest match."""
    if not text:
        return []
    folded = text.lower()
    present = {SAME.get(w, w) for w in set(_WORD.findall(folded))}
    likely = [w for w in wordings if w.needed <= present and not w.markers.isdisjoint(present)]
    if not likely:
        return []
    spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    words = [SAME.get(w, w) for w in (text[s:e].lower() for s, e in spans)]
    found = []
    for wording in likely:
        size = len(wording.words)
        step, last = max(1, size // 2), -1
        for start in sorted({i // step for i, w in enumerate(words) if w in wording.markers}):
            for lo in range(max(0, (start - 2) * step), start * step + 1, step):
                if lo <= last:
                    continue
                last = lo
                pairs = align(words, wording.words, lo, min(len(words), lo + size + step + 1), 0, size)
                close = len(pairs) >= min_coverage * size and pairs[-1][0] - pairs[0][0] < 1.5 * size + 1
                if close and same_licence(pairs, wording, text, spans, words):
                    found.append((len(pairs), len(pairs) / size, pairs[0][0], pairs[-1][0], wording.licence))
    taken, out = [], []
    for _, coverage, first, end, licence in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3], x[4])):
        if all(end < a or first > b for a, b in taken):
            taken.append((first, end))
            out.append({"licence": licence, "coverage": coverage, "start": spans[first][0], "end": spans[end][1]})
    return sorted(out, key=lambda x: x["start"])


def scan_licences(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id",
    wordings: list[tuple[str, str]] | None = None, min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row per notice: the id, ``licence``, ``coverage``, ``start``, ``end`` and the notice itself."""
    known = prepare(WORDINGS if wordings is None else wordings, min_coverage)
    kind = pa.list_(pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64()), ("notice", pa.string())]))

    @F.arrow_udf("array<struct<licence: string, coverage: double, start: long, end: long, notice: string>>")
    def notices(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            source = value.as_py()
            rows.append([n | {"notice": source[n["start"] : n["end"]]} for n in find_notices(source, known, min_coverage)])
        return pa.array(rows, kind)

    return docs.select(F.col(id_col), F.explode(notices(F.col(text))).alias("_n")).select(id_col, "_n.*")
