"""Finding licence notices in texts by patience alignment with known wordings.

A wording and a stretch of text are aligned on the words that occur once in both.
Of these anchors the longest increasing subsequence is kept, and the gaps between
anchors are aligned in the same way.  The aligned share of the wording is its coverage.

Before anything is aligned, a document must hold enough distinct words of a
wording to reach the coverage, and only stretches around its rarest words in
the document are tried: one of these occurs in every match.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm import wordbytes as wb
from tallystream.session import ship_package

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
    "met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")

# Usual wordings of licence notices, by SPDX identifier: short lines, standard file headers and licence conditions.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                         "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                         "later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                         "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
                         "later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                          "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                          "any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                          "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                          "any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                          "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
                          "option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs ``(i, j)``, increasing in both, of aligned equal words of ``a`` and ``b``."""
    found, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        i, i_end, j, j_end = open_.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {w: k for k, w in enumerate(b[j:j_end], j) if in_b[w] == 1}
        anchors = [(k, place[w]) for k, w in enumerate(a[i:i_end], i) if in_a[w] == 1 and w in place]
        chain = _increasing(anchors)
        if chain:
            found += chain
            edges = [(i - 1, j - 1), *chain, (i_end, j_end)]
            open_ += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:])]
    return sorted(found)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that increases in the second member."""
    tops, ends, before = [], [], []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before.append(ends[at - 1] if at else None)
        tops[at:at + 1], ends[at:at + 1] = [j], [n]
    chain, n = [], ends[-1] if ends else None
    while n is not None:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def find_notices(words: list, wordings: list[tuple[str, list]], coverage: float) -> list[tuple[str, float, int, int]]:
    """``(licence, coverage, first word, last word)`` of the best match at each place of one text.

    Of overlapping matches the one with the most aligned words is kept, so that a whole
    notice counts before a line of it; then the one with the fewest other words.
    """
    counts, matches = Counter(words), []
    places: dict = {}
    for n, w in enumerate(words):
        places.setdefault(w, []).append(n)
    for name, wording in wordings:
        distinct = sorted(set(wording), key=lambda w: (counts[w], w))
        present = sum(counts[w] > 0 for w in distinct)
        if present < coverage * len(distinct):
            continue
        rare = distinct[:len(distinct) - int(np.ceil(coverage * len(distinct))) + 1]
        spare, tried = 2 + len(wording) // 4, -1
        # Where the wording would begin if this word of it stood here.
        for at, start in sorted((p, p - n) for n, w in enumerate(wording) if w in rare for p in places.get(w, ())):
            if at <= tried:
                continue
            begin = max(0, start - spare)
            pairs = align(wording, words[begin:start + len(wording) + spare])
            if len(pairs) < coverage * len(wording):
                continue
            first, last = begin + pairs[0][1], begin + pairs[-1][1]
            closeness = 2 * len(pairs) / (len(wording) + last - first + 1)
            if closeness >= coverage:
                matches.append((closeness, len(pairs), name, len(pairs) / len(wording), first, last))
                tried = last
    best: list = []
    for match in sorted(matches, key=lambda m: (-m[1], -m[0], m[2])):
        if all(match[5] < other[4] or match[4] > other[5] for other in best):
            best.append(match)
    return [match[2:] for match in sorted(best, key=lambda m: m[4])]


def scan_licences(documents: DataFrame, wordings: list[tuple[str, str]] = WORDINGS, coverage: float = 0.8) -> DataFrame:
    """``(doc_id, n_words, notices)``: the licence notices of every row, in the order of the text.

    A notice has the licence, the covered share of its wording (at least ``coverage``), and its first
    and last word number.  Words are runs of ASCII letters and digits and of non-ASCII
    characters, A-Z lower-cased.  Null and empty texts have no notices.  Repeated rows and null ids are kept.
    """
    ship_package(documents.sparkSession)
    table = wb.words(next(wb.chunks(pa.array([t for _, t in wordings]))), wb.LETTERS_AND_DIGITS, lower=True)
    known = [(name, table.hashes[a:b].tolist()) for (name, _), a, b in zip(wordings, table.bounds, table.bounds[1:])]
    vocabulary = np.unique(table.hashes)
    needed = np.array([[v in w for v in vocabulary.tolist()] for w in (set(words) for _, words in known)], dtype=np.int32)

    def run(batches):
        for batch in batches:
            sizes, notices = [], []
            for chunk in wb.chunks(batch.column("text")):
                w = wb.words(chunk, wb.LETTERS_AND_DIGITS, lower=True)
                n = len(w.bounds) - 1
                at = np.minimum(np.searchsorted(vocabulary, w.hashes), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[at] == w.hashes)
                held = np.zeros((n, len(vocabulary)), dtype=np.int32)
                held[np.searchsorted(w.bounds, hit, "right") - 1, at[hit]] = 1
                likely = (held @ needed.T >= coverage * needed.sum(axis=1)).any(axis=1)
                sizes += np.diff(w.bounds).tolist()
                notices += [find_notices(w.hashes[a:b].tolist(), known, coverage) if some else []
                            for some, a, b in zip(likely, w.bounds, w.bounds[1:])]
            rows = [[dict(zip(("licence", "coverage", "first_word", "last_word"), n)) for n in found] for found in notices]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(rows, NOTICES)], ["doc_id", "n_words", "notices"])
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, notices array<struct<licence:string,coverage:double,first_word:long,last_word:long>>")


NOTICES = pa.list_(pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
