"""Find license notices in texts, also changed ones, with their coverage and place.

1. License templates are fingerprinted: of every three neighbouring 3-word runs, the one with the
   smallest hash goes into an inverted index. A text that shares five consecutive words
   with a template shares at least one fingerprint. Of one-line notices, every run is taken.
2. Each text is looked up in the index, run by run. A hit outside the notices found so far is a
   candidate place, on its diagonal.
3. There, template and text are aligned word by word within a band around the
   diagonal, which allows for missing, added and changed words. What lies outside
   the notice found is aligned again, so that notices side by side are all reported.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.hashing import window_hashes, word_hashes

RUN = 3
WINDOW = 3
SHORT_NOTICE = 12
BAND = 8
MIN_COVERAGE = 0.8

#: Wording of common notices.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied."),
    "BSD disclaimer": (
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED"),
    "BSD redistribution": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"),
    "LGPL notice": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"),
    "MIT": "Released under the MIT License",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "MIT warranty": (
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"),
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

#: Bytes that part words: all ASCII characters but letters and digits.
_TO_WORDS = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_MATCHES = "array<struct<license:string,coverage:double,matched_words:int,start:int,end:int>>"


def _words(text: str | None) -> tuple[bytes, list[bytes]]:
    data = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS)
    return data, data.split()


class LicenseIndex:
    """Templates with their inverted index of fingerprints."""

    def __init__(self, templates: Mapping[str, str]):
        self.templates = {name: _words(text)[1] for name, text in templates.items()}
        index = defaultdict(list)
        for name, words in self.templates.items():
            runs = window_hashes(word_hashes(words), min(RUN, len(words)))
            if len(words) < RUN:
                raise ValueError(f"the template {name!r} has fewer than {RUN} words")
            window = WINDOW if len(words) > SHORT_NOTICE else 1
            for start in range(max(1, len(runs) - window + 1)):
                chosen = start + int(runs[start:start + window].argmin())
                if (name, chosen) not in index[int(runs[chosen])]:
                    index[int(runs[chosen])].append((name, chosen))
        self._places = dict(index)
        self._hashes = np.array(sorted(index), dtype=np.uint64)

    def find(self, text: str | None, min_coverage: float) -> list[dict]:
        data, words = _words(text)
        runs = window_hashes(word_hashes(words), RUN)
        if not len(runs) or not len(self._hashes):
            return []
        slots = np.minimum(np.searchsorted(self._hashes, runs), len(self._hashes) - 1)
        hits = defaultdict(list)
        for position in np.flatnonzero(self._hashes[slots] == runs):
            for name, offset in self._places[int(runs[position])]:
                hits[name].append((int(position), int(position) - offset))
        found = [(first, last, name, matched) for name, places in hits.items()
                 for first, last, matched in _notices(self.templates[name], words, places, min_coverage)]
        return _with_offsets(data, _best(found, self.templates), self.templates) if found else []


def _best(found: list[tuple[int, int, str, int]], templates: dict[str, list[bytes]]) -> list[tuple[int, int, str, int]]:
    """Of notices that mostly cover the same words, the one that fits best, in order of their place."""
    kept: list[tuple[int, int, str, int]] = []
    for notice in sorted(found, key=lambda n: (-n[3] / len(templates[n[2]]), -n[3], n)):
        first, last = notice[:2]
        around = bisect_right(kept, (first, last, "~", 0))
        if not any(2 * (min(last, other[1]) - max(first, other[0]) + 1) > last - first + 1 for other in kept[max(0, around - 3):around + 3]):
            insort(kept, notice)
    return kept


def _notices(template: list[bytes], words: list[bytes], hits: list[tuple[int, int]], min_coverage: float) -> list[tuple[int, int, int]]:
    """First and last text word and matched words of each notice, none overlapping another.

    A hit, a text position and its diagonal, is aligned between the notices found so far, until it lies in one or none is left.
    """
    found: list[tuple[int, int, int]] = []
    tried = set()
    counts, needed = Counter(template), min_coverage * len(template)
    for position, shift in hits:
        while True:
            after = bisect_right(found, (position, len(words), 0))
            start = found[after - 1][1] + 1 if after else 0
            end = found[after][0] if after < len(found) else len(words)
            if position + RUN <= start or (shift, start, end) in tried:
                break
            tried.add((shift, start, end))
            # No alignment matches more words than both have in common, in whatever order.
            around = words[max(start, shift - BAND):min(end, shift + len(template) + BAND)]
            if (counts & Counter(around)).total() < needed:
                break
            matched, first, last = _align(template, words, shift, start, end)
            if not matched or matched < needed:
                break
            found.insert(bisect_right(found, (first, last, matched)), (first, last, matched))
    return found


def _align(template: list[bytes], words: list[bytes], shift: int, start: int, end: int) -> tuple[int, int, int]:
    """The most template words found in order in a part of the text near a diagonal, and the first and last text word of them."""
    nothing = (0, -1)
    above: dict[int, tuple[int, int]] = {}
    best = (0, -1, -1)
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int]] = {}
        for j in range(max(start, i + shift - BAND), min(end, i + shift + BAND + 1)):
            cell = max(above.get(j, nothing), row.get(j - 1, nothing))
            if words[j] == word:
                matched, first = above.get(j - 1, nothing)
                cell = max(cell, (matched + 1, first if matched else j))
                if cell[0] > best[0]:
                    best = (*cell, j)
            row[j] = cell
        above = row
    return best


def _with_offsets(data: bytes, found: list[tuple], templates: dict[str, list[bytes]]) -> list[dict]:
    values = np.frombuffer(data, dtype=np.uint8)
    characters = np.concatenate(([0], np.cumsum((values & 0xC0) != 0x80)))
    is_word = np.concatenate(([False], values != 32, [False]))
    starts, ends = np.flatnonzero(~is_word[:-1] & is_word[1:]), np.flatnonzero(is_word[:-1] & ~is_word[1:])
    return [{"license": name, "coverage": matched / len(templates[name]), "matched_words": matched,
             "start": int(characters[starts[first]]), "end": int(characters[ends[last]])}
            for first, last, name, matched in found]


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None, text_col: str = "text",
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents with `licenses` added: license, coverage, matched_words, start and end of each notice.

    Words are compared without regard to case and punctuation. `coverage` is the share of the template's words that
    stand in the text in order; start and end are character positions, the end exclusive. Notices come in order of
    their place; of those that mostly cover the same words, the best fit is reported. Repeated rows are judged alike. Null, empty and other texts have an empty list. `templates` maps names to texts of
    three words or more. A column named `licenses` is replaced.
    """
    index = LicenseIndex(TEMPLATES if templates is None else templates)
    kept = [c for c in docs.columns if c != "licenses"]

    @F.arrow_udf(_MATCHES)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("matched_words", pa.int32()),
                                   ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([index.find(text.as_py(), min_coverage) for text in texts], kind)

    return docs.select(*kept, scan(F.col(text_col)).alias("licenses"))
