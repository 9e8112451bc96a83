"""Finds licence notices and texts in documents by patience alignment with templates."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files
from itertools import pairwise
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.batches import by_bytes
from snapmart.llm.contamination import plain_words

COVERAGE = 0.9  # share of a template's words that a document has to have, in order
BATCH_BYTES = 8_000_000

# The usual header of source files under a GNU licence.
GNU_HEADER = """{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the
    Free Software Foundation; either version {} of the License, or (at your option) any later version"""

# Whole texts, usual notices and file headers, by licence. Several templates of a licence are named "<licence> <variant>".
TEMPLATES = {f"{path.name.removesuffix('.txt')} text": path.read_text("utf-8")
             for path in sorted(files("snapmart.llm").joinpath("licence_texts").iterdir(), key=lambda path: path.name)} | {
    "MIT notice": "Released under the MIT License",
    "MIT licensed": "Licensed under the MIT License",
    "MIT grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions""",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "GPL-2.0 notice": "licensed under the GNU General Public License, version 2",
    "GPL-3.0 notice": "licensed under the GNU General Public License, version 3",
    "ISC grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies""",
    "GPL-2.0 header": GNU_HEADER.format("This program", "General Public License", "2"),
    "GPL-3.0 header": GNU_HEADER.format("This program", "General Public License", "3"),
    "LGPL-2.1 header": GNU_HEADER.format("This library", "Lesser General Public License", "2.1"),
    "LGPL-3.0 header": GNU_HEADER.format("This program", "Lesser General Public License", "3"),
    "AGPL-3.0 header": GNU_HEADER.format("This program", "Affero General Public License", "3"),
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0 notice": "Licensed under CC BY-ND 4.0",
}


def rising(values: list[int]) -> list[int]:
    """Places of a longest strictly increasing subsequence."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        before[i] = at[pile - 1] if pile else -1
        if pile == len(tops):
            tops.append(v)
            at.append(i)
        else:
            tops[pile], at[pile] = v, i
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Pairs of places, rising in both, where the two have the same word.

    Equal words at either end of a gap match. Words that occur once in both
    sides of what remains are anchors; a longest rising run of them is kept, and
    the gaps between are aligned in the same way.
    """
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        mine, theirs = Counter(text[a:b]), Counter(template[c:d])
        place = {template[j]: j for j in range(c, d) if theirs[template[j]] == 1}
        once = [(i, place[text[i]]) for i in range(a, b) if mine[text[i]] == 1 and text[i] in place]
        anchors = [once[k] for k in rising([j for _, j in once])]
        for i, j in anchors:
            gaps.append((a, i, c, j))
            pairs.append((i, j))
            a, c = i + 1, j + 1
        if anchors:
            gaps.append((a, b, c, d))
    return sorted(pairs)


def enough_shared(text: list, template: list, starts: list[int], slack: int, least: int) -> list[int]:
    """Those of the rising ``starts`` around which the text shares ``least`` items with the template, in any order.

    The counts slide along the text, so the work grows with its length alone.
    """
    wanted, inside = Counter(template), Counter()
    shared = first = end = 0
    out = []
    for start in starts:
        for item in text[end : max(end, start + len(template) + slack)]:
            if item in wanted:
                inside[item] += 1
                shared += inside[item] <= wanted[item]
        end = min(len(text), max(end, start + len(template) + slack))
        for item in text[first : max(first, start - slack)]:
            if item in wanted:
                shared -= inside[item] <= wanted[item]
                inside[item] -= 1
        first = max(first, start - slack)
        if shared >= least:
            out.append(start)
    return out


class Scanner:
    """Templates with the words that point at them.

    Of each template, one more place has a key word than ``least``, the share of
    its words that a notice has to have, allows to be missing: every notice has one.
    """

    def __init__(self, templates: Mapping[str, str], least: float = COVERAGE):
        self.templates = {name: plain_words(text) for name, text in templates.items()}
        self.needed = {name: ceil(least * len(words) - 1e-9) for name, words in self.templates.items()}
        self.counts = {name: Counter(words) for name, words in self.templates.items()}
        spread = Counter(w for words in self.templates.values() for w in set(words))
        self.keys: dict[str, dict[bytes, list[int]]] = {}
        for name, words in self.templates.items():
            counts, keys = self.counts[name], self.keys.setdefault(name, {})
            rarest = sorted(range(len(words)), key=lambda i: (counts[words[i]], spread[words[i]], -len(words[i]), i))
            for i in rarest[: len(words) - self.needed[name] + 1]:
                keys.setdefault(words[i], []).append(i)

    def _has_words(self, name: str, counts: Mapping[bytes, int]) -> bool:
        """Whether a text with these word counts has enough of the template's words, in any order."""
        return sum(min(n, counts.get(w, 0)) for w, n in self.counts[name].items()) >= self.needed[name]

    def _places(self, name: str, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(words matched, first word, end) of the template's notices."""
        template, keys = self.templates[name], self.keys[name]
        slack = len(template) // 4 + 1
        starts: dict[int, list[int]] = {}  # where the template would start, by the places of key words
        for at, word in enumerate(words):
            for i in keys.get(word, ()):
                starts.setdefault(at - i, []).append(at)
        needed = self.needed[name]
        likely = enough_shared(words, template, sorted(starts), slack, needed)
        # Each word missing from the template parts two pairs of neighbours, each one put in between parts one.
        neighbours = 3 * needed - 2 * len(template) - 2 * slack - 1
        if likely and neighbours > 0:
            likely = enough_shared(list(pairwise(words)), list(pairwise(template)), likely, slack + 1, neighbours)
        done = bytearray(len(words))
        for start in sorted(likely, key=lambda k: (-len(starts[k]), k)):
            if all(done[at] for at in starts[start]):
                continue
            first = max(0, start - slack)
            pairs = align(words[first : start + len(template) + slack], template)
            if len(pairs) >= self.needed[name]:
                a, b = first + pairs[0][0], first + pairs[-1][0] + 1
                done[a:b] = b"\1" * (b - a)
                yield len(pairs), a, b

    def find(self, words: list[bytes]) -> list[tuple[str, float, int, int]]:
        """(template, coverage, first word, end) of each notice found, in order; of overlapping ones that with most words matched."""
        present = set(words)
        near = [name for name, keys in self.keys.items() if not present.isdisjoint(keys)]
        if not near:
            return []
        counts = Counter(words)
        found = [(n, n / len(self.templates[name]), -a, b, name) for name in near if self._has_words(name, counts)
                 for n, a, b in self._places(name, words)]
        kept: list[tuple[str, float, int, int]] = []
        taken = bytearray(len(words))
        for _, coverage, first, end, name in sorted(found, reverse=True):
            if not any(taken[-first:end]):
                taken[-first:end] = b"\1" * (end + first)
                kept.append((name, coverage, -first, end))
        return sorted(kept, key=lambda x: x[2])


FOUND = pa.list_(pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("first", pa.int64()), ("end", pa.int64())]))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Per document: id, n_words and ``found``, its licence notices as (licence, coverage, first, end) in order.

    Words are compared without case (A-Z) and punctuation. ``coverage`` is the
    share of the template's words that the document has in order, ``first`` and
    ``end`` bound the notice in words. The whole text is scanned, and a notice
    given several times is found each time. A NULL or empty text has none.
    Repeated rows are scanned alike; an empty table gives an empty result.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for batch in batches:
            for part in by_bytes(batch, "text", BATCH_BYTES):
                texts = [plain_words(t) for t in part.column("text").to_pylist()]
                found = [[{"licence": name.split(" ")[0], "coverage": c, "first": a, "end": b} for name, c, a, b in scanner.find(words)]
                         for words in texts]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(found, FOUND)],
                                                 ["id", "n_words", "found"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, found array<struct<licence: string, coverage: double, first: long, end: long>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
