"""Find licence notices and licence texts inside documents by patience alignment.

A template is aligned with a stretch of text by anchoring on words that occur once in each, in
the longest run that keeps their order, and aligning the gaps between anchors the same way.  A
notice is found where the aligned words cover enough of the template, among them all that name
the licence and its version.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import words

LEAST_COVERAGE = 0.8
# Templates of more words than this are whole texts, whose words repeat.
LONG = 100

# Words that make another licence of a name when they stand inside it, as numbers do.
NAMING = frozenset(b"affero apache bsd cc general gnu isc lesser library mit mozilla nc nd sa".split())

# Names by which short notices call a licence.  Words in braces tell it from others.
NAMES = {
    "AGPL-3.0": "the {GNU Affero General Public} License, version {3}",
    "Apache-2.0": "the {Apache} License, Version {2}.0",
    "BSD-2-Clause": "the {BSD 2-Clause} License",
    "BSD-3-Clause": "the {BSD 3-Clause} License",
    **{f"CC-{kind}-{version}": f"{{CC {kind} {version}}}" for version in ("2.0", "3.0", "4.0")
       for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")},
    "GPL-2.0": "the {GNU General Public} License, version {2}",
    "GPL-3.0": "the {GNU General Public} License, version {3}",
    "ISC": "the {ISC} License",
    "LGPL-2.1": "the {GNU Lesser General Public} License, version {2.1}",
    "LGPL-3.0": "the {GNU Lesser General Public} License, version {3}",
    "MIT": "the {MIT} License",
    "MPL-2.0": "the {Mozilla Public} License, version {2}.0",
}

# The notice that the GNU licences ask for at the start of each file.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{{GNU {name}}} License as published by the Free Software Foundation, either version {{{version}}} of the License, or
(at your option) any later version.  This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""

TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    **{name: f"Licensed under {called}." for name, called in NAMES.items()},
    **{f"{name}-header": GNU_HEADER.format(name=called, version=version) for name, called, version in (
        ("AGPL-3.0", "Affero General Public", "3"), ("GPL-2.0", "General Public", "2"),
        ("GPL-3.0", "General Public", "3"), ("LGPL-2.0", "Library General Public", "2"),
        ("LGPL-2.1", "Lesser General Public", "2.1"), ("LGPL-3.0", "Lesser General Public", "3"))},
    "Apache-2.0-header": "Licensed under the {Apache} License, Version {2}.0 (the \"License\"); you may not use this file "
                         "except in compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the {Mozilla Public} License, v. {2}.0. If a copy "
                      "of the MPL was not distributed with this file, You can obtain one at",
    # Opening words alone, for texts that were cut or edited after them.
    "BSD-opening": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                   "provided that the following conditions are met",
    "MIT-opening": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                   "associated documentation files, to deal in the Software without restriction",
    # Whole licences, as published.
    **{f"{path.stem}-text": path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))},
}


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of pairs, sorted by their first number, whose second numbers increase."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int | None] = []
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(ends[pile - 1] if pile else None)
        tops[pile:pile + 1] = [value]
        ends[pile:pile + 1] = [i]
    chain, i = [], ends[-1] if ends else None
    while i is not None:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(a: list[bytes], b: list[bytes], at_a: int = 0, at_b: int = 0) -> list[tuple[int, int]]:
    """Positions of words matched in both lists, in order."""
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    found = [(at_a + i, at_b + i) for i in range(head)]
    a, b, at_a, at_b = a[head:], b[head:], at_a + head, at_b + head
    same = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    tail = [(at_a + len(a) - i, at_b + len(b) - i) for i in range(1, same + 1)]
    a, b = a[:len(a) - same], b[:len(b) - same]
    once_a, once_b = Counter(a), Counter(b)
    place = {w: i for i, w in enumerate(b) if once_b[w] == 1}
    anchors = _increasing([(i, place[w]) for i, w in enumerate(a) if once_a[w] == 1 and w in place])
    last_a = last_b = -1
    for i, j in [*anchors, (len(a), len(b))] if anchors else []:
        found += align(a[last_a + 1:i], b[last_b + 1:j], at_a + last_a + 1, at_b + last_b + 1)
        if i < len(a):
            found.append((at_a + i, at_b + j))
        last_a, last_b = i, j
    return found + tail[::-1]


class Template:
    """A licence text with the words to look for first.

    A stretch that covers enough of the template lacks at most ``spare`` of its words, so it holds
    one of any ``spare + 1`` of them; long words are taken, as they are rare.  Words in braces have
    to be there, with no other licence's words or numbers next to them.
    """

    def __init__(self, name: str, text: str, least: float):
        self.name, self.words, self.least = name, words(text.encode()), least
        self.naming, at = set(), 0
        for i, part in enumerate(re.split("[{}]", text)):
            size = len(words(part.encode()))
            self.naming.update(range(at, at + size) if i % 2 else ())
            at += size
        spare = int(len(self.words) * (1 - least) + 1e-9)
        chosen = sorted(range(len(self.words)), key=lambda i: (-len(self.words[i]), i))[:spare + 1]
        self.seeds = {}
        for i in chosen:
            self.seeds.setdefault(self.words[i], []).append(i)

    def named(self, pairs: list[tuple[int, int]], text: list[bytes]) -> bool:
        """Whether the matched words name this licence and no other; ``text`` goes on after the match."""
        if not self.naming <= {i for i, _ in pairs}:
            return False
        # Where the template's end is missing, the next word of the text may belong to the name.
        after = [(len(self.words), pairs[-1][1] + 2)] if pairs and pairs[-1][0] < len(self.words) - 1 else []
        # Longer numbers are years.
        return not any(word in NAMING or word.isdigit() and len(word) < 4
                       for (i, at), (j, to) in zip(pairs, pairs[1:] + after)
                       if i in self.naming or j in self.naming for word in text[at + 1:to])

    def find(self, text: list[bytes], places: dict[bytes, list[int]]) -> Iterator[tuple[float, int, int]]:
        """Coverage, first and last word of each stretch of ``text`` that covers the template."""
        size, slack = len(self.words), len(self.words) // 4 + 2
        needed = self.least * size - 1e-9
        if len(text) < needed or self.seeds.keys().isdisjoint(places):
            return
        if size > LONG:
            held = Counter(text)
            if sum(min(n, held[word]) for word, n in Counter(self.words).items()) < needed:
                return
        starts = Counter(at - i for seed, shifts in self.seeds.items() for at in places.get(seed, ()) for i in shifts)
        # Starts this close see the same stretch of a long template; the one that most words speak for is tried.
        near, tried = slack // 4 if size > LONG else 0, set()
        for start in sorted(starts, key=lambda x: (-starts[x], x)):
            if start in tried or min(len(text), start + size + slack) - max(0, start - slack) < needed:
                continue
            tried.update(range(start - near, start + near + 1))
            # The exact stretch first: a wider one may hold parts of equal neighbours, which hide the anchors.
            best, first = [], 0
            for begin, end in ((start, start + size), (start, start + size + slack), (start - slack, start + size + slack)):
                begin = max(0, begin)
                pairs = align(self.words, text[begin:max(0, end)])
                if len(pairs) > len(best) and self.named(pairs, text[begin:max(0, end) + 1]):
                    best, first = pairs, begin
                if len(best) == size:
                    break
            if best and len(best) >= needed:
                if size > LONG:
                    # Places that fewer words speak for, inside this match, would only find parts of it.
                    tried.update(range(first + best[0][1] - slack // 2, first + best[-1][1] - slack))
                yield len(best) / size, first + best[0][1], first + best[-1][1]


def seed_words(templates: list[Template]) -> set[bytes]:
    return {seed for t in templates for seed in t.seeds}


def scan_text(text: bytes | None, templates: list[Template],
              seeds: set[bytes] | None = None) -> list[tuple[str, float, int, int]]:
    """Licence, coverage, first and last word of every notice; of overlapping ones the longest match stays.

    ``seeds`` are the templates' ``seed_words``, which callers with many texts gather once.
    """
    text_words = words(text)
    seeds = seed_words(templates) if seeds is None else seeds
    places: dict[bytes, list[int]] = {}
    for at, word in enumerate(text_words):
        if word in seeds:
            places.setdefault(word, []).append(at)
    if not places:
        return []
    found = [(coverage * len(t.words), coverage, t.name, first, last)
             for t in templates for coverage, first, last in t.find(text_words, places)]
    # By number of matched words, then coverage: a short template inside a longer match is dropped.
    taken, kept = set(), []
    for _, coverage, name, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[3], x[2])):
        if taken.isdisjoint(range(first, last + 1)):
            taken.update(range(first, last + 1))
            kept.append((name, coverage, first, last))
    return sorted(kept, key=lambda x: x[2])


def scan(docs: DataFrame, templates: dict[str, str] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """One row per licence notice in ``docs`` (``doc_id, text``).

    Returns ``doc_id, license, coverage, first_word, last_word, notice``: the share of the
    template's words found in order, the numbers (from 0) of the first and last of them in the
    document, and the document's words between them.  Null and wordless texts have no notices;
    repeated documents and repeated notices each get their own rows.
    """
    chosen = [Template(name, text, least) for name, text in (TEMPLATES if templates is None else templates).items()]
    seeds = seed_words(chosen)
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                if notices := scan_text(text, chosen, seeds):
                    text_words = words(text)
                    rows += [i] * len(notices)
                    out += [(*n, b" ".join(text_words[n[2]:n[3] + 1]).decode()) for n in notices]
            columns = list(zip(*out)) or [[]] * 5
            types = (pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["doc_id", "license", "coverage", "first_word", "last_word", "notice"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        apply, f"doc_id {doc_id}, license string, coverage double, first_word int, last_word int, notice string")
