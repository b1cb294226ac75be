"""Language identification, toxicity and licence notices: small exact cases and accuracy on held-out documents."""

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest

from clickframe.llm import jobs, language_id, license_scan, toxicity
from clickframe.sources.tables import read_table


def cuts(word):
    """Every way to cut a word into pieces."""
    for marks in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, m in enumerate(marks) if m] + [len(word)]
        yield [word[a:b] for a, b in zip([0, *ends], ends)]


def test_forward_sums_and_expected_pieces_cover_all_cuts():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"bb"]
    model = language_id.PieceModel(pieces, ["x", "y"], np.array([[.3, .1], [.2, .2], [.1, .3], [.2, .2], [.1, .1], [.1, .1]]))
    word, forward = b"ababba", model.forward()
    for language in (0, 1):
        ways = [(math.prod(model.table[p][language] for p in cut), cut) for cut in cuts(word) if all(p in model.table for p in cut)]
        total = sum(p for p, _ in ways)
        assert forward[word][language] == pytest.approx(total)
        expected, found = Counter(), Counter()
        for p, cut in ways:
            for piece in cut:
                expected[piece] += 3 * p / total
        model.expected_pieces(word, language, 3, forward, found)
        assert found == pytest.approx(expected)


def test_languages_of_held_out_documents(spark, medium):
    lang = {r.doc_id: r.lang for r in read_table(spark, medium, "documents").filter("lang IS NOT NULL").collect()}
    rows = [r for r in jobs.document_languages(spark, medium).collect() if r.held_out and r.doc_id in lang]
    assert sum(r.lang_pred == lang[r.doc_id] for r in rows) > 0.95 * len(rows)


def test_texts_without_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "de"),
                                  (4, "12 !?", "en"), (5, "", None), (6, "und der Hund " * 9000, None), (7, "x" * 5000, None)],
                                 "doc_id long, text string, lang string")
    pieces = language_id.read_pieces()
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.fit(docs, pieces)).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.fit(docs.limit(0), pieces)
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, data_root):
    large = os.path.join(data_root, "sf0.1")  # the smaller tables hold out only a handful of toxic documents
    toxic = {r.doc_id: r.toxic for r in read_table(spark, large, "labels").filter("toxic IS NOT NULL").collect()}
    rows = [r for r in jobs.toxicity_scores(spark, large).collect() if r.held_out and r.doc_id in toxic]
    assert sum(r.predicted == toxic[r.doc_id] for r in rows) > 0.95 * len(rows)
    hits = [r for r in rows if toxic[r.doc_id]]
    assert sum(r.predicted for r in hits) > 0.8 * len(hits)


def test_offending_sentence_is_located(spark):
    # Sentences made up for the test; "vile" stands for an offensive word.
    good = ["The cat sat down. It was warm.", "We went home! Then it rained.", "A quiet day. The shop was open."] * 20
    model = toxicity.fit([t.encode() for t in good + [f"{t} You are vile. Bye." for t in good]], [0] * 60 + [1] * 60)
    docs = spark.createDataFrame([(1, "It was open. So vile you are! The day."), (2, "The cat sat."), (3, None), (4, " . ")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert [s.text for s in rows[1].offending] == ["So vile you are!"]
    assert rows[1].score > 0.5 > rows[2].score and rows[3].score == rows[4].score == 0


def test_longest_increasing_run_matches_trying_all():
    for order in itertools.permutations(range(6)):
        pairs = list(enumerate(order))
        best = max(len(s) for n in range(7) for s in itertools.combinations(order, n) if list(s) == sorted(s))
        found = license_scan._increasing(pairs)
        assert len(found) == best and found == sorted(found) and [b for _, b in found] == sorted(b for _, b in found)


def test_notices_are_found_whole_and_edited(spark):
    # Texts made up for the test.
    text = license_scan.TEMPLATES["MIT-text"]
    docs = [(1, f"Start. {text} End."), (2, text.replace("charge", "cost").replace("person", "new person")), (3, "permission is free"),
            (4, None), (5, ""), (6, "x " * 20_000 + "Released under the MIT License. " * 2), (7, "all rights reserved")]
    found = license_scan.scan(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "MIT-text"), (2, "MIT-text"), (6, "MIT"), (6, "MIT"), (7, "all-rights-reserved")]
    assert {r.coverage for r in found if r.doc_id == 1} == {1.0}


def notices(text):
    """Licences found in a text."""
    templates = [license_scan.Template(name, t, license_scan.LEAST_COVERAGE) for name, t in license_scan.TEMPLATES.items()]
    return [name for name, *_ in license_scan.scan_text(text.encode(), templates)]


@pytest.mark.parametrize("times", [1, 2, 3, 4, 9])
def test_each_of_equal_notices_in_a_row_is_found(times):
    assert notices("Released under the MIT License. " * times) == ["MIT"] * times
    assert notices("Released under the new MIT License. " * times) == ["MIT"] * times
    assert notices("All rights reserved. " * times) == ["all-rights-reserved"] * times


def test_a_notice_near_the_start_of_a_text_is_found():
    assert notices("License. Released under the MIT License.") == ["MIT"]
    assert notices("License\n\nLicense: Released under the MIT License.") == ["MIT"]


@pytest.mark.parametrize("text, other", [
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "GPL-3.0"),
    ("Licensed under CC BY 3.0.", "CC-BY-4.0"), ("Licensed under CC BY-ND 4.0.", "CC-BY-4.0"),
    ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-4.0"), ("Licensed under the Apache License, Version 1.1.", "Apache-2.0"),
    ("Released under the BSD License.", "MIT"), ("Released under the MIT-0 License.", "MIT")])
def test_a_notice_of_another_licence_or_version_is_not_mistaken(text, other):
    assert other not in notices(text)


GPL_HEADER = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details."""


def test_published_headers_are_found():
    assert notices(GPL_HEADER) == ["GPL-3.0-header"]
    assert notices(GPL_HEADER.replace("General", "Lesser General")) == ["LGPL-3.0-header"]
    assert notices(GPL_HEADER.replace("version 3", "version 2") * 3) == ["GPL-2.0-header"] * 3


@pytest.mark.parametrize("name", [name for name in license_scan.TEMPLATES if name.endswith("-text")])
def test_whole_licences_are_found_under_their_own_name(name):
    text = license_scan.TEMPLATES[name]
    assert notices(f"Some words before. {text} Some words after. {text}") == [name] * 2
    edited = " ".join(word for i, word in enumerate(text.split()) if i % 40 != 39)
    assert notices(f"Some words before. {edited}") == [name]


def test_copies_neither_crowd_out_nor_swell_the_training_texts(spark):
    # Texts made up for the test: each language has one text with many copies and 40 others.
    rows = [(f"{lang} copy", lang) for lang in "abcdefgh" for _ in range(5000)]
    rows += [(f"{lang} text {i}", lang) for lang in "abcdefgh" for i in range(40)] + [("!?", "a")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    drawn = Counter(r.lang for r in language_id.training_texts(labelled, 20).collect())
    assert set(drawn) == set("abcdefgh") and max(drawn.values()) <= 41 and 80 < sum(drawn.values()) < 240
    assert set(Counter(r.lang for r in language_id.training_texts(labelled, 1).collect())) == set("abcdefgh")
    assert language_id.training_texts(labelled, 1000).count() == 8 * 41


def test_long_words_are_summed_over_all_cuts(monkeypatch):
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"bb"]
    model = language_id.PieceModel(pieces, ["x", "y"], np.array([[.3, .1], [.2, .2], [.1, .3], [.2, .2], [.1, .1], [.1, .1]]))
    word, forward = b"ababbab" * 7, model.forward()
    sums = forward[word]
    name, score = language_id.Identifier(model)(word)
    assert name == "xy"[int(np.argmax(sums))] and score == pytest.approx(max(sums) / sum(sums), rel=1e-9)
    long, plain = Counter(), Counter()
    model.expected_pieces(word, 1, 3, forward, long)
    monkeypatch.setattr(language_id, "PLAIN_BYTES", 100)
    model.expected_pieces(word, 1, 3, forward, plain)
    assert long == pytest.approx(plain)
    assert language_id.Identifier(model)(b"ab" * 30 + b" " + b"ba" * 20)[1] <= 1
