import random
from collections import defaultdict

import pytest

from clickframe.llm import near_copies
from clickframe.llm.text import words


def brute_force(rows, similarity=0.8):
    """Links and groups of ``(doc_id, text)`` rows by comparing every pair."""
    sets = []
    for _, text in rows:
        w = words(text.encode() if text is not None else None)
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    links, root = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and len(a & b) >= similarity * len(a | b) - 1e-9:
                links[i] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    names = defaultdict(list)
    for (doc_id, _), r in zip(rows, root):
        names[r].append(doc_id)
    return sorted((doc_id, min(names[r]), n) for (doc_id, _), r, n in zip(rows, root, links))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: a chain of ever more edited copies, unrelated ones, repeated and odd rows."""
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    text, texts = [pick.choice(vocabulary) for _ in range(300)], []
    for _ in range(40):
        texts.append(" ".join(text))
        text = list(text)
        text[pick.randrange(300)] = pick.choice(vocabulary)
    texts += [" ".join(pick.choice(vocabulary) for _ in range(n)) for n in (1, 3, 5, 80, 3000)]
    texts += [texts[0], texts[0].upper(), "", None, "!!", "one two", "One, two!"]
    pick.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [512, 7])
def test_groups_and_links_match_comparing_every_pair(spark, rows, block, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_NODES", block)
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.select("doc_id", "class_id", "links").collect()) == brute_force(rows)


def test_one_of_each_group_stays_with_its_columns(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, node int")
    kept = near_copies.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({name for _, name, _ in brute_force(rows)})


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_copies.near_copies(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, None), (None, "other words")]
    kept = near_copies.keep_one(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, [r for r in spark.createDataFrame(rows[1:], schema).collect()]))


def test_band_shape_reaches_its_recall():
    bands, rows = near_copies.band_shape()
    assert 1 - (1 - near_copies.SIMILARITY ** rows) ** bands >= near_copies.RECALL
