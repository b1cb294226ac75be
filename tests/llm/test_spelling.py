import random
import re
from collections import Counter

import pytest

from clickframe.llm import spelling


def differ_by_one(a, b):
    """Whether one code point inserted, deleted or replaced turns ``a`` into ``b``, by trying every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts):
    counts = Counter("".join(c.lower() if c < "\x80" else c for c in run)
                     for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    rows = {}
    for w, n in counts.items():
        near = sorted((-counts[x], x) for x in counts if differ_by_one(w, x))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[w] = (w, form, n, len(near), form and counts[form])

    def root(w):
        return root(rows[w][1]) if rows[w][1] else w

    return sorted((w, form, root(w), n, n_near, form_n) for w, form, n, n_near, form_n in rows.values())


@pytest.fixture(scope="module")
def texts():
    """Words made up for the test: of few letters, so that many are near each other, with odd texts between them."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abÉé", k=pick.randrange(4, 9))) for _ in range(900)]
    texts = [" ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(900)], k=60)) for _ in range(400)]
    return texts + [None, "", "12 34", "Harbour HARBOUR harbour harbor-harbor,harbor " * 3, "x" * 30_000, "longword9longword_longword"]


@pytest.mark.parametrize("part", [spelling.INDEXED, 3])
def test_variants_match_comparing_every_pair(spark, texts, part, monkeypatch):
    monkeypatch.setattr(spelling, "INDEXED", part)
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = sorted((tuple(r) for r in spelling.variants(docs).collect()), key=lambda r: r[0])
    assert found == brute_force(texts)
    assert any(root != form for _, form, root, *_ in found if form)


def test_no_words_give_no_rows(spark):
    for rows in ([], [(None,)], [("",)], [("one two six",)]):
        assert spelling.variants(spark.createDataFrame(rows, "text string")).count() == 0
