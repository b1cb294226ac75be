import random
import re

import pytest

from clickframe.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def text_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    """Words, hit words and items of a text, by trying every window at every place."""
    found, hit, names = text_words(text), set(), set()
    for name, item in items:
        w = text_words(item)
        n = min(13, len(w))
        for window in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else ():
            for at in range(len(found) - n + 1):
                if tuple(found[at:at + n]) == window:
                    hit.update(range(at, at + n))
                    names |= {name} - {None}
    return len(found), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(found)


@pytest.fixture(scope="module")
def tables():
    """Texts made up for the test from few words, so that windows overlap, repeat and nearly match."""
    pick = random.Random(7)

    def text(n, words="a b C é 7".split()):
        return pick.choice([" ", ", ", "\n"]).join(pick.choices(words, k=n))

    items = [(f"i{i}", text(pick.choice([1, 3, 4, 5, 12, 13, 14, 30]), "a b c d e f g h é".split())) for i in range(40)]
    items += [("none", None), ("blank", "?!"), (None, "q r s"), ("i1", items[1][1]), ("loop", "z " * 20), ("twin", items[7][1])]
    docs = []
    for _ in range(80):
        parts = [text(pick.randrange(40))]
        for _ in range(pick.randrange(4)):
            w = text_words(pick.choice(items)[1])
            parts += [" ".join(w[pick.randrange(2):]).upper(), text(pick.randrange(60))]
        docs.append(" ".join(parts))
    docs += [None, "", "...", "z " * 50, "q r s", "x " * 4000 + "q r s", docs[0]]
    return list(enumerate(docs)) + [(0, docs[0]), (None, docs[1])], items


def test_hits_match_trying_every_window(spark, tables):
    docs, items = tables
    found = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id string, text string")).collect()
    expected = [(i, *brute_force(t, items)) for i, t in docs]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_only_contaminated_rows_go(spark, tables):
    docs, items = tables
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, digest string, n_hit int")
    kept = decontaminate.drop_contaminated(frame, spark.createDataFrame(items, "item_id string, text string"))
    assert kept.columns == frame.columns
    clean = [(i, t, "x", 1) for i, t in docs if not brute_force(t, items)[3]]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, clean))


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0][:3], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id string, text string")
    assert decontaminate.contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in decontaminate.contamination(docs, items.limit(0)).collect()] == [0, 0, 0]
