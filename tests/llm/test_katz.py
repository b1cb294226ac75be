import math
import random
from collections import Counter
from pathlib import Path

import pytest

from clickframe.llm import jobs, katz
from clickframe.session import shared_dir

WORDS = [f"w{i}" for i in range(30)]


@pytest.fixture(scope="module")
def fitted(spark):
    """A model of texts made up for the test, some of them empty, null or repeated."""
    pick = random.Random(5)
    texts = [" ".join(pick.choices(WORDS, [1 / (i + 1) for i in range(30)], k=pick.randrange(60))) for _ in range(80)]
    texts += [None, "", texts[0], texts[0].upper()]
    return texts, katz.KatzModel(spark.createDataFrame([(t,) for t in texts], "text string"))


def scores(spark, model, texts):
    rows = katz.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    return [r for r in sorted(rows, key=lambda r: r.doc_id)]


def test_words_after_any_word_sum_to_one(spark, fitted):
    texts, model = fitted
    seen = sorted({w for t in texts for w in (t or "").lower().split()})
    for before in ["", seen[0], seen[-1], "new"]:
        known = {r.word: r.p for r in model.words.collect()}
        weight = {r.before: r.weight for r in model.contexts.collect()}
        pairs = {(r.before, r.word): r.p for r in model.pairs.collect()}
        h = katz.hashed([before.encode()], katz.word_hashes()).view("int64")[0]
        total = sum(pairs.get((h, w), weight.get(h, 1.0) * p) for w, p in known.items())
        assert total + weight.get(h, 1.0) * model.unknown == pytest.approx(1, abs=1e-9)


def test_scores_match_the_recursion(spark, fitted):
    texts, model = fitted
    counts = Counter(w for t in texts for w in katz.tokens(t.encode() if t else None))
    known = {r.word: r.p for r in model.words.collect()}
    weight = {r.before: r.weight for r in model.contexts.collect()}
    pairs = {(r.before, r.word): r.p for r in model.pairs.collect()}
    memo, total = katz.word_hashes(), sum(counts.values())
    samples = [*texts[:10], None, "", "w1 new W2 new new", "new"]
    for text, row in zip(samples, scores(spark, model, samples)):
        found = katz.tokens(text.encode() if text else None)
        hashes = katz.hashed([b"", *found], memo).view("int64").tolist()
        expected = sum(math.log10(pairs.get(p) or weight.get(p[0], 1.0) * known.get(p[1], model.unknown))
                       for p in zip(hashes, hashes[1:]))
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(w in counts for w in found), total)
        assert row.score == pytest.approx(expected) and row.base_score == pytest.approx(base)


def test_nothing_to_learn_or_to_score(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = katz.KatzModel(empty)
    assert katz.score(empty, model).count() == 0
    assert [r.score for r in scores(spark, model, ["a b", None])] == [0, 0]


def test_rare_pairs_take_few_bytes_and_all_blocks_and_ranges_count(spark, monkeypatch):
    """Texts made up for the test, in which nearly every pair of words is new."""
    pick = random.Random(3)
    rows = [(i, i % 7 != 2, " ".join(f"w{pick.randrange(3000)}" for _ in range(400))) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, learn boolean, text string").repartition(3, "doc_id")
    monkeypatch.setattr(katz, "RANGE_TOKENS", 50_000)
    folder = Path(shared_dir(spark).removeprefix("file:"), "clickframe")
    before = {f for f in folder.rglob("*.parquet")}
    found = {r.doc_id: r for r in katz.KatzModel(docs, docs["learn"], ("doc_id",)).scores().collect()}
    assert sum(f.stat().st_size for f in folder.rglob("*.parquet") if f not in before) < 10 * 401 * len(rows)
    for row in katz.score(docs, katz.KatzModel(docs.filter("learn"))).collect():
        same = found.pop(row.doc_id)
        assert same[:4] == row[:4] and same.score == pytest.approx(row.score) and same.base_score == pytest.approx(row.base_score)
    assert not found


def test_held_out_documents_score_above_single_words(spark, medium):
    rows = [r for r in jobs.text_probabilities(spark, medium).collect() if r.held_out]
    assert sum(r.score for r in rows) > 0.97 * sum(r.base_score for r in rows)
