import random
from bisect import bisect_left, insort

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickframe.llm import packing

# Parts of texts made up for the test: letters in several scripts, marks, odd white space and special tokens.
PARTS = ["word", "Word", "it's", "'LL", "x.", "a,b", "...", "12345", "é", "é", "́", "É", "straße", "İ", "ﬁ", "你好", "नमस्ते",
         " ", "​", " ", "\x1c", "\x85", "\0", "🙂", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "ı", "ǅ",
         " ", " ", " ", "\n", "\t", "\r\n", "don't.", "Å", "Å", "가", "가", "_", "a_b", "C++", "١٢"]


def test_ids_are_those_of_the_whole_text(spark):
    pick = random.Random(1)
    texts = ["".join(pick.choices(PARTS, k=pick.randrange(30))) for _ in range(3000)] + [None, "", "a " * 9000]
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = found.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length == len(r.ids) // 4 <= packing.SEQUENCE_TOKENS
        ids += np.frombuffer(r.ids, "<u4").tolist()
    whole = Tokenizer.from_file(packing.default_vocabulary())
    wrong = [t for i, t in enumerate(texts) if found[i] != whole.encode(t or "", add_special_tokens=False).ids + [1]]
    assert wrong == []


def sequences_of_best_fit(lengths, capacity):
    """Number of sequences when every piece is placed on its own, longest first, where it fits tightest."""
    left = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(left, length)
        insort(left, (left.pop(at) if at < len(left) else capacity) - length)
    return len(left)


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_as_many_sequences_as_placing_one_by_one(seed):
    pick = random.Random(seed)
    capacity = pick.choice([7, 64, 100, 4096])
    lengths = [min(capacity, 1 + int(pick.paretovariate(0.6))) for _ in range(2000)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.best_fit_plan(counts, capacity)
    used = {}
    for length, number, first, each, offset in plan.tolist():
        later = [r[1] for r in plan.tolist() if r[0] == length and r[1] > number]
        for nth in range(min(later, default=counts[length]) - number):
            used.setdefault(first + nth // each, []).append((offset + nth % each * length, length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(used) == sequences_of_best_fit(lengths, capacity)


def test_equal_rows_get_places_of_their_own(spark):
    docs = spark.createDataFrame([(1, "same text")] * 5 + [(None, None), (None, "")], "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs), 8).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 7
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0
