import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickframe.llm import centroids
from clickframe.llm.vectors import whole_numbers

SCHEMA = "id long, vector array<long>, cluster string"


def brute_force(rows, width, k, rounds):
    kept = [(i, v) for i, v, _ in rows if i is not None and v is not None and len(v) == width]
    middle = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), c in zip(kept, own) if c == number] for number in range(len(middle))]
        middle = [[sum(x) // len(g) for x in zip(*g)] if g else m for m, g in zip(middle, groups)]
    found = [(i, *nearest(v)) for i, v in kept]
    return sorted((i, c, d, sum(e for _, e, b in found if b == c), sum(e for _, e, _ in found),
                   hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest()) for i, d, c in found)


@pytest.fixture(scope="module")
def rows():
    """Vectors made up for the test, a third of them equal, with odd ones between them."""
    pick = random.Random(4)
    vectors = [[pick.randrange(-9, 9) for _ in range(5)] for _ in range(300)] + [[3, -1, 0, 2, 7]] * 150
    vectors += [None, [], [1, 2], [0] * 6, [1 << 26] * 5, [-1 << 26] * 5]
    pick.shuffle(vectors)
    return [(i, v, "x") for i, v in enumerate(vectors)] + [(None, [1] * 5, "x"), (3, [2] * 5, "y"), (3, [2] * 5, "y")]


@pytest.mark.parametrize("pack, k", [(centroids.PACK, 7), (50, 7), (50, 600)])
def test_clusters_match_comparing_whole_vectors(spark, rows, pack, k, monkeypatch):
    monkeypatch.setattr(centroids, "PACK", pack)
    found = centroids.cluster(spark.createDataFrame(rows, SCHEMA), 5, k, 3)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 5, k, 3)


def test_no_vectors_give_no_rows(spark):
    assert centroids.cluster(spark.createDataFrame([(1, None, "x")], SCHEMA), 5).count() == 0


def test_whole_numbers_are_rounded_down_and_need_finite_components(spark):
    rows = [([0.5, -0.001],), ([1e300, -1e300],), ([float("nan")],), ([float("inf")],), ([1.0, None],), ([],), (None,)]
    found = spark.createDataFrame(rows, "v array<double>").select(whole_numbers(F.col("v"), 256)).collect()
    assert [r[0] for r in found] == [[128, -1], [1 << 26, -1 << 26], None, None, None, [], None]
