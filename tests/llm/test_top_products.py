import random

import numpy as np
import pytest

from clickframe.llm import top_products
from clickframe.llm.top_products import Node, cover_tree

SCHEMA = "id long, vector array<long>, query boolean, score string"


def brute_force(rows, k):
    kept = [(i, v, q) for i, v, q, _ in rows if i is not None and v is not None and None not in v]
    found = []
    for a, (query, v, is_query) in enumerate(kept):
        if is_query:
            scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for b, (i, w, _) in enumerate(kept) if a != b)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def clustered(pick, n, width=4):
    """Vectors made up for the test, around a few centres far apart, so that nodes have children and pairs are pruned."""
    centres = [[pick.randrange(-900, 900) for _ in range(width)] for _ in range(12)]
    return [[x + pick.randrange(-5, 6) for x in pick.choice(centres)] for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    vectors = clustered(pick, 1500) + [[7, 7, -7, 0]] * 700 + [None, [1, None], [], [5], [0] * 4, [1 << 26] * 4, [-1 << 26] * 4]
    pick.shuffle(vectors)
    rows = [(i, v, pick.random() < 0.1, "x") for i, v in enumerate(vectors)]
    return rows + [(None, [1] * 4, True, "x"), (5000, [2] * 4, None, "x"), (7, [3] * 4, True, "y"), (7, [3] * 4, True, "y")]


@pytest.mark.parametrize("k, small", [(5, 20), (1, 256), (3, 256)])
def test_results_match_comparing_every_pair(spark, rows, k, small, monkeypatch):
    monkeypatch.setattr(top_products, "SMALL", small)
    found = top_products.top_products(spark.createDataFrame(rows, SCHEMA), k)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, k)


def test_few_or_no_rows(spark):
    for rows in ([], [(1, [1, 2], True, "x")], [(1, [1], True, "x"), (2, [3], False, "x")], [(1, None, True, "x")]):
        found = top_products.top_products(spark.createDataFrame(rows, SCHEMA))
        assert [tuple(r) for r in found.collect()] == brute_force(rows, 5)


def test_bounds_hold_and_children_cover_their_node():
    vectors = np.array(clustered(random.Random(2), 3000))
    tree, others = cover_tree(vectors), cover_tree(vectors[::7] * -1 + 3)
    assert tree.children
    nodes = [tree]

    def check(node: Node):
        assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        nodes.extend(node.children)
        for child in node.children:
            assert child.radius <= node.radius / 2
            if child.children:
                check(child)

    check(tree)
    for node in nodes:
        for other in [others, *others.children]:
            products = vectors[node.rows] @ (vectors[::7] * -1 + 3)[other.rows].T
            assert products.max() <= node.bound(other)
