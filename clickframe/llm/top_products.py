"""Find the vectors with the largest inner products with each of many queries, exactly, by a search in two cover trees.

Queries and candidates hang in one tree.  Its top, a few vectors that lie apart, deals all vectors out to parts of near ones.
Within a part, a node holds vectors within some distance (its radius) of its centre, and its children cover it with
half the radius.  A product of vectors from two nodes is bounded by the product of the centres and the radii.
So whole pairs of nodes are passed over when that bound is below the worst of the k-th scores known for the group
of queries.  First scores come from the queries' own part; then each group of queries visits every part.

Where vectors are spread evenly in many dimensions no few balls of half the radius cover a node.  It then stays
whole, and its products are computed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import shuffle_partitions, stored
from clickframe.llm.vectors import EXACT, matrix
from clickframe.operators.ordered import top_per_group

K = 5
# Vectors that the top of the tree is chosen from, and how many are chosen.
SAMPLE = 2_048
TOP = 64
# Vectors of a part, about.
PART = 131_072
MOST_CHILDREN = 16
SMALL = 256
# Candidates whose products with a group of queries are held at a time.
MULTIPLIED = 4_096
# Below every score.
NONE = -(1 << 62)
BLOCKS = "part int, queries boolean, rows binary, ids binary, vectors binary, known binary"


def distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - centre).astype(float) ** 2).sum(axis=1))


def spread(vectors: np.ndarray, most: int, near: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``most`` vectors that lie apart, each the farthest from those before it, until all others are ``near`` one.

    Returns their places, and of every vector the number of the closest one and the distance to it.
    """
    chosen, closest = [0], np.zeros(len(vectors), np.int64)
    away = distances(vectors, vectors[0])
    while len(chosen) < most and away.max() > near:
        chosen.append(int(away.argmax()))
        new = distances(vectors, vectors[chosen[-1]])
        closest[new < away] = len(chosen) - 1
        away = np.minimum(away, new)
    return np.array(chosen), closest, away


class Node:
    """Vectors within ``radius`` of ``centre``; ``rows`` are their places in the whole table."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray, away: np.ndarray):
        self.rows, self.radius, self.children = rows, float(away.max()), []
        self.centre = centre.astype(float)
        self.norm = float(np.linalg.norm(self.centre))
        if len(rows) > SMALL and self.radius > 0:
            own = vectors[rows]
            chosen, closest, away = spread(own, MOST_CHILDREN, self.radius / 2)
            if away.max() <= self.radius / 2:
                self.children = [Node(vectors, rows[closest == i], own[c], away[closest == i]) for i, c in enumerate(chosen)]

    def bound(self, other: Node) -> float:
        """No product of vectors of the two nodes is larger."""
        most = (self.centre @ other.centre + self.norm * other.radius + other.norm * self.radius + self.radius * other.radius)
        return most + 1e-9 * (self.norm + self.radius) * (other.norm + other.radius)  # for rounding


def cover_tree(vectors: np.ndarray) -> Node:
    return Node(vectors, np.arange(len(vectors)), vectors[0], distances(vectors, vectors[0]))


class Search:
    """The k best candidates of each query among those of the parts that it has met."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, known: np.ndarray, k: int):
        self.rows, self.vectors, self.k = rows, vectors, k
        self.known = known  # k-th scores; more than k candidates may reach one
        self.scores = np.full((len(rows), k), NONE)
        self.ids = np.zeros((len(rows), k), np.int64)
        self.tree = cover_tree(vectors)

    def visit(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, tree: Node) -> None:
        """Meet the candidates of one part."""
        size = max(float(np.abs(x).max(initial=1)) for x in (vectors, self.vectors))
        kind = float if size * size * vectors.shape[1] < EXACT else np.int64
        candidates, queries = vectors.astype(kind), self.vectors.astype(kind)
        pairs = [(self.tree, tree)]
        while pairs:
            group, node = pairs.pop()
            if group.bound(node) < self.known[group.rows].min():
                continue
            if group.children or node.children:
                nearest_last = [(a.bound(b), i, a, b) for i, (a, b) in enumerate(
                    (a, b) for a in group.children or [group] for b in node.children or [node])]
                pairs += [(a, b) for *_, a, b in sorted(nearest_last, key=lambda p: p[:2])]
                continue
            for at in range(0, len(node.rows), MULTIPLIED):
                met = node.rows[at:at + MULTIPLIED]
                scores = (queries[group.rows] @ candidates[met].T).astype(np.int64)
                scores[self.rows[group.rows][:, None] == rows[met]] = NONE
                self._take(group.rows, ids[met], scores)

    def _take(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = min(self.k, scores.shape[1])
        enough = np.maximum(np.partition(scores, -k, axis=1)[:, -k], self.known[queries])
        query, candidate = np.nonzero((scores >= enough[:, None]) & (scores > NONE))
        if not len(query):
            return
        met = np.unique(query)
        all_queries = np.concatenate([query, np.repeat(met, self.k)])
        all_scores = np.concatenate([scores[query, candidate], self.scores[queries[met]].ravel()])
        all_ids = np.concatenate([ids[candidate], self.ids[queries[met]].ravel()])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        first = np.searchsorted(all_queries[order], met)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[queries[met]], self.ids[queries[met]] = all_scores[best], all_ids[best]
        self.known[queries[met]] = np.maximum(self.known[queries[met]], all_scores[best][:, -1])


def _blocks(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Candidates of one part, and its queries with the k-th scores that they reach there."""
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    part, row, ids, query = (table.column(c).to_numpy() for c in ("part", "row", "id", "query"))
    vectors = np.concatenate([matrix(c, width) for c in table.column("vector").chunks])

    def block(kept, is_query: bool, known: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([int(part[0])], pa.int32()), pa.array([is_query]), *[pa.array([x.tobytes()], pa.binary()) for x in (
                row[kept], ids[kept], vectors[kept], known)]], ["part", "queries", "rows", "ids", "vectors", "known"])

    for at in range(0, len(row), MULTIPLIED):
        yield block(slice(at, at + MULTIPLIED), False, np.empty(0, np.int64))
    if query.any():
        search = Search(row[query], vectors[query], np.full(query.sum(), NONE), k)
        search.visit(row, ids, vectors, cover_tree(vectors))
        yield block(query, True, search.known)


def _visits(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Best candidates of each part for each group of queries, from blocks sorted by part, candidates first."""
    part, blocks, tree = None, [], None
    for batch in batches:
        for block in batch.to_pylist():
            rows, ids, known = (np.frombuffer(block[c], np.int64) for c in ("rows", "ids", "known"))
            vectors = np.frombuffer(block["vectors"], np.int64).reshape(len(rows), width)
            if not block["queries"]:
                if part != block["part"]:
                    part, blocks = block["part"], []
                blocks.append((rows, ids, vectors))
                tree = None
                continue
            if part != block["part"]:  # a part without candidates
                continue
            if tree is None:
                blocks = [tuple(map(np.concatenate, zip(*blocks)))]
                tree = cover_tree(blocks[0][2])
            search = Search(rows, vectors, known.copy(), k)
            search.visit(*blocks[0], tree)
            query, place = np.nonzero(search.scores > NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rows[query], ids[query], search.scores[query, place], search.ids[query, place])],
                ["row", "query_id", "score", "id"])


def top_products(vectors: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, all if there are fewer.

    ``vectors`` has ``id bigint``, ``vector array<bigint>`` and ``query boolean``.  Every row is a candidate for all
    queries but itself.  Ties go to the smaller id.  Vectors that are null or hold a null, and rows with a null id, take no part;
    a shorter vector counts as filled up with zeros.  Rows that repeat are candidates each, and queries each, with the
    same ``query_id``.  Other columns are ignored.

    Columns: ``query_id``, ``rank`` (from 1), ``id``, ``score``.
    """
    usable = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.select("id", "vector", F.coalesce("query", F.lit(False)).alias("query")).filter(usable)
    n, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 1)
    sample = vectors.select("vector").orderBy(F.xxhash64("vector", "id")).limit(SAMPLE).toArrow().column(0)
    sample = np.concatenate([matrix(c, width) for c in sample.chunks]) if n else np.zeros((1, width), np.int64)
    top = sample[spread(sample, TOP)[0]].astype(float)

    def place(batches):
        for batch in batches:
            rows = matrix(batch.column(1), width)
            closest = ((top ** 2).sum(axis=1) - 2 * rows @ top.T).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(closest, pa.int32())], [*batch.schema.names, "branch"])

    columns = "id bigint, vector array<bigint>, query boolean"
    parts = max(shuffle_partitions(vectors.sparkSession), -(-n // PART))
    # A branch that holds much of all rows is cut into several parts.
    placed = (vectors.mapInArrow(place, f"{columns}, branch int").withColumn("row", F.monotonically_increasing_id())
              .repartitionByRange(parts, "branch", "row").withColumn("part", F.spark_partition_id()))
    blocks = stored(placed.mapInArrow(lambda batches: _blocks(batches, width, k), BLOCKS), "vector_blocks")

    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    groups = blocks.filter("queries").withColumn("part", every)
    visits = (blocks.filter("NOT queries").unionByName(groups).repartition(parts, "part").sortWithinPartitions("part", "queries")
              .mapInArrow(lambda batches: _visits(batches, width, k), "row bigint, query_id bigint, score bigint, id bigint"))
    return top_per_group(visits, ["row"], [F.desc("score"), F.col("id")], k).select("query_id", "rank", "id", "score")
