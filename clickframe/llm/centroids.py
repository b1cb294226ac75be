"""Cluster vectors of whole numbers around centroids, with exact arithmetic.

Dimensions are cut into blocks, and the parts of the vectors that lie in a block are replaced by codes of a
dictionary of its distinct parts.  That loses nothing and is done once.  In every round the distance of
each dictionary entry to each centroid is computed once, and a vector's distance is the sum over its codes.
Dictionaries belong to packs of vectors, so their size is bounded and no task needs those of another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import stored
from clickframe.llm.vectors import matrix

CENTROIDS = 40
ROUNDS = 5
BLOCK = 2
PACK = 16_384
PACKED = "ids array<bigint>, blocks array<struct<entries: binary, codes: binary>>"


def _encode(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Packs of vectors as a dictionary and codes for each block."""
    def packed(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        vectors, blocks = matrix(table.column(1).chunk(0), width), []
        for start in range(0, width, BLOCK):
            entries, codes = np.unique(vectors[:, start:start + BLOCK], axis=0, return_inverse=True)
            blocks.append({"entries": entries.tobytes(), "codes": codes.astype(np.int32).tobytes()})
        kind = pa.struct([("entries", pa.binary()), ("codes", pa.binary())])
        return pa.RecordBatch.from_arrays([pa.array([table.column(0).to_pylist()], pa.list_(pa.int64())),
                                           pa.array([blocks], pa.list_(kind))], ["ids", "blocks"])

    waiting, n = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, PACK):
            part = batch.slice(start, PACK)
            if n + part.num_rows > PACK:
                yield packed(waiting)
                waiting, n = [], 0
            waiting.append(part)
            n += part.num_rows
    if n:
        yield packed(waiting)


class Pack:
    """Vectors of one pack, by their codes."""

    def __init__(self, blocks: list[dict], width: int):
        widths = [min(BLOCK, width - start) for start in range(0, width, BLOCK)]
        self.entries = [np.frombuffer(b["entries"], np.int64).reshape(-1, w) for b, w in zip(blocks, widths)]
        self.codes = [np.frombuffer(b["codes"], np.int32) for b in blocks]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to each vector's nearest centroid; ties go to the smaller number."""
        total, start = np.zeros((len(self.codes[0]), len(centroids)), np.int64), 0
        for entries, codes in zip(self.entries, self.codes):
            part = centroids[:, start:start + entries.shape[1]]
            total += sum((entries[:, i, None] - part[:, i]) ** 2 for i in range(entries.shape[1]))[codes]
            start += entries.shape[1]
        return total.argmin(axis=1), total.min(axis=1)

    def sums(self, numbers: np.ndarray, k: int) -> np.ndarray:
        """Sum of the vectors of each centroid.  Doubles hold the sums of one pack exactly."""
        chosen = (numbers == np.arange(k)[:, None]).astype(float)
        return np.hstack([chosen @ entries[codes] for entries, codes in zip(self.entries, self.codes)]).astype(np.int64)


def _totals(packs: DataFrame, centroids: np.ndarray) -> list:
    """Per non-empty cluster, its number of vectors and the sum of each component."""
    k, width = centroids.shape

    def sums(batches):
        for batch in batches:
            for blocks in batch.column(0).to_pylist():
                pack = Pack(blocks, width)
                numbers, _ = pack.nearest(centroids)
                n = np.bincount(numbers, minlength=k)
                met = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(n[met]), pa.array(
                    pack.sums(numbers, k)[met].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    found = packs.select("blocks").mapInArrow(sums, "cluster bigint, n bigint, sums array<bigint>")
    return found.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]) for i in range(width)]).collect()


def starting_vectors(vectors: DataFrame, k: int = CENTROIDS, seed: int = 2) -> np.ndarray:
    """The vectors whose ids come first by a hash; fewer if there are no more."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.select(key.alias("key"), "vector").orderBy("key", "vector").limit(k).collect()
    return np.array([r["vector"] for r in first], np.int64)


def cluster(vectors: DataFrame, width: int, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """Nearest centroid of every vector after ``rounds`` rounds of moving the centroids to their vectors' mean.

    ``vectors`` has ``id bigint`` and ``vector array<bigint>``.  Vectors that are null or have not exactly ``width``
    components are left out; so are rows with a null id.  Repeated rows count each time.  Other columns are ignored.
    A centroid without vectors stays where it is.  Means are rounded down.

    Columns: ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all), ``centroid_sha256`` (of the final centroid's components, joined by commas).
    """
    vectors = vectors.select("id", "vector").filter((F.size("vector") == width) & F.col("id").isNotNull())
    centroids = starting_vectors(vectors, k, seed)
    packs = stored(vectors.mapInArrow(lambda batches: _encode(batches, width), PACKED), "vector_packs")
    for _ in range(rounds if len(centroids) else 0):
        centroids = centroids.copy()
        for number, n, *sums in _totals(packs, centroids):
            centroids[number] = [total // n for total in sums]

    def assign(batches):
        for batch in batches:
            for ids, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                numbers, distances = Pack(blocks, width).nearest(centroids)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(distances)],
                                                 ["id", "cluster", "distance"])

    found = stored(packs.mapInArrow(assign, "id bigint, cluster int, distance bigint"), "clusters")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list, kind: str):
        return F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]

    return found.select("id", "cluster", "distance",
                        of_cluster([inertia.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
                        of_cluster(digests, "string").alias("centroid_sha256"))
