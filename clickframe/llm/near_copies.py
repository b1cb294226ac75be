"""Find documents that share most of their word n-grams, by banded MinHash and exact comparison.

Texts with the same set of n-grams are one node.  Nodes that agree on any band of MinHash values
meet in a bucket, where their full n-gram sets are compared.  Buckets with the same members are
compared once, and large ones in pairs of blocks, so no task holds a whole bucket.  Only each
node's number of partners and one link per node leave a comparison, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import MIX, hashed, shingle_hashes, stored, text_digest, unused, word_hashes, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Share of pairs at exactly the least similarity that meet in some bucket; more similar ones do so more often.
RECALL = 0.999
MIN_HASHES = 64
# Nodes in a block; a task compares two blocks at a time.
BLOCK_NODES = 512
# Columns of the membership matrix that are multiplied at once.
SLICE_SHINGLES = 4096

SKETCH_SCHEMA = "shingle_set binary, bands array<bigint>"


def band_shape(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MIN_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands that reach ``recall`` with at most ``hashes`` values."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("too few hashes for this recall")


def text_shingles(text: bytes | None, memo, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    found = hashed(words(text), memo)
    return np.unique(shingle_hashes(found, min(width, len(found)))) if len(found) else found


def _sketch(batches: Iterator[pa.RecordBatch], bands: int, rows: int, width: int) -> Iterator[pa.RecordBatch]:
    memo = word_hashes()
    salts = np.random.default_rng(1).integers(0, 1 << 63, (2, bands * rows), np.uint64) * np.uint64(2) + np.uint64(1)
    band_salts = np.arange(bands, dtype=np.uint64) * MIX
    for batch in batches:
        memo.trim()
        keys, found = [], []
        for text in batch.column(batch.num_columns - 1).to_pylist():
            shingles = text_shingles(text, memo, width)
            if len(shingles):
                least = np.array([((shingles ^ a) * b).min() for a, b in salts.T])
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                found.append((shingle_hashes(least, rows)[::rows] ^ band_salts).view(np.int64))
            else:
                keys.append(None)
                found.append(None)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
            [*batch.schema.names[:-1], "shingle_set", "bands"])


def _buckets(nodes: DataFrame) -> DataFrame:
    """``node, bucket, blocks``: buckets of two or more nodes, one of those with the same members."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    mark = F.xxhash64("node")
    sizes = (members.groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(mark).alias("xor"), F.min("node").alias("low"),
                  F.sum(F.shiftrightunsigned(mark, 24)).alias("sum"))
             .filter("n > 1").groupBy("n", "xor", "low", "sum").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("n") / BLOCK_NODES).cast("int").alias("blocks")
    return members.join(sizes.select("bucket", blocks), "bucket")


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix that says which of the sorted sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(shared.sum()), SLICE_SHINGLES):
        low, high = np.searchsorted(column, [first, first + SLICE_SHINGLES])
        part = np.zeros((len(sets), int(column[high - 1]) - first + 1), np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        common += part @ part.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-9


def _compare(group: pa.Table, similarity: float, width: int) -> pa.Table:
    """Partners and lowest linked node of every node of a pair of blocks."""
    memo = word_hashes()
    node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    block = group["block"].to_numpy()
    alike = similar_pairs([text_shingles(t, memo, width) for t in group["text"].to_pylist()], similarity)
    np.fill_diagonal(alike, False)
    if block.min() != block.max():  # pairs inside one block are compared where it meets itself
        alike &= block[:, None] != block
    # A pair that shares several buckets counts in the first of them.
    here = group["bucket"][0].as_py()
    earlier: dict[int, list[int]] = {}
    for i, buckets in enumerate(group["buckets"].to_pylist()):
        for b in buckets:
            if b < here:
                earlier.setdefault(b, []).append(i)
    for together in earlier.values():
        alike[np.ix_(together, together)] = False
    partners = alike @ copies
    linked = np.flatnonzero(partners)
    alike, label = alike[np.ix_(linked, linked)], node[linked]
    while len(linked):
        lower = np.minimum(label, np.where(alike, label, np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    return pa.table({"node": node[linked], "partners": partners[linked].astype(np.int64), "low": label})


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root``: the lowest node that each node of ``links`` (``node, low``) is connected with.

    Every round points all neighbours of a node at the lowest of them, first the higher ones, then the
    lower ones, until nothing changes; the number of rounds grows with the logarithm of the longest chain.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low")),
                               F.sum(F.shiftrightunsigned(F.xxhash64("node", "low"), 24))).first())

    edges = stored(links.filter("node > low").select("node", "low").distinct(), "links")
    now, before = state(edges), None
    while now != before:
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        higher = (both.filter("low > node").join(least, "node")
                  .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        higher = stored(higher, "links")
        least = higher.groupBy("node").agg(F.min("low").alias("least"))
        lower = higher.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = stored(lower.filter("node > low").union(least.select("node", "least")).distinct(), "links")
        before, now = now, state(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select("node", F.col("low").alias("root")).union(roots)


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE_WORDS,
                recall: float = RECALL) -> DataFrame:
    """For every row of ``docs`` (``doc_id, text``), its group of near copies and its number of partners.

    Returns ``doc_id, digest, class_id, class_digest, links``.  ``links`` counts the other rows whose n-gram sets have at
    least this Jaccard similarity, copies included.  Rows connected by links form a group, named by
    its smallest ``doc_id`` (nulls last) and the SHA-256 of that row's text.  A text of fewer words than
    ``width`` is one n-gram; one without words, or a null one, has no links and is a group of its own.
    Rows that repeat id and text are rows of their own, with the same result.
    """
    bands, rows = band_shape(similarity, recall)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_digest().alias("digest"), F.col("text").cast("binary").alias("text"))
    sketches = stored(texts.mapInArrow(lambda it: _sketch(it, bands, rows, width),
                                       f"doc_id {id_type}, digest string, {SKETCH_SCHEMA}"), "sketches")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    nodes = stored(sketches.filter("shingle_set IS NOT NULL").groupBy("shingle_set")
                   .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")

    buckets = _buckets(nodes).groupBy("node").agg(F.collect_list(F.struct("bucket", "blocks")).alias("places"))
    candidates = (buckets.join(nodes.select("node", "copies", "first.doc_id", "first.digest"), "node"))
    same = texts["doc_id"].eqNullSafe(candidates["doc_id"]) & (texts["digest"] == candidates["digest"])
    found = (texts.join(candidates, same).groupBy("node")
             .agg(F.any_value("text").alias("text"), F.any_value("copies").alias("copies"),
                  F.any_value("places").alias("places")))
    block = F.pmod(F.xxhash64("node"), F.col("place.blocks")).cast("int")
    blocked = (found.withColumn("place", F.explode("places"))
               .select("node", "text", "copies", F.col("places.bucket").alias("buckets"), "place.bucket",
                       block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)).alias("other")))
    pair = (F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    compared = stored(blocked.groupBy("bucket", *pair).applyInArrow(
        lambda group: _compare(group, similarity, width), "node bigint, partners bigint, low bigint"), "compared")

    groups = linked_groups(compared)
    partners = compared.groupBy("node").agg(F.sum("partners").alias("partners"))
    members = nodes.join(groups, "node", "left").join(partners, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = members.groupBy("root").agg(F.min("first").alias("name"))
    # Nodes of one row without partners need no lookup.
    known = (members.filter("copies > 1 OR partners > 0").join(names, "root")
             .select("shingle_set", "name", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links")))
    alone = F.col("name").isNull()
    return sketches.join(known, "shingle_set", "left").select(
        "doc_id", "digest", F.when(alone, F.col("doc_id")).otherwise(F.col("name.doc_id")).alias("class_id"),
        F.when(alone, F.col("digest")).otherwise(F.col("name.digest")).alias("class_digest"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest ``doc_id``.

    Columns are unchanged.  Rows that repeat both id and text stay or go together; texts without words stay.
    """
    digest, dropped = unused(docs, "digest"), unused(docs, "dropped_id")
    found = near_copies(docs)
    stays = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("digest") == F.col("class_digest"))
    gone = found.filter(~stays).select(F.col("doc_id").alias(dropped), F.col("digest").alias(digest)).distinct()
    keyed = docs.withColumn(digest, text_digest())
    same = (keyed[digest] == gone[digest]) & keyed["doc_id"].eqNullSafe(gone[dropped])
    return keyed.join(gone, same, "left_anti").drop(digest)
