"""Find benchmark passages inside training documents.

Every benchmark item is cut into windows of consecutive words (a shorter item is one window).
A document contains a window only if it contains each of the window's shingles, so it is enough
to join on one of them: the one that is rarest over all documents.  Candidates then pass a
position and length bound and an exact comparison of the window's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickframe.llm.text import hashed, shingle_hashes, stored, text_digest, unused, word_hashes, words

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
# A document is contaminated if at least one word in so many lies in a benchmark window.
CONTAMINATED_ONE_IN = 20
# Size of the bitmap that says which shingles benchmarks hold: 4 MB whatever the benchmark's size.
FILTER_BITS = 25

WINDOW_SCHEMA = "item_id string, window string, length int, shift int, width int, shingle bigint"
SCAN_SCHEMA = "n_words bigint, hits array<struct<shingle:bigint,position:int,first:int,context:string>>"


def _windows(batches: Iterator[pa.RecordBatch], window: int, width: int) -> Iterator[pa.RecordBatch]:
    """Each shingle of each window of each item, with its distance from the window's start."""
    memo = word_hashes()
    for batch in batches:
        rows = []
        for item, text in zip(*(c.to_pylist() for c in batch.columns)):
            item_words = words(text)
            for start in range(max(1, len(item_words) - window + 1) if item_words else 0):
                part = item_words[start:start + window]
                n = min(width, len(part))
                for shift, h in enumerate(shingle_hashes(hashed(part, memo), n).view(np.int64).tolist()):
                    rows.append((item, b" ".join(part).decode(), len(part), shift, n, h))
        yield _batch(rows, ["item_id", "window", "length", "shift", "width", "shingle"],
                     [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()])


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, width: int = SHINGLE_WORDS) -> DataFrame:
    """All windows of ``benchmark`` (``item_id, text``) with their shingles, one row per shingle."""
    columns = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return columns.mapInArrow(lambda it: _windows(it, window, width), WINDOW_SCHEMA)


class ShingleFilter:
    """A fixed-size bitmap of shingle hashes, for each shingle width that occurs."""

    def __init__(self, shingles: DataFrame):
        slot = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
        found = shingles.select("width", slot.alias("slot")).distinct().toArrow()
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[found["slot"].to_numpy()] = True
        self.bits = np.packbits(bits)
        self.widths = sorted(set(found["width"].to_pylist()))

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each width, positions in a document and hashes of the shingles that may be in a benchmark."""
        for width in self.widths:
            all_hashes = shingle_hashes(hashes, width)
            slots = all_hashes >> np.uint64(64 - FILTER_BITS)
            hit = np.flatnonzero(self.bits[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8) & 1)
            yield width, hit, all_hashes[hit].view(np.int64)


def _count(batches: Iterator[pa.RecordBatch], wanted: ShingleFilter) -> Iterator[pa.RecordBatch]:
    memo = word_hashes()
    for batch in batches:
        memo.trim()
        found = [h for text in batch.column(0).to_pylist() for _, _, h in wanted.matches(hashed(words(text), memo))]
        shingles, counts = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(counts.astype(np.int64))], ["shingle", "n"])


def _scan(batches: Iterator[pa.RecordBatch], wanted: ShingleFilter, window: int) -> Iterator[pa.RecordBatch]:
    """Words of each document and its shingles that pass the filter, each with the words around it."""
    memo = word_hashes()
    struct = pa.struct([("shingle", pa.int64()), ("position", pa.int32()), ("first", pa.int32()),
                        ("context", pa.string())])
    for batch in batches:
        memo.trim()
        lengths, hits = [], []
        for text in batch.column(batch.num_columns - 1).to_pylist():
            text_words = words(text)
            lengths.append(len(text_words))
            row = []
            for _, positions, found in wanted.matches(hashed(text_words, memo)):
                for at, h in zip(positions.tolist(), found.tolist()):
                    first = max(0, at - window + 1)
                    row.append({"shingle": h, "position": at, "first": first,
                                "context": b" ".join(text_words[first:at + window]).decode()})
            hits.append(row)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lengths, pa.int64()),
                                          pa.array(hits, pa.list_(struct))],
                                         [*batch.schema.names[:-1], "n_words", "hits"])


def prefix_shingles(docs: DataFrame, shingles: DataFrame, wanted: ShingleFilter) -> DataFrame:
    """Of every window the shingle that is rarest over all documents, with the items that hold the window."""
    frequency = (docs.select(F.col("text").cast("binary")).mapInArrow(lambda it: _count(it, wanted),
                                                                      "shingle bigint, n bigint")
                 .groupBy("shingle").agg(F.sum("n").alias("n")))
    return (shingles.join(frequency, "shingle")
            .groupBy("item_id", "window", "length")
            .agg(F.min(F.struct("n", "shingle", "shift")).alias("rarest"))
            .groupBy("window", "length", "rarest.shingle", "rarest.shift")
            .agg(F.collect_set("item_id").alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame, keys: tuple[str, ...] = ("doc_id",),
                  window: int = WINDOW_WORDS, width: int = SHINGLE_WORDS) -> DataFrame:
    """For every row of ``docs``, how much of it lies in benchmark windows, and of which items.

    Returns the ``keys`` columns and ``n_words, n_hit, items (sorted array of strings), contaminated``.
    A word is hit if it lies in any occurrence of a window; an item shorter than a window counts
    whole.  A document is contaminated if it has a hit and at least one word in 20 is hit.
    Null or wordless texts have no words, no hits and no items; so have null or wordless items.
    Items that repeat an id count once, and an item without id hits words without being listed.
    Repeated documents each get their own row.
    """
    shingles = stored(benchmark_windows(benchmark, window, width), "benchmark_windows")
    wanted = ShingleFilter(shingles)
    prefixes = prefix_shingles(docs, shingles, wanted)

    columns = docs.select(*keys, F.col("text").cast("binary").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields[:-1])
    scanned = (columns.mapInArrow(lambda it: _scan(it, wanted, window), f"{schema}, {SCAN_SCHEMA}")
               .withColumn("_row", F.monotonically_increasing_id()))
    hits = scanned.select("_row", *keys, "n_words", F.explode_outer("hits").alias("hit")).select(
        "_row", *keys, "n_words", "hit.*")

    start = F.col("position") - F.col("shift")
    within = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    same = F.array_join(F.slice(F.split("context", " "), start - F.col("first") + 1, F.col("length")), " ")
    found = hits.join(prefixes, (hits["shingle"] == prefixes["shingle"]) & within
                      & (F.when(within, same) == F.col("window")), "left").select(
        "_row", *keys, "n_words", "items", start.alias("start"), (start + F.col("length")).alias("end"))

    # Words hit by several windows count once: add what each window covers beyond the earlier ones.
    before = Window.partitionBy("_row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(before)))
    n_hit = F.sum("new").cast("bigint")
    return (found.withColumn("new", F.coalesce(new, F.lit(0)))
            .groupBy("_row", *keys, "n_words")
            .agg(n_hit.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")))
            .drop("_row"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated rows; columns unchanged, repeated rows judged alike."""
    digest = unused(docs, "digest")
    keyed = docs.withColumn(digest, text_digest())
    bad = contamination(keyed, benchmark, keys=(digest,)).filter("contaminated").select(digest).distinct()
    return keyed.join(bad, digest, "left_anti").drop(digest)
