"""Pack tokenised documents into as few fixed-length sequences as best-fit decreasing finds.

Best-fit decreasing treats pieces of equal length alike, so the plan needs only the number of
pieces per length: at most one number per token count up to the sequence length, whatever the
size of the corpus.  The plan says for runs of equally long pieces which sequences they go to;
executors then number the pieces of each length and look their places up.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickframe.llm.text import Memo, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces of one length are numbered in so many groups, so that no length has to fit into one task.
NUMBERING_SLOTS = 512

PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Byte-level vocabularies write each byte as a printable character: itself where it is one, else from 256 upwards.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
# Letters below this one have no combining forms to normalise.
PLAIN_LETTERS_END = "\u0250"


class WordEncoder:
    """Token ids of words, as little-endian unsigned 32-bit numbers.

    The tokenizer drops white space and never joins letters with other characters, so a text can
    be encoded word by word, a final comma or full stop apart, and runs of plain lower-case
    letters go to the tokenizer's model directly, which takes a quarter of the time.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.memo = Memo(self._encode)

    def _encode(self, word: bytes) -> bytes:
        if word[-1:] in (b",", b".") and word[-2:-1].isalnum():
            return self.memo[word[:-1]] + self.memo[word[-1:]]
        text = word.decode()
        if text.isalpha() and text == text.lower() and max(text) < PLAIN_LETTERS_END:
            ids = [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(BYTE_CHARACTERS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: bytes | None) -> bytes:
        self.memo.trim()
        text = text or b""
        # Special tokens count in lower case only, so texts that may hold one keep their case until they are cut.
        return b"".join(map(self.memo.__getitem__, (text if b"<|" in text else text.lower()).split()))


def _tokenise(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = WordEncoder(vocabulary)
    end = np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        rows, ids, starts, pieces = [], [], [], []
        for row, text in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            tokens = encode(text) + end
            for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                rows.append(row)
                pieces.append(piece)
                starts.append(start // 4)
                ids.append(tokens[start:start + 4 * capacity])
        keys = [c.take(pa.array(rows, pa.int32())) for c in batch.columns[:-1]]
        lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), lengths, pa.array(ids, pa.binary())],
            [*batch.schema.names[:-1], "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, vocabulary_path: str | None = None,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids``: token ids of every document, cut where longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids.  Every document ends with id 1, so an empty
    or null text is one piece of one token.
    """
    with open(vocabulary_path or default_vocabulary(), encoding="utf-8") as f:
        vocabulary = f.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        lambda it: _tokenise(it, vocabulary, capacity), f"doc_id {id_type}, {PIECE_SCHEMA}")


class OpenSequences:
    """Runs of sequences by tokens left, in a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def add(self, left: int, first: int, count: int) -> None:
        if count:
            self.runs[left].append((first, count))
            self._mark(left)

    def take(self, left: int) -> tuple[int, int]:
        run = self.runs[left].pop()
        self._mark(left)
        return run

    def _mark(self, left: int) -> None:
        node = left + self.size
        self.used[node] = bool(self.runs[left])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """Fewest tokens left, but at least ``length``, of any open sequence."""
        node = length + self.size
        while not self.used[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last node of the level
                return None
        while node < self.size:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.size


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places of ``counts[length]`` pieces of each length, as best-fit decreasing chooses them.

    Each row says: pieces of ``length`` with numbers from ``number`` on go to sequences from
    ``sequence`` on, ``each`` to a sequence, the first at ``offset``.
    """
    open_sequences, opened, rows = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        number, todo = 0, counts[length]
        while todo:
            left = open_sequences.tightest(length)
            if left is None:
                left = capacity
                first, count = opened, -(-todo // (capacity // length))
                opened += count
            else:
                first, count = open_sequences.take(left)
            each = left // length  # the next piece fits tightest where the last one went
            full = min(count, todo // each)
            rest = todo - full * each if full < count else 0
            rows.append((length, number, first, each, capacity - left))
            open_sequences.add(left - each * length, first, full)
            if rest:
                open_sequences.add(left - rest * length, first + full, 1)
            untouched = full + bool(rest)
            open_sequences.add(left, first + untouched, count - untouched)
            number += full * each + rest
            todo -= full * each + rest
    return np.array(rows, np.int64).reshape(-1, 5)


def _place(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = (plan[:, 0] << 44) + plan[:, 1]
    order = np.argsort(keys)
    keys, plan = keys[order], plan[order]
    for batch in batches:
        length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
        row = plan[np.searchsorted(keys, (length << 44) + number, "right") - 1]
        nth = number - row[:, 1]
        sequence, offset = row[:, 2] + nth // row[:, 3], row[:, 4] + nth % row[:, 3] * length
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                         [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece`` and a ``length`` up to ``capacity``.

    Sequences are filled without gaps from offset 0.  Equal rows get places of their own; an
    empty table stays empty.
    """
    slot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_SLOTS)).cast("int")
    pieces = stored(pieces.withColumn("slot", slot), "pieces")
    by_slot = stored(pieces.groupBy("length", "slot").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    counts = {r["length"]: r["n"] for r in by_slot.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)

    earlier = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slot.select("length", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "slot").orderBy(*[c for c in pieces.columns if c not in ("length", "slot")])
    numbered = (pieces.withColumn("nth", F.row_number().over(within)).join(starts, ["length", "slot"])
                .withColumn("number", F.col("base") + F.col("nth") - 1).drop("base", "nth", "slot"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema.fields[:-1])
    return numbered.mapInArrow(lambda it: _place(it, plan), f"{fields}, sequence_id bigint, offset bigint")
