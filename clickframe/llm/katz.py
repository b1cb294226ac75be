"""Score texts with a Katz back-off model of word pairs.

Counts up to five are discounted by Good-Turing estimates.  A pair that was never seen takes the
probability of its word alone, times the weight that makes the pairs of its first word sum to one.

Nearly every pair of words is rare, so a table of pairs is about as long as the texts.  Texts are therefore kept in
blocks of word numbers.  A block sends the sorted hashes of its distinct words and pairs, cut into ranges, and
gets back how often each occurs in all learned texts, in the same order.  What a text lacks then is the weights
of a few of its words, which come from a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import hashed, shingle_hashes, stored, word_hashes

# Higher counts are taken as they are.
DISCOUNTED = 5
END = b""
# A block is closed once it has so many tokens, and a range of hashes is made for so many tokens of all texts.
BLOCK_TOKENS = 2 ** 20
RANGE_TOKENS = 2 ** 21


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words between white space, then one end."""
    return [*(text or b"").lower().split(), END]


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with their lowest bytes first, then the next ones and so on."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], n * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def _list(**columns: np.ndarray | pa.Array) -> pa.Array:
    """One row that holds a list of structs."""
    rows = pa.StructArray.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts: the hashes of their words, and all their tokens as places among these."""
    memo = word_hashes()
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        memo.trim()
        first, size, words = 0, 0, []
        for row, text in enumerate(batch.column("text").to_pylist(), 1):
            words.append(hashed(tokens(text), memo))
            size += len(words[-1])
            if size >= BLOCK_TOKENS or row == batch.num_rows:
                vocabulary, places = np.unique(np.concatenate(words), return_inverse=True)
                docs = batch.column("doc").slice(first, row - first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([size]), pa.array([_packed(_steps(vocabulary))], pa.binary()),
                     pa.array([_packed(places)], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)],
                    ["block", "size", "vocabulary", "tokens", "docs"])
                block += 1
                first, size, words = row, 0, []


class _Block:
    """Distinct words and pairs of a block, and which of them its tokens are."""

    def __init__(self, columns: dict[str, pa.Array], row: int):
        self.id = columns["block"][row].as_py()
        self.docs = columns["docs"][row].values
        self.vocabulary = np.cumsum(_unpacked(columns["vocabulary"][row].as_py()), dtype=np.uint64)
        self.tokens = _unpacked(columns["tokens"][row].as_py()).astype(np.int64)
        ends = self.tokens == np.searchsorted(self.vocabulary, np.uint64(word_hashes()[END]))
        self.doc = np.cumsum(ends) - ends
        learned = self.docs.field("learned").to_numpy(zero_copy_only=False).astype(bool)
        self.learned = learned[self.doc]
        # An end stands before the first word of each text, and the last token is one.
        found, pair = np.unique(np.roll(self.tokens, 1) * len(self.vocabulary) + self.tokens, return_inverse=True)
        before, word = np.divmod(found, len(self.vocabulary))
        hashes = shingle_hashes(self.vocabulary[np.stack([before, word])], 2)[0]
        order = np.argsort(hashes)
        self.pairs, self.before, self.word = hashes[order], before[order], word[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.pair = place[pair]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, pa.RecordBatch, int]]:
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        for row in range(batch.num_rows):
            yield _Block(columns, row), batch, row


def _questions(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    starts = np.array([i * 2 ** 64 // ranges for i in range(1, ranges)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _ in _blocks(batches):
            rows = []
            for pairs, hashes, items in (False, block.vocabulary, block.tokens), (True, block.pairs, block.pair):
                n = np.bincount(items[block.learned], minlength=len(hashes))
                cuts = [0, *np.searchsorted(hashes, starts), len(hashes)]
                rows += [(pairs, i, block.id, _packed(_steps(hashes[a:b])), _packed(n[a:b]))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["pairs", "range", "block", "hashes", "n"])
    return ask


def _answers(table: pa.Table) -> pa.Table:
    """Counts over all blocks for each hash of each block, doubled, with 1 added in one block that has the hash.

    The first row also tells how many tokens and distinct items there are, and how many occur once, twice and so on.
    """
    hashes = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in table["hashes"].to_pylist()]
    n = np.concatenate([_unpacked(x) for x in table["n"].to_pylist()]).astype(np.int64)
    _, first, item = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    total = np.zeros(len(first), np.int64)
    np.add.at(total, item, n)
    answer = total[item] * 2
    answer[first] += 1
    frequencies = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
    totals = [[int(total.sum()), int((total > 0).sum()), *frequencies.tolist()]] + [None] * (len(hashes) - 1)
    cuts = np.cumsum([len(x) for x in hashes])[:-1]
    return pa.table({"block": table["block"], "pairs": table["pairs"], "range": table["range"],
                     "answer": pa.array([_packed(x) for x in np.split(answer, cuts)], pa.binary()),
                     "totals": pa.array(totals, pa.list_(pa.int64()))})


def discounts(frequencies: dict[int, int], top: int = DISCOUNTED) -> list[float]:
    """Share that counts 1 to ``top`` keep, from how many items occur once, twice and so on.

    Where too few items make an estimate impossible, half an occurrence is taken off.
    """
    once = frequencies.get(1, 0)
    beyond = (top + 1) * frequencies.get(top + 1, 0) / once if once else 1.0
    kept = []
    for r in range(1, top + 1):
        estimate = (r + 1) * frequencies.get(r + 1, 0) / (r * frequencies[r]) if frequencies.get(r) else 0.0
        share = (estimate - beyond) / (1 - beyond) if beyond < 1 else 0.0
        kept.append(share if 0 < share < 1 else (r - 0.5) / r)
    return kept


@dataclass
class _Counts:
    """Number of tokens and distinct items, and the discounted value of each count."""

    tokens: int
    items: int
    frequencies: list[int]

    def __post_init__(self):
        share = discounts(dict(enumerate(self.frequencies, 1)))
        self.values = np.array([0.0, *(r * s for r, s in enumerate(share, 1))])
        self.kept = self.tokens - sum(f * (r - self.values[r]) for r, f in enumerate(self.frequencies[:DISCOUNTED], 1))

    def value(self, n: np.ndarray) -> np.ndarray:
        return np.where(n <= DISCOUNTED, self.values[np.minimum(n, DISCOUNTED)], n)


def _encoded(texts: DataFrame, keys: tuple[str, ...], learned: Column) -> DataFrame:
    docs = texts.select(F.struct(F.coalesce(learned, F.lit(False)).alias("learned"), F.struct(F.lit(0).alias("_"), *keys).alias("keys")).alias("doc"),
                        F.col("text").cast("binary").alias("text"))
    schema = docs.select(F.lit(0).cast("bigint").alias("block"), F.lit(0).cast("bigint").alias("size"), F.col("text").alias("vocabulary"),
                         F.col("text").alias("tokens"), F.array("doc").alias("docs")).schema
    return stored(docs.mapInArrow(_encode, schema), "text_blocks")


def _answered(blocks: DataFrame) -> DataFrame:
    size = blocks.agg(F.sum("size")).first()[0] or 0
    asked = blocks.mapInArrow(_questions(-(-size // RANGE_TOKENS) or 1), "pairs boolean, range bigint, block bigint, hashes binary, n binary")
    return asked.groupBy("pairs", "range").applyInArrow(
        _answers, "block bigint, pairs boolean, range bigint, answer binary, totals array<bigint>")


def _with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with the answers for their words and pairs, in the order of the hashes."""
    lists = answers.groupBy("block").agg(*(
        F.sort_array(F.collect_list(F.when(F.col("pairs") == pairs, F.struct("range", "answer"))))["answer"].alias(name)
        for name, pairs in (("word_answers", False), ("pair_answers", True))))
    return blocks.join(lists, "block")


def _counted(batch: pa.RecordBatch, row: int) -> Iterator[np.ndarray]:
    """Counts of words, whether this block speaks for them, and the same of pairs."""
    for name in "word_answers", "pair_answers":
        answer = np.concatenate([_unpacked(x) for x in batch.column(name)[row].as_py()]).astype(np.int64)
        yield answer >> 1
        yield (answer & 1).astype(bool) & (answer > 1)


def _sums(words: _Counts, pairs: _Counts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What blocks add to the weights of words, and the sums of their texts but for those weights."""
    total = words.tokens + (words.kept >= words.tokens)
    new_word = np.log10(1 - words.kept / total)
    all_items = np.log10(words.tokens + words.items + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, batch, row in _blocks(batches):
            n, _, n_pair, speaks = _counted(batch, row)
            size, docs = len(n), len(b.docs)
            alone, value = words.value(n) / total, pairs.value(n_pair)
            kept, others = (np.bincount(b.before[speaks], x[speaks], size) for x in (value, alone[b.word]))
            here = np.unique(b.before[speaks])
            # A word followed by a rare one has its count as total; that of others is only known from all blocks.
            rare = np.bincount(b.before[(n_pair > 0) & (n_pair <= DISCOUNTED)], minlength=size) > 0
            with np.errstate(divide="ignore"):
                single = np.where(n > 0, np.log10(alone), new_word)
                term = np.where(n_pair > 0, np.log10(value) - np.log10(n[b.before]), single[b.word])
            new = n_pair == 0
            lacks = (np.where(new, n[b.before] > 0, ~rare[b.before]))[b.pair]
            lacking, at = np.unique(b.doc[lacks] * size + b.before[b.pair[lacks]], return_inverse=True)
            is_new = new[b.pair[lacks]]
            yield pa.RecordBatch.from_arrays([
                pa.array([b.id]),
                _list(before=b.vocabulary[here].view(np.int64), n=n[here], kept=kept[here], alone=others[here]),
                _list(doc=(lacking // size).astype(np.int32), before=b.vocabulary[lacking % size].view(np.int64),
                      new=np.bincount(at[is_new], minlength=len(lacking)), known=np.bincount(at[~is_new], minlength=len(lacking))),
                _list(keys=b.docs.field("keys"), n_tokens=np.bincount(b.doc, minlength=docs),
                      n_known=np.bincount(b.doc[n[b.tokens] > 0], minlength=docs),
                      base=np.bincount(b.doc, (np.log10(n + 1) - all_items)[b.tokens], docs), score=np.bincount(b.doc, term[b.pair], docs)),
            ], ["block", "contexts", "lacking", "docs"])
    return add_up


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every learned word (without a word before it) and pair once, with its count."""
    for b, batch, row in _blocks(batches):
        n, speaks, n_pair, speaks_pair = _counted(batch, row)
        words = b.vocabulary.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(speaks.sum(), pa.int64()), pa.array(words[speaks]), pa.array(n[speaks])], ["before", "word", "n"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words[x[speaks_pair]]) for x in (b.before, b.word)] + [pa.array(n_pair[speaks_pair])], ["before", "word", "n"])


class KatzModel:
    """Tables of a fitted model: ``words`` (``word, n, p``), ``contexts`` (``before, n, total, weight``), ``pairs``
    (``before, word, n, p``), and the probability of all unknown words together."""

    def __init__(self, texts: DataFrame, learned: Column | None = None, keys: tuple[str, ...] = ()):
        """Learn from column ``text`` of ``texts``; a null text counts as empty.

        With ``learned``, only rows where it is true are learned from.  ``scores()`` scores all rows, named by ``keys``.
        """
        self.keys = keys
        self.blocks = _encoded(texts, keys, F.lit(True) if learned is None else learned)
        self._answers = stored(_answered(self.blocks), "text_counts")
        found = {r["pairs"]: r["totals"] for r in self._answers.groupBy("pairs").agg(
            F.array(*(F.sum(F.col("totals")[i]) for i in range(DISCOUNTED + 3))).alias("totals")).collect()}
        self.counts = [_Counts(n, items, frequencies) for n, items, *frequencies in
                       (found.get(pairs, [0] * (DISCOUNTED + 3)) for pairs in (False, True))]
        words = self.counts[0]
        self.tokens, self.vocabulary = words.tokens, words.items
        # Something is always left for what was never seen.
        self.total = words.tokens + (words.kept >= words.tokens)
        self.unknown = float(1 - words.kept / self.total)
        self._sums = self.sums(self.blocks, self._answers)
        total = F.when(F.sum("kept") < F.max("n"), F.max("n")).otherwise(F.max("n") + 1)
        self.contexts = stored(self._sums.select(F.inline("contexts")).groupBy("before").agg(
            F.max("n").alias("n"), total.alias("total"), ((1 - F.sum("kept") / total) / (1 - F.sum("alone"))).alias("weight")), "contexts")

    def sums(self, blocks: DataFrame, answers: DataFrame) -> DataFrame:
        keys = blocks.schema["docs"].dataType.elementType["keys"].dataType.simpleString()
        return stored(_with_answers(blocks, answers).mapInArrow(
            _sums(*self.counts), "block bigint, contexts array<struct<before: bigint, n: bigint, kept: double, alone: double>>, "
            "lacking array<struct<doc: int, before: bigint, new: bigint, known: bigint>>, "
            f"docs array<struct<keys: {keys}, n_tokens: bigint, n_known: bigint, base: double, score: double>>"), "text_sums")

    @cached_property
    def _seen(self) -> DataFrame:
        return _with_answers(self.blocks, self._answers).mapInArrow(_seen, "before bigint, word bigint, n bigint")

    def _value(self, pairs: bool) -> Column:
        values = F.array(*map(F.lit, self.counts[pairs].values.tolist()))
        return F.when(F.col("n") <= DISCOUNTED, F.get(values, F.col("n").cast("int"))).otherwise(F.col("n").cast("double"))

    @property
    def words(self) -> DataFrame:
        return self._seen.filter("before is null").select("word", "n", (self._value(False) / self.total).alias("p"))

    @property
    def pairs(self) -> DataFrame:
        return self._seen.filter("before is not null").join(self.contexts.select("before", "total"), "before").select(
            "before", "word", "n", (self._value(True) / F.col("total")).alias("p"))

    def scores(self) -> DataFrame:
        """The model's own texts, learned or not, scored as by ``score``."""
        return self.finished(self._sums, self.keys)

    def finished(self, sums: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """Rows of all texts, with the weights that their sums lack."""
        weights = sums.select("block", F.inline("lacking")).join(self.contexts, "before").groupBy("block", "doc").agg(
            F.sum(F.col("new") * F.log10("weight") - F.col("known") * F.log10(F.col("total") / F.col("n"))).alias("weights"))
        return sums.select("block", F.posexplode("docs").alias("doc", "sums")).join(weights, ["block", "doc"], "left").select(
            *(F.col("sums.keys")[k].alias(k) for k in keys), "sums.n_tokens", "sums.n_known",
            F.lit(self.tokens).cast("bigint").alias("train_tokens"), F.col("sums.base").alias("base_score"),
            (F.col("sums.score") + F.coalesce("weights", F.lit(0.0))).alias("score"))


def score(docs: DataFrame, model: KatzModel, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` of every row of ``docs`` with ``n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the model's log10 probability of the text with its end, ``base_score`` that of single words with
    one added to each count.  All unknown words count as one.  A null text is empty and has the end only; repeated
    rows each get a row.
    """
    blocks = _encoded(docs, keys, F.lit(False)).withColumn("block", -1 - F.col("block"))
    plain = F.transform("docs", lambda d: F.struct(d["learned"].alias("learned")))
    both = model.blocks.withColumn("docs", plain).union(blocks.withColumn("docs", plain))
    return model.finished(model.sums(blocks, _answered(both).filter("block < 0")), keys)
