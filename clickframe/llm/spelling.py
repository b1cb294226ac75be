"""Group spelling variants: words of a corpus that differ by one letter inserted, deleted or replaced.

An index keeps, for every place and letter, the set of words with that letter there, one bit a word.
Reading a word letter by letter, a few operations on whole sets then tell which words agree so far,
and which agree but for one letter; after an insertion or deletion the places are shifted by one.

Near words agree in their first or in their last half, since one error leaves one of the halves whole.
So the vocabulary is dealt out by halves of words, and each task indexes the words of one half at a time.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import stored

SHORTEST = 5
FEWEST = 3
# A word's form is so many times as frequent at least.
TIMES = 2
LETTERS = "A-Za-zÀ-ÿ"
# Words that share a half are indexed in parts of about so many.
INDEXED = 16_384
# Distinct words to count in a task before they are handed on.
COUNTED = 300_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word, counts = re.compile(f"[{LETTERS}]{{{SHORTEST},}}"), Counter()

    def flush() -> pa.RecordBatch:
        lowered: Counter = Counter()
        for w, n in counts.items():
            lowered[w.encode().lower()] += n  # of bytes, only A-Z have a lower case
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(lowered, pa.binary()).cast(pa.string()),
                                           pa.array(lowered.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(word.findall(text.as_py() or ""))
            if len(counts) > COUNTED:
                yield flush()
    yield flush()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n``: lower-cased runs of letters in column ``text``, of 5 letters and 3 occurrences at least."""
    return (docs.select(F.col("text").cast("string")).mapInArrow(_count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= FEWEST))


class PositionIndex:
    """Finds the words that differ from a word by one letter, all at once.

    Bit i of every set stands for word i, so of words in descending order the lowest bit is the first one.
    """

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.of_length[len(word)] |= 1 << i
            for place_and_letter in enumerate(word):
                self.at[place_and_letter] |= 1 << i
        self.all = (1 << len(words)) - 1

    def near(self, word: str, half: int = 0) -> tuple[int, int]:
        """Words with one error against ``word``, and words that share its first ``half`` letters."""
        at, exact = self.at.get, self.all
        replaced = longer = shorter = 0
        same_start = exact
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            # Each set is that of the last letter, moved on: a word with one letter more is one place ahead.
            shorter = shorter & at((i - 1, letter), 0) | exact
            longer = (longer | exact) & at((i + 1, letter), 0)
            replaced = replaced & here | exact & ~here
            exact &= here
            if i + 1 == half:
                same_start = exact
        length, of_length = len(word), self.of_length.get
        return (replaced & of_length(length, 0) | (longer | exact) & of_length(length + 1, 0)
                | shorter & of_length(length - 1, 0)), same_start


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each word among those with the same half, from rows sorted by half and part, indexed ones first."""
    names = ["word", "n_near", "form", "form_n"]

    def packed(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], pa.schema(
            [("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found, known, words, index = [], None, [], None
    for (*group, indexed), members in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
        shortest, ending = group[:2]
        members = (row[5:] for row in members)
        if indexed:
            known, words, index = group, list(members), None
            members = words if len(words) > 1 else []
        elif known != group:  # no word of this part is indexed
            continue
        for word, _ in members:
            index = index or PositionIndex([w for w, _ in words])
            near, same_start = index.near(word, shortest // 2)
            if ending:
                near &= ~same_start  # found by their first half
            if len(word) > shortest:
                near &= index.of_length[shortest]  # longer ones meet in another group
            if near:
                found.append((word, near.bit_count(), *words[(near & -near).bit_length() - 1]))
        if len(found) >= 10_000:
            yield packed(found)
            found = []
    yield packed(found)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: how many near words each word has, and the most frequent one of them.

    ``words`` has distinct ``word`` and their counts ``n``.  Words without near ones have no row.
    """
    half = ["shortest", "ending", "half"]
    length = F.length("word")
    # A pair meets at the length of its shorter word, where both words know how long the halves are.
    meets = F.array(*[F.struct((length - less).alias("shortest"), F.lit(ending).alias("ending"),
                               (F.right if ending else F.left)(F.col("word"), ((length - less) / 2).cast("int")).alias("half"))
                      for less in (0, 1) for ending in (False, True)])
    members = words.select("word", "n", F.explode(meets).alias("m")).select("m.*", "word", "n").filter(F.col("shortest") >= SHORTEST)
    large = members.groupBy(*half).agg(F.ceil(F.count(F.lit(1)) / INDEXED).cast("int").alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = members.join(large, half, "left").select(
        *half, "word", "n", F.pmod(F.hash("word"), parts).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    ordered = (dealt.select(*half, "part", (F.col("own") == F.col("part")).alias("indexed"), "word", "n")
               .repartition(*half, "part")
               .sortWithinPartitions(*half, "part", F.desc("indexed"), F.desc("n"), "word"))
    found = ordered.mapInArrow(_search, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` from form to form ends.  Forms must not run in a circle.

    Every round doubles the steps that a row has taken.
    """
    found, open_rows = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots"), 1
    while open_rows:
        on = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(found.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        open_rows = moved.filter("moved").count()
        found = moved.select("word", "root")
    return found


def variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts with its near words and the spelling it is probably a variant of.

    Columns: ``word``, ``form`` (its most frequent near word, if at least twice as frequent as itself; ties go to
    the first in the order of code points), ``root`` (where following forms ends; the word itself without a form),
    ``n`` (occurrences), ``n_near`` and ``form_n``.

    ``docs`` needs column ``text``, which is read whole; null has no words.  Repeated rows count each time, other
    columns are ignored, and a table without words gives no rows.
    """
    words = stored(vocabulary(docs), "vocabulary")
    frequent = F.col("form_n") >= TIMES * F.col("n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n")), "near_words")
    return found.join(roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
