"""Identify the language of texts with unigram models over a fixed vocabulary of pieces.

Each language gives every vocabulary piece a probability.  A word can be cut into pieces in many
ways; its probability in a language is the sum over all of them, found by a forward algorithm.
The piece probabilities are fitted by expectation maximisation, which counts pieces over all
segmentations too.
"""

from __future__ import annotations

import base64
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import Memo, shuffle_partitions, stored, words

# Different texts to learn from, at most about so many of each language.
TRAINING_TEXTS = 250
ROUNDS = 2
UNDETERMINED = "und"
# Longer words, as in scripts without spaces, are summed on another scale, so that their probabilities stay above zero.
PLAIN_BYTES = 32
# Words, and beginnings of words, that a worker process remembers.
REMEMBERED = 250_000
# Each piece counts as seen so often more than it was, in every language.
SMOOTHING = 0.1
LETTER = regex.compile(r"\p{L}")


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file (one base64 piece and its rank per line); all single bytes are among them."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


class PieceModel:
    """Probability of each piece in each language."""

    def __init__(self, pieces: list[bytes], languages: list[str], probabilities: np.ndarray):
        self.languages, self.key = languages, uuid.uuid4().hex
        # Pieces with a separator, such as runs of spaces, never occur in a word.
        self.longest = max((len(p) for p in pieces if words(p) == [p]), default=1)
        self.table = dict(zip(pieces, probabilities.tolist()))

    def forward(self) -> Memo:
        """Memo of the forward sums: per language, the probability of all ways to write a string of bytes.

        The last piece may start anywhere; what precedes it is a shorter string, which words
        with a common beginning share.
        """
        get, longest, size = self.table.get, self.longest, len(self.languages)

        def sums(string: bytes) -> list[float]:
            if not string:
                return [1.0] * size
            total = [0.0] * size
            for start in range(max(0, len(string) - longest), len(string)):
                if (p := get(string[start:])) is not None:
                    total = [t + s * q for t, s, q in zip(total, memo[string[:start]], p)]
            return total

        memo = Memo(sums, REMEMBERED)
        return memo

    def log_sums(self, word: bytes, forward: Memo) -> list[float]:
        """Per language, the logarithm of the probability of all ways to write a word of any length."""
        if len(word) <= PLAIN_BYTES:
            return [math.log(s) for s in forward.function(word)]
        logs = [0.0] * len(self.languages)
        rows = [[1.0] * len(logs)]  # sums up to the last places, as far back as the longest piece reaches
        for end in range(1, len(word) + 1):
            total = [0.0] * len(logs)
            for back in range(1, len(rows) + 1):
                if (p := self.table.get(word[end - back:end])) is not None:
                    total = [t + s * q for t, s, q in zip(total, rows[-back], p)]
            rows = [*rows, total][-self.longest:]
            if end % 8 == 0 or end == len(word):
                logs = [x + math.log(t) for x, t in zip(logs, total)]
                rows = [[s / t for s, t in zip(row, total)] for row in rows]
        return logs

    def expected_pieces(self, part: bytes, language: int, times: int, forward: Memo, into: Counter) -> None:
        """Add how often each piece is expected in ``times`` occurrences of a word of one language."""
        n = len(part)
        found = [(start, end, p[language]) for start in range(n)
                 for end in range(start + 1, min(n, start + self.longest) + 1)
                 if (p := self.table.get(part[start:end])) is not None]
        if n > PLAIN_BYTES:
            self._expected_in_long(part, found, times, into)
            return
        before = [forward[part[:i]][language] for i in range(n + 1)]
        after = [0.0] * n + [times / before[n]]
        for start, end, p in reversed(found):
            after[start] += p * after[end]
        for start, end, p in found:
            into[part[start:end]] += before[start] * p * after[end]

    @staticmethod
    def _expected_in_long(word: bytes, found: list[tuple[int, int, float]], times: int, into: Counter) -> None:
        """The same with logarithms, for the pieces ``found`` in a word."""
        n = len(word)
        ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for start, end, p in found:
            ending[end].append((start, math.log(p)))
            starting[start].append((end, math.log(p)))
        before, after = [0.0] * (n + 1), [0.0] * (n + 1)
        for sums, pieces, order in ((before, ending, range(1, n + 1)), (after, starting, range(n - 1, -1, -1))):
            for i in order:
                ways = [sums[j] + p for j, p in pieces[i]]
                most = max(ways, default=-math.inf)
                sums[i] = most + math.log(sum(math.exp(w - most) for w in ways)) if most > -math.inf else most
        for start, end, p in found:
            into[word[start:end]] += times * math.exp(before[start] + math.log(p) + after[end] - before[n])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter((lang, w) for lang, text in zip(*(c.to_pylist() for c in batch.columns)) for w in words(text))
        keys = list(zip(*counts)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(keys[0], pa.string()), pa.array(keys[1], pa.binary()),
                                          pa.array(counts.values(), pa.int64())], ["lang", "word", "n"])


def _expected(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    number, forward = {lang: i for i, lang in enumerate(model.languages)}, model.forward()
    for batch in batches:
        forward.trim()
        totals: dict[str, Counter] = {}
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            model.expected_pieces(word, number[lang], n, forward, totals.setdefault(lang, Counter()))
        rows = [(lang, piece, n) for lang, counts in totals.items() for piece, n in counts.items()]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()),
                                          pa.array(columns[2], pa.float64())], ["lang", "piece", "n"])


def training_texts(labelled: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """About ``limit`` different texts of each language, chosen by a hash of the text; one at least.

    Copies count once, however many there are.  Texts without a word teach nothing and are left out.
    """
    labelled = labelled.select("lang", "text").filter(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"))
    places = 1 << 52
    place = F.pmod(F.xxhash64("text"), F.lit(places))
    sizes = (labelled.select("lang", place.alias("place")).distinct()
             .groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).collect())
    if not sizes:
        return labelled
    last = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], max(r["first"], min(places, places * limit // r["n"])))])
    return labelled.filter(place <= last[F.col("lang")]).distinct()


def fit(labelled: DataFrame, pieces: list[bytes], limit: int = TRAINING_TEXTS, rounds: int = ROUNDS) -> PieceModel:
    """Learn the piece probabilities of every language in ``labelled`` (``text, lang``; nulls are left out)."""
    sample = training_texts(labelled.select("text", "lang").dropna(), limit).select("lang", F.col("text").cast("binary"))
    counts = (sample.mapInArrow(_word_counts, "lang string, word binary, n bigint")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    # A fixed number of partitions: a few megabytes of words are minutes of work for a single task.
    counts = stored(counts.repartition(shuffle_partitions(labelled.sparkSession), "word"), "language_words")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    rank = {piece: i for i, piece in enumerate(pieces)}
    model = PieceModel(pieces, languages, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    for _ in range(rounds if languages else 0):
        # At most one row per piece and language comes back, whatever the number of texts.
        found = (counts.mapInArrow(lambda it, m=model: _expected(it, m), "lang string, piece binary, n double")
                 .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow())
        expected = np.full((len(pieces), len(languages)), SMOOTHING)
        rows = [rank[p] for p in found["piece"].to_pylist()]
        np.add.at(expected, (rows, [languages.index(x) for x in found["lang"].to_pylist()]), found["n"].to_numpy())
        model = PieceModel(pieces, languages, expected / expected.sum(axis=0))
    return model


class Identifier:
    """Scores texts with a model, remembering the words it has met."""

    def __init__(self, model: PieceModel):
        self.model, self.memo, self.forward = model, Memo(self._row, REMEMBERED), model.forward()
        self.table = np.empty((1 << 12, len(model.languages)))

    def _row(self, part: bytes) -> int:
        row = len(self.memo)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[row] = self.model.log_sums(part, self.forward)
        return row

    def __call__(self, text: bytes | None) -> tuple[str, float]:
        if not self.model.languages or text is None or not LETTER.search(text.decode()):
            return UNDETERMINED, 0.0
        self.memo.trim()
        self.forward.trim()
        found = words(text)
        short = [w for w in found if len(w) <= PLAIN_BYTES]
        rows = np.fromiter(map(self.memo.__getitem__, short), np.int64, len(short))
        total = self.table[rows].sum(axis=0)
        if len(short) < len(found):
            total += np.sum([self.model.log_sums(w, self.forward) for w in found if len(w) > PLAIN_BYTES], axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


_latest: list[Identifier] = []


def identifier(model: PieceModel) -> Identifier:
    """The identifier of a model; the tasks of a worker process share it with the words that it remembers."""
    if not _latest or _latest[0].model.key != model.key:
        _latest[:] = [Identifier(model)]
    return _latest[0]


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the probability) to rows with a ``text``.

    A text that is null or has no letter is ``und`` with score 0; so is every text if the model
    has learned no language.  Ties go to the first language by name.  Clashing columns of the
    input are replaced.
    """
    def predict(batches):
        judge = identifier(model)
        for batch in batches:
            found = [judge(text) for text in batch.column(at).cast(pa.binary()).to_pylist()]
            names, scores = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    at = [c.lower() for c in kept].index("text")
    columns = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields)
    return columns.mapInArrow(predict, f"{schema}, lang_pred string, score double")
