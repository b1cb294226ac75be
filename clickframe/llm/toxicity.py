"""Toxicity of documents, learned from document labels alone and located in sentences.

Multiple-instance learning: a document is toxic if any of its sentences is.  A logistic model
scores each sentence from its words; noisy-or combines the sentence scores into the document's
score, through which the model is trained on labels of whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.llm.text import WORD_BYTES, Memo, unused

# Documents to learn from, at most so many of each label.
TRAINING_DOCS = 2000
# Features in fewer sentences of the training documents are left out.
LEAST_SENTENCES = 3
STEPS = 60
# Pull of every weight towards 0, in documents.
SPARSITY = 1.0
# Sentences of at least this score are reported.
OFFENDING = 0.5
# Like WORD_BYTES, but the bytes . ! ? and line feed end a sentence.
SENTENCE_BYTES = bytes(10 if chr(c) in ".!?\n" else WORD_BYTES[c] for c in range(256))


def features(word: bytes) -> list[int]:
    """A word and its beginnings, which inflected and compounded words share."""
    return [xxhash.xxh3_64_intdigest(word, seed=n) for n, word in ((0, word), (4, word[:4]), (5, word[:5]))
            if len(word) >= n]


def sentences(text: bytes | None) -> list[bytes]:
    """Sentences in lower case with only spaces between words; lengths are those of the original bytes."""
    return (text or b"").translate(SENTENCE_BYTES).split(b"\n")


@dataclass
class SentenceModel:
    """Weight of each feature, and of every sentence."""

    weights: dict[int, float]
    bias: float

    def word_weight(self, word: bytes) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))


def fit(texts: list[bytes | None], labels: list[int], weights: list[float] | None = None,
        steps: int = STEPS) -> SentenceModel:
    """Fit by gradient steps on the log-likelihood of the document labels, each document counted ``weights`` times."""
    memo = Memo(features)
    rows, found, owner = [], [], []
    for doc, text in enumerate(texts):
        for sentence in sentences(text):
            if unique := set(sentence.split()):
                ids = {f for word in unique for f in memo[word]}
                rows.append(np.full(len(ids), len(owner), np.int32))
                found.append(np.fromiter(ids, np.uint64, len(ids)))
                owner.append(doc)
        memo.trim()
    if not owner or len(set(labels)) < 2:
        return SentenceModel({}, -20.0)
    names, column, seen = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    row, common = np.concatenate(rows), seen[column] >= LEAST_SENTENCES
    row, column, owner = row[common], column[common].astype(np.int32), np.array(owner)
    label, times = np.array(labels, float)[owner], np.ones(len(owner)) if weights is None else np.array(weights)[owner]

    weight, bias = np.zeros(len(names)), -4.0
    scale, bias_scale = np.full(len(names), 1e-8), 1e-8
    for _ in range(steps):
        z = bias + np.bincount(row, weight[column], len(owner))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-p + 1e-12), len(texts)))[owner]
        slope = times * np.where(label > 0, -p * clean / (1 - clean + 1e-12), p)
        step = np.bincount(column, slope[row], len(names))
        scale += step ** 2
        bias_scale += slope.sum() ** 2
        rate = 0.5 / np.sqrt(scale)
        weight -= rate * step
        weight = np.sign(weight) * np.maximum(0, np.abs(weight) - rate * SPARSITY)  # words without a clear lean get 0
        bias -= 0.5 * slope.sum() / np.sqrt(bias_scale)
    keep = np.abs(weight) > 1e-3
    return SentenceModel(dict(zip(names[keep].tolist(), weight[keep].tolist())), float(bias))


def training_documents(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> tuple[list, list, list]:
    """Texts, labels and weights of at most ``limit`` documents of each label (``doc_id, toxic``), by a hash of the id.

    The weights give both labels the shares that they have among all labelled documents; the least is 1.
    """
    order = F.xxhash64("doc_id")
    known = docs.select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [r for toxic in (0, 1) for r in known.filter(F.col("toxic") == toxic).orderBy(order, "doc_id")
              .limit(limit).collect()]
    if not chosen:
        return [], [], []
    picked = docs.sparkSession.createDataFrame(chosen, known.schema)
    rows = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(picked), "doc_id").collect()
    times = {toxic: sizes[toxic] / min(sizes[toxic], limit) for toxic in {r["toxic"] for r in chosen}}
    least = min(times.values())
    return [r["text"] for r in rows], [r["toxic"] for r in rows], [times[r["toxic"]] / least for r in rows]


def _score(text: bytes | None, model: SentenceModel, memo: Memo) -> tuple[float, list[dict]]:
    """Noisy-or score of a text, and its offending sentences."""
    found = sentences(text)
    z = np.array([model.bias + sum(map(memo.__getitem__, s.split())) if s and not s.isspace() else -np.inf
                  for s in found])
    score = -np.expm1(-np.logaddexp(0, z).sum())
    offending = []
    if score >= OFFENDING:
        starts = np.cumsum([0] + [len(s) + 1 for s in found])
        for i in np.flatnonzero(z >= np.log(OFFENDING / (1 - OFFENDING))):
            sentence = text[starts[i]:starts[i + 1]].decode()
            offending.append({"sentence": int(i), "score": float(1 / (1 + np.exp(-z[i]))), "text": sentence.strip()})
    return float(score), offending


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``offending`` (number, score and text of each offending sentence).

    A null or wordless text scores 0.  Columns of those names in ``docs`` are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("score", "offending")]
    struct = pa.struct([("sentence", pa.int32()), ("score", pa.float64()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(model.word_weight)
        for batch in batches:
            scores, offending = [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                memo.trim()
                score, found = _score(text, model, memo)
                scores.append(score)
                offending.append(found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores, pa.float64()), pa.array(offending, pa.list_(struct))],
                [*batch.schema.names[:-1], "score", "offending"])

    columns = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").cast("binary").alias(unused(docs, "bytes")))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in columns.schema.fields[:-1])
    return columns.mapInArrow(
        apply, f"{schema}score double, offending array<struct<sentence:int,score:double,text:string>>")
