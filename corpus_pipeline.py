"""Turn the table of documents into packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, data_dir)`` and works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.llm import decontaminate, digest_index, language_id, near_copies, packing
from clickframe.llm.text import shuffle_partitions, stored
from clickframe.session import run_dir
from clickframe.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document without a language the one that its text is written in, and drop those where it can't be told.

    These are documents that are null or have no letter.  Without any labels there is no language to learn, and all
    other documents stay just the same.
    """
    model = language_id.fit(docs, language_id.read_pieces())
    if not model.languages:
        return docs.filter(F.col("text").rlike(language_id.LETTER.pattern))
    # Other names keep the columns apart from those of the answer.
    names = {c: c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)}
    found = language_id.identify(docs.toDF(*names.values()), model).filter(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select(*[(F.coalesce(name, "lang_pred") if c == "lang" else F.col(name)).alias(c) for c, name in names.items()])


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = digest_index.DigestIndex(spark, run_dir(spark, "digest_index"), shuffle_partitions(spark))
    return digest_index.admit(docs, index, "documents")


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document with their places in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_contents", distinct_contents),
    ("uncontaminated", uncontaminated),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
