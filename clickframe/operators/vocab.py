"""Category vocabularies, one-hot slot layouts and sparse feature entries as DataFrames.

A vocabulary numbers the distinct non-null values (as text) of a column from 0, the
commonest first, ties broken by the text in binary order -- the order a frequency
``StringIndexer`` uses.  A vocabulary stays a table, whatever its size: rows are indexed
by a join with it, and only the number of levels per column comes to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.operators.ordered import positions
from clickframe.operators.profile import frequencies
from clickframe.session import stored_rows


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, level, rows)`` for every level, null included, of each column."""
    return frequencies(df, [], columns).withColumnRenamed("value", "level")


def rank_levels(counts: DataFrame) -> DataFrame:
    """Number the non-null levels of each column from 0: most rows first, then text ascending.

    The levels of a free-text column may be as many as its rows, so they are numbered in ranges.
    """
    return number(counts.where(F.col("level").isNotNull()), [F.col("rows").desc(), F.col("level").asc()], "level_index")


def number(levels: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each ``column_name`` from 0 in ``order``."""
    return positions(levels, ["column_name"], order, name).withColumn(name, (F.col(name) - 1).cast("int"))


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, level, level_index, rows)`` of the non-null levels of each column."""
    return rank_levels(level_counts(df, columns)).select("column_name", "level", "level_index", "rows")


def stored_vocabulary(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """The vocabulary, stored below the shared folder so that it is counted once, and its levels per column."""
    vocab = stored_rows(vocabulary(df, columns), "vocabulary")
    found = {r["column_name"]: r["count"] for r in vocab.groupBy("column_name").count().collect()}
    return vocab, {c: found.get(c, 0) for c in columns}


def by_column(values: Mapping[str, int]) -> Column:
    """The value that belongs to a row's ``column_name``."""
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("column_name"))


def index_rows(df: DataFrame, keys: Sequence[str], columns: Sequence[str], vocab: DataFrame,
               sizes: Mapping[str, int]) -> DataFrame:
    """``(*keys, column_name, level, level_index)`` per row and column; null or unseen levels take the column's size.

    Rows go to long format and are joined with the vocabulary, which Spark broadcasts only if it is small.
    """
    long = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])))
    known = vocab.select(F.col("column_name").alias("_column"), F.col("level").alias("_level"), "level_index")
    joined = long.join(known, (F.col("column_name") == F.col("_column")) & (F.col("level") == F.col("_level")), "left")
    index = F.coalesce("level_index", by_column(sizes)).cast("int")
    return joined.select(*keys, "column_name", "level", index.alias("level_index"))


def one_hot_offsets(order: Sequence[str], sizes: Mapping[str, int]) -> dict[str, int]:
    """First slot of each column: numeric columns take one slot, a column of k levels k-1."""
    offsets, slot = {}, 0
    for name in order:
        offsets[name] = slot
        slot += max(sizes[name] - 1, 0) if name in sizes else 1
    return offsets


def one_hot_slots(levels: DataFrame, offsets: Mapping[str, int], sizes: Mapping[str, int]) -> DataFrame:
    """Rows of ``levels`` (``column_name, level_index``) that have a slot, with that ``slot``; the last level has none."""
    last = by_column({c: k - 1 for c, k in sizes.items()})
    slot = by_column({c: offsets[c] for c in sizes}) + F.col("level_index")
    return levels.where(F.col("level_index") < last).withColumn("slot", slot.cast("int"))


def one_hot_entries(df: DataFrame, keys: Sequence[str], order: Sequence[str], vocab: DataFrame,
                    sizes: Mapping[str, int]) -> DataFrame:
    """Non-zero ``(*keys, slot, value)`` entries of the one-hot vector of each row.

    Numeric columns carry their value; a column with levels sets 1.0 at its level's slot and
    nothing for its last level, a null or an unseen value.
    """
    offsets = one_hot_offsets(order, sizes)
    values = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(offsets[c]).alias("slot"), F.col(c).cast("double").alias("value")) for c in order if c not in sizes])))
    values = values.where(F.col("value").isNotNull() & (F.col("value") != 0))
    indexed = index_rows(df, keys, list(sizes), vocab, sizes)
    hot = one_hot_slots(indexed, offsets, sizes).select(*keys, "slot", F.lit(1.0).alias("value"))
    return values.unionByName(hot)


def ordinal_entries(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``(*keys, slot, value)`` for every non-null feature, slot being its position in ``features``."""
    entries = [F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value")) for i, c in enumerate(features)]
    return df.select(*keys, F.inline(F.array(*entries))).where(F.col("value").isNotNull())
