"""Stack labelled and unlabelled impressions, and take them apart again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.schema import LABELED_COLUMNS, STACKED_COLUMNS, TEST, TRAIN


def stack_sides(labeled: DataFrame, unlabeled: DataFrame, label: str = "click") -> DataFrame:
    """Union both sides by name with a ``split`` tag; the unlabelled side gets a null int label.

    Carrying the tag (instead of re-joining on ids later) keeps repeated or shared ids
    on their own side, and a filter on the literal tag prunes the other union branch.
    """
    train = labeled.select(F.lit(TRAIN).alias("split"), *LABELED_COLUMNS)
    test = unlabeled.select(F.lit(TEST).alias("split"), *[c for c in LABELED_COLUMNS if c != label],
                            F.lit(None).cast("int").alias(label))
    return train.unionByName(test).select(*STACKED_COLUMNS)


def side(stacked: DataFrame, split: str) -> DataFrame:
    return stacked.where(F.col("split") == split)


def recover_rows(stacked: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``stacked`` whose key occurs in ``keys``, each at most once.

    A left-semi join never multiplies a row by repeated keys, unlike an inner join, and
    replaces a driver-side ``isin`` list of millions of literals.
    """
    return stacked.join(keys.select(key), on=key, how="left_semi")


def except_rows(rows: DataFrame, remove: DataFrame) -> DataFrame:
    """Distinct rows of ``rows`` that equal no row of ``remove`` (nulls compare equal)."""
    return rows.subtract(remove.select(*rows.columns))


def dedupe_checked(stacked: DataFrame, key: str = "id") -> DataFrame:
    """One row per (split, key) with ``status`` 'kept' (all rows agree) or 'conflict', and ``rows``.

    One aggregation per (split, key): the smallest and largest whole rows agree exactly
    when every row of the key is the same, so no row set is ever collected.  Kept keys
    carry their columns; conflicting keys carry nulls.
    """
    value_cols = [c for c in stacked.columns if c not in ("split", key)]
    row = F.struct(*value_cols)
    grouped = stacked.groupBy("split", key).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("rows"))
    same = F.col("_lo") == F.col("_hi")
    return grouped.select(
        "split", key, *[F.when(same, F.col(f"_lo.{c}")).alias(c) for c in value_cols], "rows",
        F.when(same, "kept").otherwise("conflict").alias("status"))


def dedupe_sides(stacked: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats per (split, key); ids whose rows still disagree are quarantined.

    Returns ``(kept, quarantine)``; quarantine has one row per id with its number of rows.
    """
    checked = dedupe_checked(stacked, key)
    kept = checked.where(F.col("status") == "kept").select(*stacked.columns)
    quarantine = checked.where(F.col("status") == "conflict").select("split", key, "rows")
    return kept, quarantine
