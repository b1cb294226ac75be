"""Jobs that shape labelled rows for training: labels, folds, time splits and class balance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.functions import hash_fold, positive_label
from clickframe.plans.baselines import HOLDOUT_CUTOFF
from clickframe.sources import tables


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A numeric label where click 1 is always the positive class."""
    return tables.labeled(spark, data_dir).select("id", "click", positive_label("click").alias("label"))


INDEX_LABEL_SQL = """
SELECT id, click, CASE WHEN click IS NULL THEN NULL WHEN click = 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM labeled_impressions
"""


def kfold_assignment(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """A fold number per distinct labelled id, from the MD5 of the id: the same in any engine."""
    ids = tables.labeled(spark, data_dir).select("id").distinct()
    return ids.select("id", hash_fold("id", k).alias("fold"))


KFOLD_ASSIGNMENT_SQL = """
SELECT id, CAST(CAST(concat('0x', substr(md5(id), 1, 8)) AS BIGINT) % 3 AS INTEGER) AS fold
FROM (SELECT DISTINCT id FROM labeled_impressions)
"""


def time_holdout_split(spark: SparkSession, data_dir: str, cutoff: dt.datetime = HOLDOUT_CUTOFF) -> DataFrame:
    """Tag each labelled row 'fit' (before the cut-off), 'holdout' (from it on) or 'undated'."""
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    part = (F.when(F.col("datetime").isNull(), "undated").when(F.col("datetime") < cut, "fit").otherwise("holdout"))
    return tables.labeled(spark, data_dir).select("id", "datetime", part.alias("part"))


TIME_HOLDOUT_SPLIT_SQL = """
SELECT id, datetime,
       CASE WHEN datetime IS NULL THEN 'undated' WHEN datetime < TIMESTAMP '2026-05-14 00:00:00' THEN 'fit'
            ELSE 'holdout' END AS part
FROM labeled_impressions
"""


def drawn(rate: float, seed: int) -> Column:
    """True for every click and each non-click with probability ``rate``, on rows read straight from files.

    The draw is a hash of the seed and the row's place in its file, so the same seed and
    input files give the same rows however the files are split; no shuffle.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return (F.col("click") == 1) | (F.shiftrightunsigned(place, 11) / float(1 << 53) < rate)


def downsample_negatives(spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep every click and each non-click with probability ``rate``, weighted 1/rate."""
    weight = F.when(F.col("click") == 1, F.lit(1.0)).otherwise(F.lit(1.0 / rate))
    return tables.labeled(spark, data_dir).where(drawn(rate, seed)).select("id", "click", weight.alias("weight"))
