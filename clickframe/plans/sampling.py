"""Rebalancing jobs: synthetic minority oversampling of labelled click rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.operators.profile import fill_values, learn_modes
from clickframe.operators.sampling import smote
from clickframe.plans.common import coded
from clickframe.schema import MODE_FILL_COLUMNS, ORDINAL_FEATURES
from clickframe.sources import tables


TIME_FEATURES = ["hour_of_day", "minute_of_hour", "hour_min"]


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with the ten ordinal features, filled with modes learned on labelled rows only."""
    rows = coded(spark, data_dir, tables.labeled(spark, data_dir))
    filled = fill_values(rows, learn_modes(rows, MODE_FILL_COLUMNS))
    complete = F.lit(True)
    for c in ORDINAL_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return filled.where(complete)


def synthetic_clicks(train: DataFrame, k: int = 5, per_row: int = 1, seed: int = 42) -> DataFrame:
    """New click rows ``(id, *ORDINAL_FEATURES)`` like the click rows of ``train`` and their near neighbours.

    Sites, offers and codes are those of the neighbours; only the time of day lies between two rows.  Exact repeats of
    a click row count once.
    """
    clicks = (train.where(F.col("click") == 1).select("id", *ORDINAL_FEATURES).distinct()
              .withColumn("row_key", F.xxhash64("id", *ORDINAL_FEATURES)))
    codes = [c for c in ORDINAL_FEATURES if c not in TIME_FEATURES]
    new = smote(clicks, "row_key", [*codes, "hour_min"], codes=codes, k=k, per_row=per_row, seed=seed)
    minute = F.floor("hour_min")
    times = {"hour_of_day": F.floor(minute / 60), "minute_of_hour": minute % 60, "hour_min": minute}
    name = F.concat(F.lit("synthetic-"), F.col("source_key").cast("string"), F.lit("-"), F.col("draw").cast("string"))
    return new.withColumns(times).select(name.alias("id"), *[F.col(c).cast("double").alias(c) for c in ORDINAL_FEATURES])


def oversample_minority(spark: SparkSession, data_dir: str, k: int = 5, per_row: int = 1, seed: int = 42) -> DataFrame:
    """Labelled training rows plus synthetic click rows between each click row and its near neighbours.

    Only labelled rows are used, so nothing synthetic reaches the unlabelled side.
    Distinct click rows (exact repeats collapse) are the minority set; each makes
    ``per_row`` new rows.
    """
    train = training_features(spark, data_dir)
    synthetic = synthetic_clicks(train, k, per_row, seed).select(
        "id", F.lit(True).alias("synthetic"), F.lit(1).alias("click"), *ORDINAL_FEATURES)
    original = train.select("id", F.lit(False).alias("synthetic"), "click",
                            *[F.col(c).cast("double").alias(c) for c in ORDINAL_FEATURES])
    return original.unionByName(synthetic)
