"""A logistic click model in which sites, offers and all other features are true categories.

There are far too many sites and offers for one column each.  Every level is hashed into one of a fixed number of
slots of a sparse vector instead, so no vocabulary is learned, stored or joined, and levels that turn up only when
scoring have a slot too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.functions import positive_label
from clickframe.operators import models as M
from clickframe.operators.evaluate import exact_auc
from clickframe.plans.baselines import HOLDOUT_CUTOFF
from clickframe.plans.common import coded
from clickframe.plans.models import write_report
from clickframe.schema import ORDINAL_FEATURES
from clickframe.session import run_dir
from clickframe.sources import tables

SLOTS = 1 << 18
# Weights are expected to lie about so far from zero: the fewer rows a level has, the closer its weight stays to it.
PRIOR_DEVIATION = 0.2


def categories(rows: DataFrame) -> DataFrame:
    """The ten features of coded rows as text, so that only equality counts; null is a level of its own."""
    return rows.withColumns({f"{c}_level": F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in ORDINAL_FEATURES})


def fit_categorical(labeled: DataFrame, slots: int = SLOTS, deviation: float = PRIOR_DEVIATION) -> PipelineModel:
    """Learn click probabilities from all rows of :func:`categories` with a ``click``."""
    levels = [f"{c}_level" for c in ORDINAL_FEATURES]
    hasher = FeatureHasher(inputCols=levels, outputCol="features", numFeatures=slots)
    # Vectors take far more room than the rows in their files, so partitions go by rows, not by file size.
    rows = hasher.transform(M.spread(labeled.select(*levels, "click"))).select("features", positive_label("click").alias("label"))
    with M.persisted(rows) as train:
        # The penalty is one for all rows together, while the fit takes the mean over rows.
        penalty = 1 / (max(train.count(), 1) * deviation ** 2)
        model = LogisticRegression(maxIter=100, regParam=penalty, standardization=False).fit(train)
    return PipelineModel([hasher, model])


def holdout_auc(labeled: DataFrame, cutoff: dt.datetime = HOLDOUT_CUTOFF) -> float | None:
    """AUC on rows from the cut-off on, of a model fitted on earlier rows; None if either part lacks clicks or non-clicks."""
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    earlier = labeled.where(F.col("datetime") < cut)
    if earlier.select("click").distinct().count() < 2:
        return None
    scored = fit_categorical(earlier).transform(labeled.where(F.col("datetime") >= cut))
    pairs = scored.select(F.lit(1).alias("all"), F.col("click").alias("label"), M.click_probability().alias("score"))
    found = exact_auc(pairs, ["all"]).first()
    return found["auc"] if found else None


def categorical_logistic_click_scores(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Click probability of every distinct unlabelled id; an id with several rows takes the highest.

    A report with the AUC on the last labelled day, of a model fitted on earlier days, is written first.
    """
    labeled = categories(coded(spark, data_dir, tables.labeled(spark, data_dir)))
    write_report(spark, target or f"{run_dir(spark, 'categorical_logistic')}/report", {"holdout_auc": holdout_auc(labeled)})
    test = categories(coded(spark, data_dir, tables.unlabeled(spark, data_dir)))
    return M.best_per_id(fit_categorical(labeled).transform(test).select("id", M.click_probability().alias("score")))
