"""From stored scores to decisions: the best cut of each run, and honest click probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.operators.evaluate import best_thresholds, finite, latest_scores, rising_curve, scored_pairs
from clickframe.plans.runs import PAIRS_CTE
from clickframe.schema import SUBMISSION_RUN
from clickframe.sources import tables


def best_threshold_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold with the highest F1 of every stored run, among all its distinct scores."""
    pairs = scored_pairs(tables.model_scores(spark, data_dir), tables.labeled(spark, data_dir))
    return best_thresholds(pairs, ["run_id", "model"])


BEST_THRESHOLD_BY_RUN_SQL = "WITH" + PAIRS_CTE + """,
cuts AS (
  SELECT run_id, model, score AS threshold, sum(sum(label)) OVER all_of AS positives,
         sum(sum(label)) OVER all_of - sum(sum(label)) OVER up_to AS hits,
         sum(count(*)) OVER all_of - sum(count(*)) OVER up_to AS predicted
  FROM scored GROUP BY run_id, model, score
  WINDOW all_of AS (PARTITION BY run_id, model), up_to AS (PARTITION BY run_id, model ORDER BY score)
),
ranked AS (
  SELECT *, 2 * hits / (predicted + positives) AS f1,
         row_number() OVER (PARTITION BY run_id, model ORDER BY 2 * hits / (predicted + positives) DESC, threshold DESC) AS place
  FROM cuts WHERE positives > 0
)
SELECT run_id, model, threshold, CAST(positives AS BIGINT) AS positives, CAST(predicted AS BIGINT) AS predicted_clicks,
       CASE WHEN predicted > 0 THEN CAST(hits / predicted AS DOUBLE) END AS precision,
       CAST(hits / positives AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1
FROM ranked WHERE place = 1
"""


def calibrated_click_scores(spark: SparkSession, data_dir: str, run: int = SUBMISSION_RUN) -> DataFrame:
    """Click probability of every unlabelled impression that a stored run scored.

    The curve from score to click rate is learned on labelled impressions; without any, probabilities are null.
    """
    scores = tables.model_scores(spark, data_dir).where((F.col("run_id") == run) & finite())
    curve = rising_curve(scored_pairs(scores, tables.labeled(spark, data_dir)))
    wanted = latest_scores(scores, keys=("id",)).join(tables.unlabeled(spark, data_dir).select("id"), on="id", how="left_semi")
    if curve is None:
        return wanted.select("id", "score", F.lit(None).cast("double").alias("probability"))
    return curve.transform(wanted).select("id", "score", "probability")
