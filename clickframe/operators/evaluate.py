"""Evaluation operators: usable scores, labelled pairs and exact, tie-aware ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.operators.ordered import running_totals, top_per_group


def usable(score: str = "score"):
    """A score is usable when it is neither null nor NaN."""
    return F.col(score).isNotNull() & ~F.isnan(score)


def finite(score: str = "score"):
    return usable(score) & (F.abs(score) < float("inf"))


def latest_scores(scores: DataFrame, keys: Sequence[str] = ("run_id", "id")) -> DataFrame:
    """One usable score per key: the latest ``scored_at``, then the highest score.

    A single partial aggregation (``max`` over a struct), so repeated keys cost nothing extra.
    """
    best = F.max(F.struct("scored_at", "score")).alias("_b")
    return (scores.where(usable()).groupBy(*keys).agg(best, F.max("model").alias("model"))
            .select(*keys, "model", F.col("_b.score").alias("score")))


def consistent_labels(labeled: DataFrame, key: str = "id", label: str = "click") -> DataFrame:
    """``(key, label)`` for keys whose labelled rows all agree; conflicting keys are left out."""
    per_key = labeled.groupBy(key).agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
    return per_key.where(F.col("lo") == F.col("hi")).select(key, F.col("lo").alias("label"))


def scored_pairs(scores: DataFrame, labeled: DataFrame) -> DataFrame:
    """``(run_id, model, id, label, score)`` for labelled ids a run scored with a usable score."""
    return latest_scores(scores).join(consistent_labels(labeled), on="id", how="inner")


def exact_auc(pairs: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group, a tie counting one half: ``(*group, positives, negatives, auc)``.

    Rows collapse to one per distinct score first; the negatives below each score come
    from a distributed running sum, so no group is ever sorted in a single task.
    Groups without both classes get a null auc.
    """
    by_score = pairs.groupBy(*group_cols, score).agg(
        F.sum(F.col(label).cast("bigint")).alias("pos"), F.sum((1 - F.col(label)).cast("bigint")).alias("neg"))
    ranked = running_totals(by_score, list(group_cols), [F.col(score).asc()], {"neg_below": "neg"})
    agg = ranked.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("_area"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives") * F.col("negatives")))
    return agg.select(*group_cols, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def best_thresholds(pairs: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Per group, the threshold with the highest F1 when scores above it are predicted positive.

    Every distinct score is tried; equal F1 values go to the highest one.  What each predicts follows from running
    sums over the distinct scores, so no group is sorted in a single task.  Groups without a positive are left out.
    """
    by_score = pairs.groupBy(*group_cols, score).agg(
        F.sum(F.col(label).cast("bigint")).alias("pos"), F.count(F.lit(1)).alias("n"))
    sums = running_totals(by_score, list(group_cols), [F.col(score).asc()], {"pos_to": "pos", "n_to": "n"}, inclusive=True)
    totals = by_score.groupBy(*group_cols).agg(F.sum("pos").alias("positives"), F.sum("n").alias("_rows")).where("positives > 0")
    hits, predicted = F.col("positives") - F.col("pos_to"), F.col("_rows") - F.col("n_to")
    cuts = sums.join(totals, list(group_cols)).select(
        *group_cols, F.col(score).alias("threshold"), "positives", predicted.alias("predicted_clicks"),
        F.when(predicted > 0, hits / predicted).alias("precision"), (hits / F.col("positives")).alias("recall"),
        (2 * hits / (predicted + F.col("positives"))).alias("f1"))
    return top_per_group(cuts, group_cols, [F.desc("f1"), F.desc("threshold")], 1).drop("rank")


def rising_curve(pairs: DataFrame, label: str = "label", score: str = "score") -> IsotonicRegressionModel | None:
    """The never-falling function of the score with the least squared error, written to ``probability``; None without pairs.

    Equal scores are averaged first, which the fit weighs by their number.  Between learned scores the
    function runs straight, and it keeps its end values beyond them.
    """
    points = pairs.groupBy(score).agg(F.avg(F.col(label).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol=score, labelCol="rate", weightCol="n", predictionCol="probability").fit(points)


# Exact AUC over a view ``scored(label, score)`` (plus grouping columns), a tie counting one half.
def exact_auc_sql(source: str, group_cols: Sequence[str] = ()) -> str:
    g = ", ".join(group_cols)
    gp = (g + ", ") if g else ""
    part = f"PARTITION BY {g} " if g else ""
    return f"""
by_score AS (
  SELECT {gp}score, sum(label) AS pos, sum(1 - label) AS neg FROM {source} GROUP BY {gp}score
),
ranked AS (
  SELECT {gp}pos, neg, sum(neg) OVER ({part}ORDER BY score) - neg AS neg_below FROM by_score
),
auc AS (
  SELECT {gp}CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN CAST(sum(pos * (neg_below + neg / 2)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
  FROM ranked {"GROUP BY " + g if g else ""}
)"""
