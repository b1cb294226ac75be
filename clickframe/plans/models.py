"""Click-model jobs: ordinal and one-hot features, five model kinds, tuning and stacking.

Feature encoders are fitted once on both sides stacked together and applied to both.
Ordinal models train on labelled rows whose ten features are all present; one-hot
models on every labelled row, a missing value having no entry in the vector.  Every
distinct unlabelled id is scored: an id on several rows keeps its highest score, and an
id whose features stay incomplete gets a null score.  Inputs are persisted for the passes
of each fit and released afterwards.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.functions import hash_fold
from clickframe.operators import models as M
from clickframe.operators.evaluate import exact_auc
from clickframe.operators.features import feature_width, fit_one_hot_features, fit_ordinal_features
from clickframe.operators.network import fit_network
from clickframe.operators.trees import fit_forest_sizes, fit_trees
from clickframe.operators.vocab import one_hot_offsets
from clickframe.plans.baselines import HOLDOUT_CUTOFF
from clickframe.plans.common import stacked as stacked_rows
from clickframe.plans.runs import SCORE_FILE_SCHEMA
from clickframe.schema import ONE_HOT_BLOCKS, ONE_HOT_ORDER, ORDINAL_FEATURES, TEST, TRAIN
from clickframe.session import ensure_checkpoint_dir, run_dir
from clickframe.sources import tables
from clickframe.sources.sinks import read_csv, write_csv


def stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides stacked, spread over the cores for the model fits' repeated passes."""
    return M.spread(stacked_rows(spark, data_dir))


# Forest sizes compared by the tuning job, in order of preference on a tie.
FOREST_SIZES = [10, 20]
NUM_FOLDS = 3


def _test_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == TEST)


def _labelled_scores(scores: DataFrame) -> DataFrame:
    """Scores with the hard label ``prediction``: 1.0 above one half; null without a score."""
    return scores.withColumn("prediction", (F.col("score") > 0.5).cast("double"))


def _scores(model: PipelineModel, rows: DataFrame, kind: str = "classifier") -> DataFrame:
    """``(id, score)`` per distinct id of ``rows``."""
    scored = model.transform(rows)
    return M.best_per_id(scored.select("id", M.score_column(scored, kind).alias("score")))


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Store a small JSON report of a run next to its output."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string").coalesce(1) \
        .write.mode("errorifexists").text(path)


# ---------------------------------------------------------------- ordinal forest

def ordinal_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """Encoders fitted on all ``rows`` (both sides by default); a 20-tree forest on their complete labelled rows."""
    rows = stacked(spark, data_dir) if rows is None else M.spread(rows)
    with M.persisted(rows) as kept:
        features = fit_ordinal_features(kept, tables.recode_rules(spark, data_dir))
        with M.persisted(M.training_rows(features.transform(kept)).select("features", "label")) as train:
            return features if train.isEmpty() else M.combine(features, M.forest_classifier(20).fit(train))


def ordinal_forest_click_scores(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The end-to-end job: ordinal features, a 20-tree forest, and a submission file of scores.

    Writes ``(id, click)`` as header-less CSV (failing if the target exists), checks the
    written rows against the distinct unlabelled ids, and returns the file's contents.
    """
    rows = stacked(spark, data_dir)
    model = ordinal_model(spark, data_dir, rows)
    scores = _scores(model, _test_rows(rows)).select("id", F.col("score").cast("float").alias("click"))
    path = target or f"{run_dir(spark, 'ordinal_forest_click_scores')}/scores.csv"
    write_csv(scores, path)
    written = read_csv(spark, path, SCORE_FILE_SCHEMA)
    expected = tables.unlabeled(spark, data_dir).select("id").distinct().count()
    found = written.count()
    if found != expected:
        raise RuntimeError(f"score file has {found} rows for {expected} distinct unlabelled ids")
    return written


def model_save_reload_scores(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Save the fitted encoder-and-forest model, load it back, and score with both copies."""
    model = ordinal_model(spark, data_dir)
    path = target or f"{run_dir(spark, 'model_save_reload_scores')}/model"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    test = _test_rows(stacked_rows(spark, data_dir))  # only fits need their rows spread and sorted
    saved = _scores(model, test).withColumnRenamed("score", "score_saved")
    again = _scores(loaded, test).withColumnRenamed("score", "score_loaded")
    return saved.join(again, on="id", how="full").select("id", "score_saved", "score_loaded")


def holdout_auc_by_time(spark: SparkSession, data_dir: str, cutoff: dt.datetime = HOLDOUT_CUTOFF) -> DataFrame:
    """Fit the ordinal forest (and its fill values) on earlier days; AUC on the last day."""
    labeled = tables.labeled(spark, data_dir).where(F.col("datetime").isNotNull())
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    fit_rows = labeled.where(F.col("datetime") < cut).withColumn("split", F.lit(TRAIN))
    held = labeled.where(F.col("datetime") >= cut).withColumn("split", F.lit(TEST))
    model = ordinal_model(spark, data_dir, fit_rows)
    scored = model.transform(held)
    scored = scored.select(F.col("click").alias("label"), M.score_column(scored).alias("score"))
    auc = exact_auc(scored.where(F.col("score").isNotNull()).withColumn("g", F.lit(1)), ["g"])
    counts = labeled.agg(F.count_if(F.col("datetime") < cut).alias("fit_rows"),
                         F.count_if(F.col("datetime") >= cut).alias("test_rows"),
                         F.count_if((F.col("datetime") >= cut) & (F.col("click") == 1)).alias("positives"))
    # Two one-row results meet in a union and one aggregate rather than a join.
    parts = counts.withColumn("auc", F.lit(None).cast("double")).unionByName(
        auc.select(*[F.lit(None).cast("bigint").alias(c) for c in ("fit_rows", "test_rows", "positives")], "auc"))
    return parts.agg(*[F.max(c).alias(c) for c in ("fit_rows", "test_rows", "positives", "auc")])


def decision_tree_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One depth-5 tree on ordinal features whose low-cardinality slots are categorical."""
    rows = stacked(spark, data_dir)
    with M.persisted(rows) as kept:
        features = fit_ordinal_features(kept, tables.recode_rules(spark, data_dir))
        model = _fit_indexed_tree(features, kept)
    return _scores(model, _test_rows(rows))


def _fit_indexed_tree(features: PipelineModel, rows: DataFrame) -> PipelineModel:
    featured = features.transform(rows)
    with M.persisted(M.training_rows(featured)) as train:
        if train.isEmpty():
            return features
        indexer = M.fit_slot_indexer(featured.where(F.col("split") == TRAIN), ORDINAL_FEATURES)
        return M.combine(features, indexer, M.indexed_tree().fit(indexer.transform(train)))


# ---------------------------------------------------------------- one-hot models

ONE_HOT_MODELS = ["forest_regressor", "forest_classifier", "boosted_regressor", "boosted_classifier", "network"]
_KIND = {"forest_regressor": "regressor", "boosted_regressor": "regressor"}


def _fit_one_hot_model(name: str, features: PipelineModel, train: DataFrame, width: int) -> PipelineModel:
    """Fit one of the one-hot model kinds on prepared training rows; returns its stages."""
    if name == "network":
        scaler_model = M.scaler().fit(train)
        net = fit_network(M.network_classifier(width), scaler_model.transform(train))
        return M.combine(features, scaler_model, net)
    estimator = {"forest_regressor": M.forest_regressor, "forest_classifier": M.forest_classifier,
                 "boosted_regressor": M.boosted_regressor, "boosted_classifier": M.boosted_classifier}[name]()
    return M.combine(features, fit_trees(estimator, train))


def fit_one_hot_models(spark: SparkSession, data_dir: str, names: list[str] = ONE_HOT_MODELS
                       ) -> tuple[DataFrame, PipelineModel, int, dict[str, PipelineModel]]:
    """Fit the one-hot encoders once on both sides, then each requested model on labelled rows."""
    ensure_checkpoint_dir(spark)
    rows = stacked(spark, data_dir)
    with M.persisted(rows) as kept:
        features = fit_one_hot_features(kept, tables.recode_rules(spark, data_dir))
        width = feature_width(features, kept)
        with M.persisted(M.training_rows(features.transform(kept), complete=False).select("features", "label")) as train:
            fitted = {name: _fit_one_hot_model(name, features, train, width) for name in names}
    return stacked_rows(spark, data_dir), features, width, fitted  # only fits need their rows spread and sorted


def _one_hot_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows, _, _, fitted = fit_one_hot_models(spark, data_dir, [name])
    return _scores(fitted[name], _test_rows(rows), _KIND.get(name, "classifier"))


def forest_classifier_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tree forest classifier on one-hot features: click probability per unlabelled id."""
    return _one_hot_scores(spark, data_dir, "forest_classifier")


def forest_regressor_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest regression of the 0/1 click on one-hot features; the prediction is the score."""
    return _one_hot_scores(spark, data_dir, "forest_regressor")


def boosted_regressor_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression trees (squared loss) on one-hot features; raw, unclipped predictions."""
    return _one_hot_scores(spark, data_dir, "boosted_regressor")


def boosted_classifier_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted tree classifier (logistic loss) on one-hot features: click probability."""
    return _one_hot_scores(spark, data_dir, "boosted_classifier")


def network_classifier_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network on scaled one-hot features: click probability and hard class."""
    return _labelled_scores(_one_hot_scores(spark, data_dir, "network"))


def one_hot_five_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoders fitted once; five models trained and each scoring every distinct unlabelled id."""
    rows, _, width, fitted = fit_one_hot_models(spark, data_dir)
    write_report(spark, f"{run_dir(spark, 'one_hot_five_model_scores')}/report",
                  {"vector_width": width, "models": list(fitted)})
    test = _test_rows(rows)
    out = None
    for name, model in fitted.items():
        part = _scores(model, test, _KIND.get(name, "classifier")).select(F.lit(name).alias("model"), "id", "score")
        out = part if out is None else out.unionByName(part)
    return out


def _tree_stats(model) -> tuple[int | None, int | None]:
    trees = getattr(model, "getNumTrees", None)
    if trees is None:
        return None, None
    return int(model.getNumTrees), int(model.totalNumNodes)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, input width, size and settings of each fitted model of the one-hot job."""
    _, _, width, fitted = fit_one_hot_models(spark, data_dir)
    out = []
    for name, model in fitted.items():
        last = model.stages[-1]
        num_trees, nodes = _tree_stats(last)
        out.append((name, width, num_trees, nodes, M.settings(last)))
    return spark.createDataFrame(out, "model string, num_features int, num_trees int, total_nodes bigint, settings string")


def _one_hot_importances(features: PipelineModel, forest) -> list[tuple[str, int, float]]:
    """Source column, its slots and the sum of their importances, in slot order."""
    indexer = next(s for s in features.stages if hasattr(s, "labelsArray"))
    sizes = {b: len(labels) for b, labels in zip(ONE_HOT_BLOCKS, indexer.labelsArray)}
    offsets = one_hot_offsets(ONE_HOT_ORDER, sizes)
    importances, out = forest.featureImportances.toArray(), []
    for name in ONE_HOT_ORDER:
        n = max(sizes[name] - 1, 0) if name in sizes else 1
        out.append((name, n, float(sum(importances[offsets[name]:offsets[name] + n]))))
    return out


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the one-hot forest summed over the slots of each source column."""
    _, features, _, fitted = fit_one_hot_models(spark, data_dir, ["forest_classifier"])
    return spark.createDataFrame(_one_hot_importances(features, fitted["forest_classifier"].stages[-1]),
                                 "source string, slots int, importance double")


def forest_importance_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each source column in the ordinal forest and in the one-hot regression forest."""
    forest = ordinal_model(spark, data_dir).stages[-1]
    found = forest.featureImportances.toArray() if hasattr(forest, "featureImportances") else [0.0] * len(ORDINAL_FEATURES)
    rows = [("forest_ordinal", name, 1, float(x)) for name, x in zip(ORDINAL_FEATURES, found)]
    _, features, _, fitted = fit_one_hot_models(spark, data_dir, ["forest_regressor"])
    rows += [("forest_regressor", *r) for r in _one_hot_importances(features, fitted["forest_regressor"].stages[-1])]
    return spark.createDataFrame(rows, "model string, source string, slots int, importance double")


# ---------------------------------------------------------------- tuning

def _folded_training(spark: SparkSession, data_dir: str, rows: DataFrame):
    with M.persisted(rows) as kept:
        features = fit_one_hot_features(kept, tables.recode_rules(spark, data_dir))
    train = (M.training_rows(features.transform(rows), complete=False)
             .withColumn("fold", hash_fold("id", NUM_FOLDS))
             .select("id", "features", "label", "fold").persist(StorageLevel.MEMORY_AND_DISK))
    return features, train


def _auc(model: Model, rows: DataFrame) -> float | None:
    scored = model.transform(rows).select(F.lit(1).alias("g"), "label", M.click_probability().alias("score"))
    auc = exact_auc(scored, ["g"]).select("auc").first()
    return auc[0] if auc else None


def _fold_aucs(train: DataFrame, sizes: list[int]) -> list[tuple[int, float | None, float | None, float | None]]:
    """Each forest size with the mean, lowest and highest of its exact held-out AUCs on the folds.

    A fold without both clicks and non-clicks has no AUC and is left out.
    """
    aucs = {size: [] for size in sizes}
    for fold in range(NUM_FOLDS):
        forests = fit_forest_sizes(M.forest_classifier(), train.where(F.col("fold") != fold), sizes)
        for size, forest in forests.items():
            aucs[size].append(_auc(forest, train.where(F.col("fold") == fold)))
    out = []
    for size, found in aucs.items():
        known = [a for a in found if a is not None]
        out.append((size, sum(known) / len(known), min(known), max(known)) if known else (size, None, None, None))
    return out


def _winner(aucs: list[tuple[int, float | None, float | None, float | None]]) -> int:
    """The forest size with the highest mean AUC; the smaller one on a tie."""
    return max(aucs, key=lambda r: (r[1] or 0, -r[0]))[0]


def cv_grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest held-out AUC of each forest size over three id folds."""
    labeled = tables.labeled(spark, data_dir).withColumn("split", F.lit(TRAIN))
    _, train = _folded_training(spark, data_dir, M.spread(labeled))
    try:
        rows = _fold_aucs(train, FOREST_SIZES)
    finally:
        train.unpersist()
    best = _winner(rows)
    return spark.createDataFrame([(s, m, lo, hi, s == best) for s, m, lo, hi in rows],
                                 "num_trees int, mean_auc double, min_auc double, max_auc double, winner boolean")


def cv_forest_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate forest sizes over id folds, refit the winner on all labelled rows, score."""
    return _tuned_scores(spark, data_dir).withColumnRenamed("score", "click")


def tuned_forest_click_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and hard label of every distinct unlabelled id from the cross-validated forest."""
    return _labelled_scores(_tuned_scores(spark, data_dir))


def _tuned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stacked(spark, data_dir)
    features, train = _folded_training(spark, data_dir, rows)
    try:
        aucs = _fold_aucs(train, FOREST_SIZES)
        best = fit_trees(M.forest_classifier(_winner(aucs)), train)
        train_auc = _auc(best, train)
    finally:
        train.unpersist()
    write_report(spark, f"{run_dir(spark, 'cv_forest_grid_scores')}/report", {
        "mean_auc": {str(size): mean for size, mean, _, _ in aucs},
        "winner_num_trees": best.getNumTrees, "winner_training_auc": train_auc})
    model = M.combine(features, best)
    return _scores(model, _test_rows(rows))


# ---------------------------------------------------------------- stacking

# Base models, and whether each learns from complete rows only.
_BASES = {"forest_classifier": False, "boosted_classifier": False, "decision_tree": True}


def _fit_bases(train: DataFrame) -> dict[str, Model]:
    """One fitted model of each base kind from labelled rows with both kinds of feature vectors."""
    kinds = {"forest_classifier": M.forest_classifier, "boosted_classifier": M.boosted_classifier,
             "decision_tree": M.indexed_tree}
    with M.persisted(train) as kept:
        return {name: kinds[name]().fit(kept.where("complete") if complete else kept) for name, complete in _BASES.items()}


def _with_base_scores(rows: DataFrame, bases: dict[str, Model]) -> DataFrame:
    """``id, label`` of ``rows`` and the score of each base model, which take the same rows one after another."""
    for name, model in bases.items():
        scored = model.transform(rows)
        rows = scored.withColumn(name, M.score_column(scored)).drop("rawPrediction", "probability", "prediction")
    return rows.select("id", "label", *bases)


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """A logistic model over out-of-fold scores of a forest, a boosted model and a tree.

    Each labelled row's base scores come from models fitted without its id fold; the
    unlabelled rows are scored by base models fitted on all labelled rows.  If no labelled
    row is complete there is nothing to combine, and every score is null.
    """
    ensure_checkpoint_dir(spark)
    rows = stacked(spark, data_dir)
    with M.persisted(rows) as kept:
        features = fit_one_hot_features(kept, tables.recode_rules(spark, data_dir))
    ordinal = VectorAssembler(inputCols=ORDINAL_FEATURES, outputCol="ordinal", handleInvalid="keep")
    with M.persisted(ordinal.transform(features.transform(rows))) as featured:
        if M.training_rows(featured).isEmpty():
            return _test_rows(rows).select("id", F.lit(None).cast("double").alias("score")).distinct()
        indexer = M.fit_slot_indexer(featured.where(F.col("split") == TRAIN), ORDINAL_FEATURES, "ordinal")
        ready = indexer.transform(featured).select("split", "id", "click", "complete", "features", "indexed")
        train = M.training_rows(ready, complete=False).withColumn("fold", hash_fold("id", NUM_FOLDS))
        held_out = [_with_base_scores(train.where(F.col("fold") == fold), _fit_bases(train.where(F.col("fold") != fold)))
                    for fold in range(NUM_FOLDS)]
        assemble = VectorAssembler(inputCols=list(_BASES), outputCol="base_scores", handleInvalid="keep")
        with M.persisted(assemble.transform(reduce(DataFrame.unionByName, held_out).dropna(subset=list(_BASES)))) as known:
            combined = M.stacker().fit(known)
        bases = _fit_bases(train)
    test = ordinal.transform(features.transform(_test_rows(rows))).withColumn("label", F.lit(None).cast("double"))
    scored = combined.transform(assemble.transform(_with_base_scores(indexer.transform(test), bases)))
    complete = reduce(Column.__and__, [F.col(name).isNotNull() for name in _BASES])
    return M.best_per_id(scored.select("id", F.when(complete, M.click_probability()).alias("score")))
