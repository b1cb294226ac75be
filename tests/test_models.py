"""Invariants of the model jobs: one score per id, score ranges, reloads and layouts."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clickframe.operators.features import feature_width, fit_one_hot_features
from clickframe.plans import encoding, models
from clickframe.plans.common import stacked
from clickframe.sources import tables


def distinct_test_ids(spark, data_dir):
    return tables.unlabeled(spark, data_dir).select("id").distinct().count()


def test_ordinal_job_scores_every_id(spark, small):
    out = models.ordinal_forest_click_scores(spark, small)
    assert dict(out.dtypes) == {"id": "string", "click": "float"}
    assert out.count() == out.select("id").distinct().count() == distinct_test_ids(spark, small)
    assert out.where((F.col("click") < 0) | (F.col("click") > 1)).count() == 0


def test_save_and_reload_give_identical_scores(spark, small):
    out = models.model_save_reload_scores(spark, small)
    assert out.count() == distinct_test_ids(spark, small)
    assert out.where(~F.col("score_saved").eqNullSafe(F.col("score_loaded"))).count() == 0
    assert "RepartitionByExpression" not in out._jdf.queryExecution().optimizedPlan().toString()  # scoring sorts no rows


def test_holdout_auc_is_well_above_chance(spark, medium):
    row = models.holdout_auc_by_time(spark, medium).first()
    assert row.fit_rows > row.test_rows > row.positives > 0
    assert row.auc > 0.6


def test_one_hot_pipeline_matches_layout(spark, small):
    rows = stacked(spark, small)
    features = fit_one_hot_features(rows, tables.recode_rules(spark, small))
    width = feature_width(features, rows)
    layout = encoding.one_hot_layout(spark, small)
    assert width == layout.count()
    # The pipeline's vectors hold exactly the entries of the native one-hot assembly.
    dense = features.transform(rows).select("split", "id", F.posexplode(vector_to_array("features")).alias("slot", "value"))
    from_vectors = dense.where((F.col("value") != 0) & ~F.isnan("value"))
    native = encoding.assemble_one_hot(spark, small)
    assert sorted(from_vectors.collect()) == sorted(native.select("split", "id", "slot", "value").collect())


@pytest.mark.parametrize("job", ["forest_classifier_one_hot", "boosted_classifier_one_hot", "decision_tree_indexed"])
def test_classifier_scores_are_probabilities(spark, small, job):
    out = getattr(models, job)(spark, small)
    assert out.count() == out.select("id").distinct().count() == distinct_test_ids(spark, small)
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_decision_tree_has_few_distinct_scores(spark, small):
    assert models.decision_tree_indexed(spark, small).select("score").distinct().count() <= 33


def test_network_prediction_agrees_with_score(spark, small):
    out = models.network_classifier_one_hot(spark, small)
    bad = out.where(F.col("score").isNotNull() & (F.col("prediction") != (F.col("score") > 0.5).cast("double")))
    assert bad.count() == 0


def test_feature_importances_sum_to_one(spark, small):
    rows = models.feature_importance(spark, small).collect()
    assert len(rows) == 10 and all(r.importance >= 0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9


def test_importances_of_two_forests(spark, small):
    rows = models.forest_importance_by_model(spark, small).collect()
    assert len(rows) == 20 and all(r.importance >= 0 and (r.slots or not r.importance) for r in rows)
    for model in ("forest_ordinal", "forest_regressor"):
        assert abs(sum(r.importance for r in rows if r.model == model) - 1) < 1e-9
    layout = {r.source: r["count"] for r in encoding.one_hot_layout(spark, small).groupBy("source").count().collect()}
    assert {r.source: r.slots for r in rows if r.model == "forest_regressor" and r.slots} == layout


def test_tuned_labels_agree_with_the_tuned_scores(spark, small):
    labels = models.tuned_forest_click_labels(spark, small)
    scores = models.cv_forest_grid_scores(spark, small).withColumnRenamed("click", "score")
    assert labels.select("id", "score").exceptAll(scores).count() == 0 and labels.count() == distinct_test_ids(spark, small)
    assert labels.where("score < 0 OR score > 1 OR NOT prediction <=> CAST(score > 0.5 AS DOUBLE)").count() == 0


def test_summary_describes_the_fitted_models(spark, small):
    rows = {r.model: r for r in models.model_summary(spark, small).collect()}
    assert set(rows) == set(models.ONE_HOT_MODELS)
    width = encoding.one_hot_layout(spark, small).count()
    assert all(r.num_features == width for r in rows.values())
    assert rows["network"].num_trees is None and f"{width}" in rows["network"].settings
    for name in models.ONE_HOT_MODELS[:4]:
        assert rows[name].num_trees == 20 and rows[name].total_nodes > 20


def test_cv_metrics_are_ordered_and_one_winner(spark, small):
    rows = models.cv_grid_metrics(spark, small).collect()
    assert sorted(r.num_trees for r in rows) == [10, 20]
    assert sum(r.winner for r in rows) == 1
    for r in rows:
        assert 0 <= r.min_auc <= r.mean_auc <= r.max_auc <= 1


def test_five_models_score_every_id_once(spark, small):
    out = models.one_hot_five_model_scores(spark, small)
    n = distinct_test_ids(spark, small)
    counts = {r.model: (r[1], r[2]) for r in out.groupBy("model").agg(F.count("*"), F.count_distinct("id")).collect()}
    assert set(counts) == set(models.ONE_HOT_MODELS)
    assert all(c == (n, n) for c in counts.values())


def test_stacked_ensemble_scores_every_id(spark, small):
    out = models.stacked_ensemble(spark, small)
    assert out.count() == out.select("id").distinct().count() == distinct_test_ids(spark, small)
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_native_vocabulary_matches_string_indexer_and_inverts(spark, small):
    from pyspark.ml.feature import IndexToString, StringIndexer

    from clickframe.operators.vocab import vocabulary
    from clickframe.plans.common import coded

    rows = coded(spark, small)
    columns = ["category", "merchant", "countrycode", "devid", "browser_code"]
    indexer = StringIndexer(inputCols=columns, outputCols=[f"{c}_i" for c in columns], handleInvalid="keep",
                            stringOrderType="frequencyDesc").fit(rows)
    native = vocabulary(rows, columns).orderBy("level_index").collect()
    assert [list(labels) for labels in indexer.labelsArray] == [
        [r.level for r in native if r.column_name == c] for c in columns]
    indexed = indexer.transform(rows)
    for c, labels in zip(columns, indexer.labelsArray):
        present = indexed.where(F.col(c).isNotNull())
        back = IndexToString(inputCol=f"{c}_i", outputCol=f"{c}_back", labels=list(labels)).transform(present)
        assert back.where(F.col(c).cast("string") != F.col(f"{c}_back")).count() == 0
