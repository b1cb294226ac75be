"""Feature preparation as part of fitted models: stored whole, repeatable, and safe with columns that hold nothing."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clickframe.operators.features import Preparation
from clickframe.operators.models import fit_slot_indexer
from clickframe.plans import models
from clickframe.schema import RECODE_RULES_SCHEMA
from clickframe.sources import tables


def test_reloaded_preparation_gives_the_same_columns(spark, small, tmp_path):
    rows = tables.unlabeled(spark, small)
    learned = Preparation.fit(rows, tables.recode_rules(spark, small))
    PipelineModel([learned]).save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    before, after = learned.transform(rows), again.transform(rows)
    assert before.dtypes == after.dtypes
    assert before.exceptAll(after).count() == 0 and before.where("device_code IS NULL OR siteid IS NULL").count() == 0


def test_rules_with_two_codes_for_a_value_are_refused(spark, small):
    rules = spark.createDataFrame([("devid", "Mobile", 1), ("devid", "Mobile", 2)], RECODE_RULES_SCHEMA)
    with pytest.raises(ValueError, match="two codes"):
        Preparation.fit(tables.unlabeled(spark, small), rules)


@pytest.fixture()
def without_devices(spark, small, tmp_path):
    for name in ("labeled_impressions", "unlabeled_impressions"):
        table = tables.read_table(spark, small, name)
        table.withColumn("devid", F.lit(None).cast("string")).write.parquet(str(tmp_path / f"{name}.parquet"))
    os.symlink(f"{small}/recode_rules.parquet", tmp_path / "recode_rules.parquet")
    return str(tmp_path)


def test_a_feature_that_is_always_null_gives_null_scores(spark, without_devices):
    ids = tables.unlabeled(spark, without_devices).select("id").distinct().count()
    for job in (models.ordinal_forest_click_scores, models.forest_classifier_one_hot, models.decision_tree_indexed,
                models.stacked_ensemble):
        scores = job(spark, without_devices)
        assert scores.count() == ids and scores.where(F.col(scores.columns[-1]).isNotNull()).count() == 0


def test_scores_do_not_depend_on_session_settings(spark, small):
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("5", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(sorted(models.forest_classifier_one_hot(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_slots_are_marked_from_incomplete_rows_too(spark):
    # Values made up for the test: column a has 12 values, but only 6 of them in rows that also have b.
    rows = spark.createDataFrame([(i % 12, None if i % 2 else i % 3) for i in range(24)], "a int, b int")
    assert set(fit_slot_indexer(rows, ["a", "b"]).categoryMaps) == {1}
