from pyspark.sql import functions as F

from clickframe.operators import models as M
from clickframe.operators.models import click_probability
from clickframe.plans import categorical
from clickframe.plans.common import coded
from clickframe.sources import tables


def test_renumbering_sites_and_offers_changes_little(spark, medium):
    rows = coded(spark, medium, tables.labeled(spark, medium))
    renumbered = rows.withColumns({c: F.xxhash64(F.lit(3), c) for c in ("siteid", "offerid")})
    first, second = (categorical.holdout_auc(categorical.categories(r)) for r in (rows, renumbered))
    assert first > 0.65 and abs(first - second) < 0.02


def test_every_id_has_a_score_also_with_new_and_missing_levels(spark, small):
    labeled = categorical.categories(coded(spark, small, tables.labeled(spark, small)))
    model = categorical.fit_categorical(labeled, slots=1 << 10)
    odd = coded(spark, small, tables.unlabeled(spark, small)).withColumns(
        {"siteid": F.lit(-5).cast("bigint"), "datetime": F.lit(None).cast("timestamp_ntz"), "hour_of_day": F.lit(None).cast("int")})
    scored = model.transform(categorical.categories(odd)).select(click_probability().alias("p"))
    assert scored.where("p IS NULL OR p < 0 OR p > 1").count() == 0


def test_scores_and_report(spark, small, tmp_path):
    target = str(tmp_path / "report")
    found = categorical.categorical_logistic_click_scores(spark, small, target)
    assert found.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert found.count() == tables.unlabeled(spark, small).select("id").distinct().count()
    assert "holdout_auc" in spark.read.text(target).first()[0]


def test_partitions_of_a_fit_follow_the_number_of_rows(spark, small, monkeypatch):
    found, persisted = [], M.persisted

    def counted(df):
        found.append(df.rdd.getNumPartitions())
        return persisted(df)

    monkeypatch.setattr(M, "persisted", counted)
    monkeypatch.setattr(M, "PARTITION_ROWS", 50)
    rows = categorical.categories(coded(spark, small, tables.labeled(spark, small)))
    categorical.fit_categorical(rows, slots=64)
    assert found == [M.LEAST_PARTITIONS + rows.count() // 50]
