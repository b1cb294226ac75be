"""Results that must not depend on how rows are split or on how many there are."""

import random

import pytest
from pyspark.sql import functions as F

from clickframe.operators.evaluate import exact_auc
from clickframe.operators.models import spread
from clickframe.plans.feed import load_labeled_feed
from clickframe.plans.training_sets import downsample_negatives
from clickframe.sources.feed import parse_feed


def test_auc_of_many_distinct_scores(spark):
    pick = random.Random(2)
    rows = [(i % 2, int(pick.random() < 0.3), pick.random()) for i in range(50_000)]
    found = exact_auc(spark.createDataFrame(rows, "run int, label int, score double"), ["run"]).collect()
    for run in (0, 1):
        ranked = [label for r, label, _ in sorted(rows, key=lambda r: r[2]) if r == run]
        positives = sum(ranked)
        ranks = sum(i for i, label in enumerate(ranked, 1) if label)
        area = (ranks - positives * (positives + 1) / 2) / (positives * (len(ranked) - positives))
        assert next(r.auc for r in found if r.run == run) == pytest.approx(area, abs=1e-12)


def test_sampling_ignores_file_splits(spark, medium):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        whole = sorted(downsample_negatives(spark, medium).collect())
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert sorted(downsample_negatives(spark, medium).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_spread_rows_have_fixed_places(spark):
    rows = spark.range(1000).select((F.col("id") % 300).alias("a"), F.when(F.col("id") % 7 > 0, F.col("id") % 10).alias("b"))
    places = [spread(rows.repartition(n)).withColumn("place", F.monotonically_increasing_id()).collect() for n in (2, 5)]
    assert places[0] == places[1]


def test_line_ends_inside_values_are_rejected(spark):
    # Feed lines made up for the test.
    name, header = "landing/unlabeled/x.csv", "ID,datetime,siteid,offerid,category,merchant,countrycode,browserid,devid"
    lines = [header, "a,,1\r,1,1,1,a,IE,Mobile", "b,2026-05-04 10:00:00\r,1,1,1,1,a,IE,Mobile", "c,,1,1,1,1,a,IE,Mobile\r"]
    feed = spark.createDataFrame([(name, i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no bigint, line string")
    found = {r.line_no: r.reason for r in parse_feed(feed, "unlabeled").collect()}
    assert found == {2: "bad_number", 3: "bad_timestamp", 4: None}


def test_empty_feed(spark, tmp_path):
    spark.createDataFrame([], "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/impression_feed.parquet")
    assert load_labeled_feed(spark, str(tmp_path)).count() == 0
