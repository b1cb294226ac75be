"""Oversampling and downsampling: exact neighbours on small sets, segments and rates."""

import math
import random

from pyspark.sql import functions as F

from clickframe.operators import sampling as smote_module
from clickframe.operators.sampling import smote
from clickframe.plans import sampling, training_sets
from clickframe.schema import ORDINAL_FEATURES
from clickframe.sources import tables


def test_smote_neighbours_match_brute_force_on_small_sets(spark):
    rng = random.Random(7)
    pts = [(i, rng.uniform(0, 10), rng.uniform(0, 100)) for i in range(6)]
    df = spark.createDataFrame(pts, "key long, a double, b double")
    out = smote(df, "key", ["a", "b"], k=5, per_row=3, projections=2, num_partitions=1).collect()
    by_key = {p[0]: p for p in pts}
    assert len(out) == len(pts) * 3
    for r in out:
        src, nb = by_key[r.source_key], by_key[r.neighbour_key]
        assert src[0] != nb[0]
        # The new row lies on the segment between the row and its neighbour.
        t = (r.a - src[1]) / (nb[1] - src[1])
        assert -1e-9 <= t <= 1 + 1e-9 and abs(src[2] + t * (nb[2] - src[2]) - r.b) < 1e-6
    # Six rows in one partition: every other row is a candidate, so the five nearest are all of them,
    # exactly as a brute-force search over all pairs finds.
    from clickframe.operators.sampling import smote as run
    pairs = run(df, "key", ["a", "b"], k=5, per_row=40, projections=2, num_partitions=1)
    seen = {}
    for r in pairs.collect():
        seen.setdefault(r.source_key, set()).add(r.neighbour_key)
    assert all(seen[p[0]] == {q[0] for q in pts if q[0] != p[0]} for p in pts)


def test_smote_ranks_candidates_before_any_join(spark, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(smote_module, "stored_rows", stored)
    smote(spark.range(20).selectExpr("id AS key", "id * 1.0D AS a"), "key", ["a"])
    assert plans and "Join" not in plans[0]


def test_oversampling_uses_labelled_clicks_only(spark, small):
    out = sampling.oversample_minority(spark, small)
    synthetic = out.where("synthetic")
    clicks = sampling.training_features(spark, small).where("click = 1").select("id", *ORDINAL_FEATURES).distinct()
    assert synthetic.count() == clicks.count()
    assert synthetic.where("click != 1").count() == 0
    unlabeled_ids = tables.unlabeled(spark, small).select("id")
    assert out.where(~F.col("synthetic")).join(unlabeled_ids, "id", "left_semi").count() <= \
        tables.labeled(spark, small).join(unlabeled_ids, "id", "left_semi").count()


def test_downsampling_rate_and_weights(spark, medium):
    out = training_sets.downsample_negatives(spark, medium, rate=0.1, seed=3)
    labeled = tables.labeled(spark, medium)
    n_neg = labeled.where("click = 0").count()
    kept = out.where("click = 0").count()
    assert abs(kept - 0.1 * n_neg) <= 4 * math.sqrt(n_neg * 0.1 * 0.9)
    assert out.where("click = 1").count() == labeled.where("click = 1").count()
    assert out.where("click = 0 AND weight != 10.0").count() == 0
    again = training_sets.downsample_negatives(spark, medium, rate=0.1, seed=3)
    assert sorted(out.collect()) == sorted(again.collect())
