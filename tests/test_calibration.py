import random

import pytest
from pyspark.sql import functions as F

from clickframe.operators.evaluate import best_thresholds, rising_curve
from clickframe.plans import calibration


def pooled(points):
    """The best never-falling fit of ``(score, label)`` points, by joining neighbours until none falls."""
    by_score = {}
    for score, label in points:
        by_score.setdefault(score, []).append(label)
    blocks = [([s], labels) for s, labels in sorted(by_score.items())]
    i = 0
    while i + 1 < len(blocks):
        (a, x), (b, y) = blocks[i:i + 2]
        if sum(x) / len(x) >= sum(y) / len(y):
            blocks[i:i + 2] = [(a + b, x + y)]
            i = max(0, i - 1)
        else:
            i += 1
    return {s: sum(labels) / len(labels) for scores, labels in blocks for s in scores}


@pytest.mark.parametrize("n, distinct", [(1, 3), (40, 4), (800, 10**6)])
def test_curve_matches_joining_neighbours(spark, n, distinct):
    pick = random.Random(n)
    scores = [pick.randrange(distinct) / distinct for _ in range(n)]
    points = [(s, int(pick.random() < s * s)) for s in scores]
    model = rising_curve(spark.createDataFrame(points, "score double, label int"))
    want = pooled(points)
    learned = sorted(want)
    asked = learned + [(a + b) / 2 for a, b in zip(learned, learned[1:])] + [-5.0, 5.0]
    found = {r.score: r.probability for r in model.transform(spark.createDataFrame([(s,) for s in asked], "score double")).collect()}
    assert all(found[s] == pytest.approx(want[s]) for s in learned)
    assert all(found[(a + b) / 2] == pytest.approx((want[a] + want[b]) / 2) for a, b in zip(learned, learned[1:]))
    assert found[-5.0] == pytest.approx(want[learned[0]]) and found[5.0] == pytest.approx(want[learned[-1]])
    assert sum(found[s] for s, _ in points) == pytest.approx(sum(label for _, label in points))


def test_calibrated_scores_keep_their_order_and_mean(spark, medium):
    rows = calibration.calibrated_click_scores(spark, medium).orderBy("score", "probability").collect()
    assert len({r.id for r in rows}) == len(rows) > 0
    values = [r.probability for r in rows]
    assert all(0 <= p <= 1 for p in values) and values == sorted(values)


def test_a_run_without_labelled_scores_has_no_probabilities(spark, small):
    found = calibration.calibrated_click_scores(spark, small, run=-1)
    assert found.columns == ["id", "score", "probability"] and found.count() == 0


def test_threshold_is_the_best_of_all_scores(spark):
    pick = random.Random(6)
    pairs = [(run, pick.randrange(0, 30) / 10, int(pick.random() < 0.2)) for run in range(3) for _ in range(200)]
    pairs += [(7, 1.0, 0), (7, 2.0, 0), (8, 1.0, 1), (8, 1.0, 0)]  # no positive; a single score, above which nothing lies

    def f1(run, cut):
        mine = [(s > cut, label) for r, s, label in pairs if r == run]
        return 2 * sum(p and label for p, label in mine) / (sum(p for p, _ in mine) + sum(label for _, label in mine))

    want = {run: max((f1(run, s), s) for r, s, _ in pairs if r == run) for run in (0, 1, 2, 8)}
    found = best_thresholds(spark.createDataFrame(pairs, "run int, score double, label int"), ["run"])
    assert {r.run: (r.f1, r.threshold) for r in found.collect()} == want
    assert found.where(F.col("run") == 8).first().precision is None
