from clickframe.plans import sampling
from clickframe.schema import ORDINAL_FEATURES


def test_synthetic_clicks_hold_only_known_codes(spark, small):
    rows = sampling.oversample_minority(spark, small)
    clicks, made = rows.where("NOT synthetic AND click = 1"), rows.where("synthetic")
    assert made.count() == clicks.select("id", *ORDINAL_FEATURES).distinct().count()
    for c in ORDINAL_FEATURES:
        if c not in sampling.TIME_FEATURES:
            assert made.select(c).subtract(clicks.select(c)).count() == 0
    assert made.where("hour_of_day * 60 + minute_of_hour <> hour_min OR hour_min < 0 OR hour_min >= 1440").count() == 0
