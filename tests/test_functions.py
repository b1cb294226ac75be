"""Edge cases of the column functions and small operators, on rows built here."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window, functions as F

from clickframe.functions import add_codes, code_maps, hash_fold, positive_label, time_parts
from clickframe.operators.ordered import positions, running_totals
from clickframe.operators.profile import column_modes, fill_values
from clickframe.operators.stacking import dedupe_sides, stack_sides
from clickframe.schema import LABELED_SCHEMA, RECODE_RULES_SCHEMA, UNLABELED_SCHEMA

RULES = [("browserid", "Internet Explorer", 1), ("browserid", "InternetExplorer", 1), ("browserid", "IE", 1),
         ("browserid", "Firefox", 2), ("browserid", "Mozilla", 2), ("browserid", "Mozilla Firefox", 2),
         ("browserid", "Google Chrome", 3), ("browserid", "Chrome", 3), ("browserid", "Safari", 4),
         ("browserid", "Edge", 5), ("browserid", "Opera", 6),
         ("countrycode", "a", 1), ("countrycode", "b", 2), ("countrycode", "c", 3), ("countrycode", "d", 4),
         ("countrycode", "e", 5), ("countrycode", "f", 6),
         ("devid", "Mobile", 1), ("devid", "Tablet", 2), ("devid", "Desktop", 3)]

T = dt.datetime
# Seven impressions made up for the tests: ties, unknown spellings and nulls.
ROWS = [
    ("r1", T(2024, 1, 1, 0, 0, 0), 9, 1, 9, 1, "a", "IE", "Mobile", 1),
    ("r2", T(2024, 1, 1, 23, 59, 59), 9, 2, 9, 1, "b", "InternetExplorer", "Tablet", 1),
    ("r3", T(2024, 1, 2, 12, 30, 45), 10, 3, 10, 2, "c", "Internet Explorer", "Desktop", 1),
    ("r4", T(2024, 1, 2, 12, 30, 45), 10, 4, 10, 2, "f", "Mozilla", "Mobile", 0),
    ("r5", T(2024, 1, 3, 6, 5, 0), None, 5, 3, 2, "z", "chrome", None, 0),
]
TEST_ROWS = [
    ("r6", T(2024, 1, 24, 18, 0, 0), None, 6, 77, 1, "d", "Google Chrome", "Tablet"),
    ("r7", None, None, 7, 3, 3, None, None, "Tablet"),
]


def stacked(spark):
    return stack_sides(spark.createDataFrame(ROWS, LABELED_SCHEMA), spark.createDataFrame(TEST_ROWS, UNLABELED_SCHEMA))


def test_codes_are_exact_matches(spark):
    maps = code_maps(spark.createDataFrame(RULES, RECODE_RULES_SCHEMA))
    out = add_codes(stacked(spark), maps).orderBy("id").collect()
    assert [r.browser_code for r in out] == [1, 1, 1, 2, None, 3, None]
    assert [r.country_code for r in out] == [1, 2, 3, 6, None, 4, None]
    assert [r.device_code for r in out] == [1, 2, 3, 1, None, 2, 2]


def test_odd_spellings_do_not_match(spark):
    maps = code_maps(spark.createDataFrame(RULES, RECODE_RULES_SCHEMA))
    # Made-up browser strings: case, trailing space, no-break space and full-width letters.
    odd = ["chrome", "Edge ", "Fire fox", "Edge ", "Ｅｄｇｅ", "Edge"]
    df = spark.createDataFrame([(x,) for x in odd], "browserid string").withColumn("countrycode", F.lit("B")) \
        .withColumn("devid", F.lit("mobile"))
    out = add_codes(df, maps).collect()
    assert [r.browser_code for r in out] == [None, None, None, None, None, 5]
    assert all(r.country_code is None and r.device_code is None for r in out)


def test_time_parts(spark):
    out = stacked(spark).select("id", *[c.alias(n) for n, c in time_parts("datetime").items()]).orderBy("id").collect()
    assert [r.hour_min for r in out] == [0, 1439, 750, 750, 365, 1080, None]


def test_mode_ignores_null_and_breaks_ties_low(spark):
    modes = {r.column_name: (r.mode, r.rows) for r in column_modes(stacked(spark), ["siteid"]).collect()}
    assert modes["siteid"] == (9, 2)


def test_mode_of_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x bigint")
    assert column_modes(df, ["x"]).collect()[0].asDict() == {"column_name": "x", "mode": None, "rows": 0}


def test_fill_is_idempotent(spark):
    once = fill_values(stacked(spark), {"siteid": 3696590})
    twice = fill_values(once, {"siteid": 3696590})
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("siteid").isNull()).count() == 0


def test_positive_label_keeps_click_positive(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (0,), (None,)], "click int")
    assert [r[0] for r in df.select(positive_label("click")).collect()] == [1.0, 1.0, 1.0, 0.0, None]


def test_hash_fold_matches_md5_rule(spark):
    import hashlib
    ids = ["IM0K3Z8Q1A2B", "r1", "é"]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id string").select(hash_fold("id", 3)).collect()]
    assert got == [int(hashlib.md5(i.encode()).hexdigest()[:8], 16) % 3 for i in ids]


def test_stack_then_split_returns_inputs(spark):
    s = stacked(spark)
    assert s.where("split = 'train'").count() == len(ROWS)
    assert s.where("split = 'test'").where(F.col("click").isNull()).count() == len(TEST_ROWS)


def test_dedupe_quarantines_conflicts(spark):
    rows = ROWS + [ROWS[0], ("r2",) + ROWS[1][1:-1] + (0,)]
    s = stack_sides(spark.createDataFrame(rows, LABELED_SCHEMA), spark.createDataFrame(TEST_ROWS, UNLABELED_SCHEMA))
    kept, quarantine = dedupe_sides(s)
    assert sorted(r.id for r in kept.where("split = 'train'").collect()) == ["r1", "r3", "r4", "r5"]
    assert [(r.id, r.rows) for r in quarantine.collect()] == [("r2", 2)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 20), st.integers(0, 3)),
                min_size=1, max_size=200))
def test_running_totals_match_a_window(spark, rows):
    df = spark.createDataFrame(rows, "g string, t int, v int").groupBy("g", "t").agg(F.sum("v").alias("v"))
    got = running_totals(df, ["g"], [F.col("t").asc()], {"before": "v"}, prev_of="t", num_partitions=3)
    w = Window.partitionBy("g").orderBy("t")
    want = df.select("g", "t", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                     .alias("before"), F.lag("t").over(w).alias("prev_t"))
    assert sorted(map(tuple, got.select("g", "t", "before", "prev_t").collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def test_positions_have_no_gaps(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), (F.col("id") % 17).alias("t"))
    pos = positions(df, ["g"], [F.col("t").asc()], num_partitions=5)
    stats = pos.groupBy("g").agg(F.min("position"), F.max("position"), F.count("*"), F.count_distinct("position"))
    for r in stats.collect():
        assert r[1] == 1 and r[2] == r[3] == r[4]


def test_scale_settings_bound_partitions():
    from clickframe.session import scale_settings

    huge = scale_settings(100 * 1024 ** 4, 8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 100_000
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(scale_settings(10 ** 6, 8)["spark.sql.shuffle.partitions"]) == 16


def test_command_line_lists_jobs():
    from clickframe.__main__ import jobs

    registry = jobs()
    assert {"ordinal_forest_click_scores", "null_counts", "stream_feed_ingest"} <= set(registry)
    assert "ordinal_model" not in registry and "load_feed" not in registry
