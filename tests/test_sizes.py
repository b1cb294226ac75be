"""Lookup tables, vocabularies and run lists of any size give whole results."""

import datetime as dt

from pyspark.sql import functions as F

from clickframe.functions import with_codes
from clickframe.functions.recode import join_codes
from clickframe.operators.vocab import index_rows, stored_vocabulary
from clickframe.plans import encoding, tables
from clickframe.plans.common import stacked
from clickframe.schema import LABELED_SCHEMA, RECODE_RULES_SCHEMA, UNLABELED_SCHEMA


def test_many_recode_rules(spark):
    # Rules made up for the test; a rule may occur twice, and quotes and backslashes are plain text.
    rules = [("browserid", f"b'{i}\\", i) for i in range(1500)] + [("devid", "d", 7), ("devid", "d", 7), ("devid", None, 1)]
    table = spark.createDataFrame(rules, RECODE_RULES_SCHEMA)
    rows = spark.createDataFrame([(f"b'{i}\\", "d" if i % 2 else None, "x") for i in range(1600)],
                                 "browserid string, devid string, countrycode string")
    for coded in (with_codes(rows, table), join_codes(rows, table)):
        found = {r.browserid: (r.browser_code, r.device_code, r.country_code) for r in coded.collect()}
        assert found == {f"b'{i}\\": (i if i < 1500 else None, 7 if i % 2 else None, None) for i in range(1600)}


def test_many_levels(spark):
    rows = spark.range(100_001).select(F.col("id").cast("string").alias("level_text"))
    vocab, sizes = stored_vocabulary(rows, ["level_text"])
    assert sizes == {"level_text": 100_001}
    indexed = index_rows(rows, [], ["level_text"], vocab, sizes)
    assert indexed.agg(F.count_distinct("level_index"), F.max("level_index")).first() == (100_001, 100_000)


def test_column_without_values_keeps_its_rows(spark, tmp_path):
    # Impressions made up for the test, none of which names a device.
    at = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(str(i), at, 1, i, 1, 1, "a", "IE", None, i % 2) for i in range(4)], LABELED_SCHEMA).write.parquet(
        f"{tmp_path}/labeled_impressions.parquet")
    spark.createDataFrame([("9", at, 1, 1, 1, 1, "b", "IE", None)], UNLABELED_SCHEMA).write.parquet(
        f"{tmp_path}/unlabeled_impressions.parquet")
    spark.createDataFrame([("browserid", "IE", 1)], RECODE_RULES_SCHEMA).write.parquet(f"{tmp_path}/recode_rules.parquet")
    data = str(tmp_path)
    extra = {r.column_name: r.level_index for r in encoding.index_categories(spark, data).where("level IS NULL").collect()}
    assert extra == {"category": 1, "merchant": 1, "countrycode": 2, "devid": 0, "browser_code": 1}
    again = [tuple(r) for r in encoding.reindex_categories(spark, data).where("column_name = 'devid'").collect()]
    assert again == [("devid", 0, 0, 5)]
    slots = {r.slot: r.distinct_values for r in encoding.detect_categorical_slots(spark, data).collect()}
    assert sorted(slots) == list(range(10)) and min(slots.values()) == 0


def test_first_rows_are_the_earliest_of_each_side(spark, small):
    found = tables.first_rows(spark, small)
    for side in ("train", "test"):
        rows = found.where(F.col("split") == side).orderBy("position").collect()
        times = stacked(spark, small).where(F.col("split") == side).orderBy(F.col("datetime").asc_nulls_last()).limit(len(rows))
        assert [r.position for r in rows] == list(range(rows[0].position, rows[0].position + len(rows)))
        assert [r.datetime for r in rows] == [r.datetime for r in times.collect()]
