"""Property tests over generated impressions: stacking, filling and indexing laws."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from clickframe.operators.profile import column_modes, fill_values
from clickframe.operators.stacking import dedupe_sides, stack_sides
from clickframe.operators.vocab import index_rows, stored_vocabulary
from clickframe.schema import LABELED_SCHEMA, UNLABELED_SCHEMA

# Generated impressions; the text values include made-up odd spellings.
text = st.one_of(st.none(), st.sampled_from(["a", "b", " b", "B", "Edge", "Edge ", "ｅ", ""]))
number = st.one_of(st.none(), st.integers(-3, 12))
when = st.one_of(st.none(), st.datetimes(dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 20)))
impression = st.tuples(st.sampled_from(["i1", "i2", "i3", "i4"]), when, number, number, number, number, text, text, text)
labelled = st.lists(st.tuples(impression, st.sampled_from([0, 1])).map(lambda t: t[0] + (t[1],)), max_size=25)
unlabelled = st.lists(impression, max_size=25)


@settings(max_examples=8, deadline=None)
@given(labelled, unlabelled)
def test_stack_then_split_returns_each_side(spark, train, test):
    a, b = spark.createDataFrame(train, LABELED_SCHEMA), spark.createDataFrame(test, UNLABELED_SCHEMA)
    s = stack_sides(a, b)
    assert s.count() == len(train) + len(test)
    assert sorted(s.where("split = 'train'").drop("split").collect(), key=repr) == sorted(a.collect(), key=repr)
    back = s.where("split = 'test'").drop("split", "click")
    assert sorted(back.collect(), key=repr) == sorted(b.collect(), key=repr)


@settings(max_examples=8, deadline=None)
@given(labelled)
def test_mode_fill_is_idempotent_and_dedupe_is_stable(spark, train):
    a = spark.createDataFrame(train, LABELED_SCHEMA)
    modes = {r.column_name: r.mode for r in column_modes(a, ["siteid", "offerid"]).collect()}
    once = fill_values(a, modes)
    assert sorted(fill_values(once, modes).collect(), key=repr) == sorted(once.collect(), key=repr)
    kept, _ = dedupe_sides(stack_sides(a, spark.createDataFrame([], UNLABELED_SCHEMA)))
    again, quarantine = dedupe_sides(kept)
    assert sorted(again.collect(), key=repr) == sorted(kept.collect(), key=repr) and quarantine.count() == 0


@settings(max_examples=8, deadline=None)
@given(labelled)
def test_index_then_invert_gives_the_value_back(spark, train):
    a = spark.createDataFrame(train, LABELED_SCHEMA)
    columns = ["countrycode", "category"]
    vocab, sizes = stored_vocabulary(a, columns)
    levels = {(r.column_name, r.level_index): r.level for r in vocab.collect()}
    assert len(levels) == sum(sizes.values())
    indexed = index_rows(a, [], columns, vocab, sizes).collect()
    assert len(indexed) == 2 * len(train)
    for r in indexed:
        if r.level is None:
            assert r.level_index == sizes[r.column_name]
        else:
            assert levels[r.column_name, r.level_index] == r.level
