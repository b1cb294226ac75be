"""Physical plans: no Python evaluation, pruned scans, and no whole-side windows."""

import re

import pytest
from pyspark.sql import functions as F

from clickframe.operators.ordered import running_totals
from clickframe.plans import encoding, profiling
from clickframe.plans.common import stacked
from tests.oracle import jobs_with_sql

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = jobs_with_sql()


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_all_pairs_joins_in_plans(spark, small, name):
    fn, _ = JOBS[name]
    plan = plan_of(fn(spark, small))
    assert not any(node in plan for node in PYTHON_NODES + PAIR_NODES), plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(profiling.key_overlap(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<id:string>" for s in schemas)


def test_side_filter_prunes_the_other_table(spark, small):
    plan = plan_of(stacked(spark, small).where(F.col("split") == "test").select("id"))
    assert "unlabeled_impressions" in plan and "/labeled_impressions" not in plan


def test_a_busy_group_is_numbered_in_several_ranges(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, "busy").otherwise("other").alias("site"), "id")
    spread = running_totals(rows, ["site"], [F.col("id").asc()], {"before": F.lit(1)}, num_partitions=8)
    assert spread.where("site = 'busy'").select(F.max("before")).first()[0] == rows.where("site = 'busy'").count() - 1
    ranges = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in spread.inputFiles()})
    assert ranges.where("site = 'busy'").select("_part").distinct().count() > 3


def test_levels_are_numbered_without_a_window_over_a_column(spark, small):
    for job in (encoding.index_categories, encoding.reindex_categories, encoding.one_hot_layout):
        windows = re.findall(r"\bWindow \[(?:.*row_number|.*\[column_name)[^\n]*", plan_of(job(spark, small)))
        assert not any("row_number" in w for w in windows)
        assert all("_part" in w for w in windows)


def test_profiles_scan_each_table_once(spark, small):
    for df in (profiling.null_counts(spark, small), profiling.value_counts(spark, small),
               profiling.daily_profile(spark, small)):
        plan = plan_of(df)
        assert plan.count("FileScan parquet") == 2, plan
