import os

from clickframe.plans import group_fills
from clickframe.plans.common import coded


def test_shares_add_up_and_only_missing_codes_change(spark, small, tmp_path):
    target = str(tmp_path / "filled")
    rows = group_fills.impute_by_group_rollup(spark, small, target).collect()
    for column in {r.column_name for r in rows}:
        assert abs(sum(r.share for r in rows if r.column_name == column) - 1) < 1e-9
    before, after = coded(spark, small), spark.read.parquet(target)
    assert after.count() == before.count()
    for c in group_fills.CODES:
        missing = sum(r.rows for r in rows if r.column_name == c)
        assert before.where(f"{c} IS NULL").count() == missing and after.where(f"{c} IS NULL").count() == 0
        known = before.where(f"{c} IS NOT NULL").select("split", "id", c)
        assert known.exceptAll(after.select("split", "id", c)).count() == 0


def test_a_column_without_codes_is_reported_as_unfilled(spark, small, tmp_path):
    for name in ("labeled_impressions", "unlabeled_impressions"):
        os.symlink(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    rules = spark.read.parquet(f"{small}/recode_rules.parquet").where("field <> 'devid'")
    rules.write.parquet(str(tmp_path / "recode_rules.parquet"))
    rows = [r for r in group_fills.impute_by_group_rollup(spark, str(tmp_path)).collect() if r.column_name == "device_code"]
    assert [(r.level, r.code, r.share) for r in rows] == [("none", None, 1.0)]
    found = {(r.column_name, r.method): r for r in group_fills.fill_method_accuracy(spark, str(tmp_path)).collect()}
    assert len(found) == 11 and found["device_code", "site"].known == 0 and found["device_code", "site"].accuracy is None
