"""Jobs that stack, split, order, deduplicate and recode the impression tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.operators.ordered import positions, top_per_group
from clickframe.operators.stacking import dedupe_checked, except_rows as subtract_rows, recover_rows
from clickframe.plans.common import CODED_CTE, STACKED_CTE, coded, stacked
from clickframe.schema import LABELED_COLUMNS, STACKED_SCHEMA
from clickframe.session import run_dir
from clickframe.sources import tables
from clickframe.sources.sinks import read_partitioned, write_partitioned


def stage_impressions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stack both sides with a side tag and store them as Parquet partitioned by side.

    Later jobs read one side by partition pruning instead of re-reading both inputs.
    Each run writes a new folder (by default under the shared folder), so a rerun never
    deletes what an earlier run wrote; readers take the newest run.
    """
    path = target or f"{run_dir(spark, 'stage_impressions')}/impressions"
    write_partitioned(stacked(spark, data_dir), path, ["split"])
    return read_partitioned(spark, path, STACKED_SCHEMA)


STAGE_IMPRESSIONS_SQL = "WITH" + STACKED_CTE + "\nSELECT * FROM stacked\n"


def recover_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked rows whose id is a labelled id, whatever their side, never multiplied."""
    keys = tables.labeled(spark, data_dir).select("id")
    return recover_rows(stacked(spark, data_dir), keys).select("split", "id", "siteid", "click")


RECOVER_TRAIN_ROWS_SQL = "WITH" + STACKED_CTE + """
SELECT split, id, siteid, click FROM stacked WHERE id IN (SELECT id FROM labeled_impressions)
"""


def recover_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked rows whose id is an unlabelled id, without the label."""
    keys = tables.unlabeled(spark, data_dir).select("id")
    return recover_rows(stacked(spark, data_dir), keys).select("split", "id", "siteid")


RECOVER_TEST_ROWS_SQL = "WITH" + STACKED_CTE + """
SELECT split, id, siteid FROM stacked WHERE id IN (SELECT id FROM unlabeled_impressions)
"""


def except_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stacked rows (without the side tag) that equal no labelled row."""
    rows = stacked(spark, data_dir).drop("split")
    return subtract_rows(rows, tables.labeled(spark, data_dir).select(*LABELED_COLUMNS))


EXCEPT_ROWS_SQL = "WITH" + STACKED_CTE + """
SELECT id, datetime, siteid, offerid, category, merchant, countrycode, browserid, devid, click FROM stacked
EXCEPT
SELECT id, datetime, siteid, offerid, category, merchant, countrycode, browserid, devid, click FROM labeled_impressions
"""


def dedupe_impressions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One row per (side, id): exact repeats collapse; ids whose rows disagree go to quarantine.

    Kept rows and the quarantine (split, id, rows) are written in one pass to a table
    partitioned by ``status``; the kept rows are read back.  Running the job on its own
    output changes nothing.
    """
    s = stacked(spark, data_dir)
    path = target or f"{run_dir(spark, 'dedupe_impressions')}/checked"
    checked = dedupe_checked(s)
    checked.write.mode("errorifexists").partitionBy("status").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).where(F.col("status") == "kept").select(*s.columns)


DEDUPE_IMPRESSIONS_SQL = "WITH" + STACKED_CTE + """,
versions AS (SELECT DISTINCT * FROM stacked),
single AS (SELECT split, id FROM versions GROUP BY split, id HAVING count(*) = 1)
SELECT v.* FROM versions v JOIN single USING (split, id)
"""

def _row_order():
    """Sort order of a side's rows: time (null last), id, then the other columns (null first)."""
    return [F.col("datetime").asc_nulls_last(), F.col("id").asc()] + [
        F.col(c).asc_nulls_first() for c in LABELED_COLUMNS if c not in ("id", "datetime")]


def first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A repeatable preview: the first ``n`` rows of each side by time (null last) and id."""
    top = top_per_group(stacked(spark, data_dir), ["split"], _row_order()[:2], n, rank_col="position")
    return top.select("split", F.col("position").cast("int"), "id", "datetime", "siteid", "click")


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free position of every row within its side, by time, id and the other columns.

    Computed by range partitioning and per-partition offsets, never by one task per side.
    """
    pos = positions(stacked(spark, data_dir), ["split"], _row_order())
    return pos.select("split", "id", "datetime", "position")


ROW_POSITION_SQL = "WITH" + STACKED_CTE + """
SELECT split, id, datetime,
       row_number() OVER (PARTITION BY split ORDER BY datetime ASC NULLS LAST, id ASC, siteid ASC NULLS FIRST,
                          offerid ASC NULLS FIRST, category ASC NULLS FIRST, merchant ASC NULLS FIRST,
                          countrycode ASC NULLS FIRST, browserid ASC NULLS FIRST, devid ASC NULLS FIRST,
                          click ASC NULLS FIRST) AS position
FROM stacked
"""


def recode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of browser, country and device for every row of both sides."""
    return coded(spark, data_dir).select("split", "id", "browser_code", "country_code", "device_code")


RECODE_CATEGORIES_SQL = "WITH" + CODED_CTE + "\nSELECT split, id, browser_code, country_code, device_code FROM coded\n"


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, minute and minute of day of every row of both sides."""
    return coded(spark, data_dir).select("split", "id", "hour_of_day", "minute_of_hour", "hour_min")


TIME_PARTS_SQL = "WITH" + CODED_CTE + "\nSELECT split, id, hour_of_day, minute_of_hour, hour_min FROM coded\n"


def merged_browser_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per merged browser code on each side and on both, rarest first."""
    per_side = coded(spark, data_dir).groupBy("split", "browser_code").agg(F.count(F.lit(1)).alias("rows"))
    # 'both' is summed from the small per-side aggregate, not from another scan.
    both = per_side.groupBy("browser_code").agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("both").alias("split"), "browser_code", "rows")
    return per_side.unionByName(both).orderBy("split", "rows", F.col("browser_code").asc_nulls_last())


MERGED_BROWSER_COUNTS_SQL = "WITH" + CODED_CTE + """
SELECT split, browser_code, count(*) AS rows FROM coded GROUP BY split, browser_code
UNION ALL
SELECT 'both', browser_code, count(*) FROM coded GROUP BY browser_code
"""
