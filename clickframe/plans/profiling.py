"""Profiling jobs: counts, frequency tables, null audits, time ranges and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickframe.operators.ordered import top_per_group
from clickframe.operators.profile import frequencies, melt, null_counts_wide
from clickframe.plans.common import CODED_CTE, STACKED_CTE, coded, stacked
from clickframe.schema import CATEGORICAL_COLUMNS, LABELED_COLUMNS, TEST, TRAIN
from clickframe.sources import tables


def row_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per side, and for both sides together ('both')."""
    s = stacked(spark, data_dir)
    out = s.rollup("split").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
    return out.select(F.coalesce("split", F.lit("both")).alias("split"), "rows", "distinct_ids")


ROW_COUNTS_BY_SPLIT_SQL = "WITH" + STACKED_CTE + """
SELECT split, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM stacked GROUP BY split
UNION ALL
SELECT 'both', count(*), count(DISTINCT id) FROM stacked
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split, column and value (as text; null its own value) of every categorical column."""
    s = stacked(spark, data_dir)
    freq = frequencies(s, ["split"], CATEGORICAL_COLUMNS + ["click"])
    return freq.where((F.col("column_name") != "click") | (F.col("split") == TRAIN))


_VALUE_COLUMNS = CATEGORICAL_COLUMNS + ["click"]
VALUE_COUNTS_SQL = "WITH" + STACKED_CTE + ",\nlong AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT split, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM stacked"
    + (" WHERE split = 'train'" if c == "click" else "") for c in _VALUE_COLUMNS) + """
)
SELECT split, column_name, value, count(*) AS rows FROM long GROUP BY split, column_name, value
"""


def cardinality_with_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column and side (and 'both'), counting null as one value."""
    s = stacked(spark, data_dir)
    cols = ["id"] + CATEGORICAL_COLUMNS + ["click"]
    levels = (melt(s, ["split"], cols).where((F.col("column_name") != "click") | (F.col("split") == TRAIN))
              .select("split", "column_name", "value").distinct())
    per_side = levels.groupBy("split", "column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.max(F.col("value").isNull()).alias("has_null"))
    both = (levels.where(F.col("column_name") != "click").groupBy("column_name")
            .agg((F.count_distinct("value") + F.max(F.col("value").isNull()).cast("bigint")).alias("distinct_values"),
                 F.max(F.col("value").isNull()).alias("has_null"))
            .select(F.lit("both").alias("split"), "column_name", "distinct_values", "has_null"))
    return per_side.unionByName(both)


_CARD_COLUMNS = ["id"] + CATEGORICAL_COLUMNS + ["click"]
CARDINALITY_WITH_NULL_SQL = "WITH" + STACKED_CTE + ",\nlong AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT split, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM stacked"
    + (" WHERE split = 'train'" if c == "click" else "") for c in _CARD_COLUMNS) + """
)
SELECT split, column_name,
       count(DISTINCT value) + CAST(max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       bool_or(value IS NULL) AS has_null
FROM long GROUP BY split, column_name
UNION ALL
SELECT 'both', column_name,
       count(DISTINCT value) + CAST(max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       bool_or(value IS NULL)
FROM long WHERE column_name <> 'click' GROUP BY column_name
"""


def time_range_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last impression time per side, and whether the test side follows the train side."""
    s = stacked(spark, data_dir)
    per_side = s.groupBy("split").agg(
        F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time"),
        F.count_if(F.col("datetime").isNull()).alias("null_times"))
    # Two rows at most: an unpartitioned window over the aggregate is free.
    train_last = F.max(F.when(F.col("split") == TRAIN, F.col("last_time"))).over(Window.partitionBy())
    follows = F.when(F.col("split") == TRAIN, F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("first_time") > train_last, F.lit(False)))
    return per_side.select("split", "first_time", "last_time", "null_times", follows.alias("follows"))


TIME_RANGE_BY_SPLIT_SQL = "WITH" + STACKED_CTE + """,
per_side AS (
  SELECT split, min(datetime) AS first_time, max(datetime) AS last_time,
         count(*) FILTER (WHERE datetime IS NULL) AS null_times
  FROM stacked GROUP BY split
)
SELECT p.split, p.first_time, p.last_time, p.null_times,
       CASE WHEN p.split = 'train' THEN NULL
            ELSE coalesce(p.first_time > (SELECT last_time FROM per_side WHERE split = 'train'), false) END AS follows
FROM per_side p
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per click value of the labelled impressions, and each value's share."""
    counts = tables.labeled(spark, data_dir).groupBy("click").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("click", "rows", (F.col("rows") / total).alias("share"))


CLASS_BALANCE_SQL = """
SELECT click, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM labeled_impressions GROUP BY click
"""

_NULL_COUNT_COLUMNS = LABELED_COLUMNS + ["browser_code", "country_code", "device_code", "hour_of_day"]


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per side and column, raw and recoded, from a single aggregation."""
    wide = null_counts_wide(coded(spark, data_dir), ["split"], _NULL_COUNT_COLUMNS)
    long = wide.unpivot(["split", "rows"], _NULL_COUNT_COLUMNS, "column_name", "nulls")
    return (long.where((F.col("column_name") != "click") | (F.col("split") == TRAIN))
            .select("split", "column_name", F.col("nulls").cast("bigint").alias("nulls"), "rows"))


NULL_COUNTS_SQL = "WITH" + CODED_CTE + ",\nlong AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT split, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows"
    f" FROM coded{' WHERE split = ' + repr(TRAIN) if c == 'click' else ''} GROUP BY split"
    for c in _NULL_COUNT_COLUMNS) + "\n)\nSELECT split, column_name, nulls, rows FROM long\n"


def rarest_values(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` rarest values of each categorical column over both sides (ties by text, null last)."""
    freq = frequencies(stacked(spark, data_dir), [], CATEGORICAL_COLUMNS)
    ranked = top_per_group(freq, ["column_name"], [F.col("rows").asc(), F.col("value").asc_nulls_last()], k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "rows")


RAREST_VALUES_SQL = "WITH" + STACKED_CTE + ",\nlong AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM stacked" for c in CATEGORICAL_COLUMNS) + """
),
freq AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value),
ranked AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows ASC, value ASC NULLS LAST) AS INTEGER) AS rank,
         value, rows
  FROM freq
)
SELECT * FROM ranked WHERE rank <= 20
"""

# Most common values kept per column.
TOP_K = {"siteid": 10, "offerid": 100}


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 sites and top 100 offers over both sides, null its own value."""
    freq = frequencies(stacked(spark, data_dir), [], list(TOP_K), value_type="bigint")
    ranked = top_per_group(freq, ["column_name"], [F.col("rows").desc(), F.col("value").asc_nulls_last()],
                           max(TOP_K.values()))
    keep = F.lit(False)
    for column, k in TOP_K.items():
        keep = keep | ((F.col("column_name") == column) & (F.col("rank") <= k))
    return ranked.where(keep).select("column_name", F.col("rank").cast("int"), "value", "rows")


TOP_K_VALUES_SQL = "WITH" + STACKED_CTE + """,
long AS (
  SELECT 'siteid' AS column_name, siteid AS value FROM stacked
  UNION ALL SELECT 'offerid', offerid FROM stacked
),
freq AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY column_name, value),
ranked AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
         value, rows
  FROM freq
)
SELECT * FROM ranked WHERE (column_name = 'siteid' AND rank <= 10) OR (column_name = 'offerid' AND rank <= 100)
"""


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per side and the number found on both, from one shuffle on id."""
    per_id = stacked(spark, data_dir).groupBy("id").agg(
        F.max(F.col("split") == TRAIN).alias("l"), F.max(F.col("split") == TEST).alias("u"))
    return per_id.agg(F.count_if("l").alias("labeled_ids"), F.count_if("u").alias("unlabeled_ids"),
                      F.count_if(F.col("l") & F.col("u")).alias("shared_ids"))


KEY_OVERLAP_SQL = """
SELECT (SELECT count(DISTINCT id) FROM labeled_impressions) AS labeled_ids,
       (SELECT count(DISTINCT id) FROM unlabeled_impressions) AS unlabeled_ids,
       (SELECT count(*) FROM (SELECT DISTINCT id FROM labeled_impressions
                              INTERSECT SELECT DISTINCT id FROM unlabeled_impressions)) AS shared_ids
"""


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled ids that are also labelled, or that have rows at or before the last labelled time."""
    s = stacked(spark, data_dir)
    last_labeled = tables.labeled(spark, data_dir).agg(F.max("datetime")).scalar()
    per_id = s.groupBy("id").agg(
        F.max(F.col("split") == TEST).alias("in_test"),
        F.max(F.col("split") == TRAIN).alias("shared_id"),
        F.count_if((F.col("split") == TEST) & (F.col("datetime") <= last_labeled)).alias("early_rows"))
    return (per_id.where(F.col("in_test") & (F.col("shared_id") | (F.col("early_rows") > 0)))
            .select("id", "shared_id", "early_rows"))


SPLIT_LEAKAGE_CHECK_SQL = """
WITH t AS (SELECT max(datetime) AS last_time FROM labeled_impressions),
ids AS (
  SELECT u.id,
         u.id IN (SELECT id FROM labeled_impressions) AS shared_id,
         count(*) FILTER (WHERE u.datetime <= (SELECT last_time FROM t)) AS early_rows
  FROM unlabeled_impressions u GROUP BY u.id
)
SELECT id, shared_id, early_rows FROM ids WHERE shared_id OR early_rows > 0
"""


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with more than one row on a side: exact repeats versus conflicting versions."""
    s = stacked(spark, data_dir)
    versions = s.groupBy(*s.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("split", "id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"), F.count_distinct("click").alias("click_values"))
    return per_id.where(F.col("rows") > 1).select(
        "split", "id", F.col("rows").cast("bigint"), "versions", (F.col("versions") > 1).alias("conflicting"),
        F.when(F.col("split") == TRAIN, F.col("click_values")).alias("click_values"))


DUPLICATE_ID_REPORT_SQL = "WITH" + STACKED_CTE + """,
versions AS (SELECT *, count(*) AS n FROM stacked GROUP BY ALL)
SELECT split, id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, count(*) > 1 AS conflicting,
       CASE WHEN split = 'train' THEN count(DISTINCT click) END AS click_values
FROM versions GROUP BY split, id HAVING sum(n) > 1
"""


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels present among unlabelled rows but never among labelled ones, with their row counts."""
    long = melt(stacked(spark, data_dir), ["split"], CATEGORICAL_COLUMNS).where(F.col("value").isNotNull())
    per_level = long.groupBy("column_name", "value").agg(
        F.count_if(F.col("split") == TEST).alias("test_rows"), F.count_if(F.col("split") == TRAIN).alias("train_rows"))
    return per_level.where((F.col("train_rows") == 0) & (F.col("test_rows") > 0)).select("column_name", "value", "test_rows")


UNSEEN_LEVELS_SQL = "WITH" + STACKED_CTE + ",\nlong AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT split, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM stacked WHERE {c} IS NOT NULL"
    for c in CATEGORICAL_COLUMNS) + """
)
SELECT column_name, value, count(*) FILTER (WHERE split = 'test') AS test_rows
FROM long GROUP BY column_name, value
HAVING count(*) FILTER (WHERE split = 'train') = 0 AND count(*) FILTER (WHERE split = 'test') > 0
"""


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side and day: rows, clicks, missing fields and distinct sites."""
    s = stacked(spark, data_dir)
    return s.groupBy("split", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("click").cast("bigint").alias("clicks"),
        F.count_if(F.col("siteid").isNull()).alias("null_site"),
        F.count_if(F.col("browserid").isNull()).alias("null_browser"),
        F.count_if(F.col("devid").isNull()).alias("null_device"),
        F.count_distinct("siteid").alias("distinct_sites"))


DAILY_PROFILE_SQL = "WITH" + STACKED_CTE + """
SELECT split, CAST(datetime AS DATE) AS day, count(*) AS rows, CAST(sum(click) AS BIGINT) AS clicks,
       count(*) FILTER (WHERE siteid IS NULL) AS null_site,
       count(*) FILTER (WHERE browserid IS NULL) AS null_browser,
       count(*) FILTER (WHERE devid IS NULL) AS null_device,
       count(DISTINCT siteid) AS distinct_sites
FROM stacked GROUP BY split, CAST(datetime AS DATE)
"""

_DRIFT_COLUMNS = ["country_code", "browser_code", "device_code", "category"]


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows of each level on each side, and the change from labelled to unlabelled."""
    c = coded(spark, data_dir)
    long = melt(c, ["split"], _DRIFT_COLUMNS, name="column_name", value="level")
    per_level = long.groupBy("column_name", "level").agg(
        F.count_if(F.col("split") == TRAIN).alias("train_rows"), F.count_if(F.col("split") == TEST).alias("test_rows"))
    # Each column's levels partition the rows, so the side totals come from the aggregate itself.
    per_column = Window.partitionBy("column_name")
    train_share = F.col("train_rows") / F.sum("train_rows").over(per_column)
    test_share = F.col("test_rows") / F.sum("test_rows").over(per_column)
    return per_level.select("column_name", "level", train_share.alias("train_share"), test_share.alias("test_share"),
                            (test_share - train_share).alias("diff"))


CATEGORY_DRIFT_SQL = "WITH" + CODED_CTE + ",\nlong AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT split, '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM coded" for c in _DRIFT_COLUMNS) + """
),
n AS (SELECT count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test FROM coded),
per_level AS (
  SELECT column_name, level, count(*) FILTER (WHERE split = 'train') AS train_rows,
         count(*) FILTER (WHERE split = 'test') AS test_rows
  FROM long GROUP BY column_name, level
)
SELECT column_name, level, train_rows / n_train AS train_share, test_rows / n_test AS test_share,
       test_rows / n_test - train_rows / n_train AS diff
FROM per_level, n
"""


def offer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers seen with more than one category or merchant."""
    s = stacked(spark, data_dir).where(F.col("offerid").isNotNull())
    per_offer = s.groupBy("offerid").agg(
        F.count_distinct("category").alias("categories"), F.count_distinct("merchant").alias("merchants"),
        F.count(F.lit(1)).alias("rows"))
    return per_offer.where((F.col("categories") > 1) | (F.col("merchants") > 1))


OFFER_ATTRIBUTE_CONFLICTS_SQL = "WITH" + STACKED_CTE + """
SELECT offerid, count(DISTINCT category) AS categories, count(DISTINCT merchant) AS merchants, count(*) AS rows
FROM stacked WHERE offerid IS NOT NULL GROUP BY offerid
HAVING count(DISTINCT category) > 1 OR count(DISTINCT merchant) > 1
"""

_RATE_COLUMNS = ["siteid", "category", "merchant", "country_code", "browser_code", "device_code"]


def click_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, clicks and click rate of every level of each categorical column."""
    c = coded(spark, data_dir, stacked(spark, data_dir).where(F.col("split") == TRAIN))
    long = melt(c.withColumn("_click", F.col("click")), ["_click"], _RATE_COLUMNS, name="column_name", value="level")
    per_level = long.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_click").cast("bigint").alias("clicks"))
    return per_level.withColumn("rate", F.col("clicks") / F.col("rows"))


CLICK_RATE_BY_LEVEL_SQL = "WITH" + CODED_CTE + ",\nlong AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, click FROM coded WHERE split = 'train'"
    for c in _RATE_COLUMNS) + """
)
SELECT column_name, level, count(*) AS rows, CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS rate
FROM long GROUP BY column_name, level
"""

# Share given to a level absent from one side, so the stability index stays finite.
PSI_FLOOR = 1e-6


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each categorical column between labelled and unlabelled rows.

    Built on the per-level shares of :func:`category_drift`: the sum over levels of
    ``(test - train) * ln(test / train)``, shares floored at 1e-6.  Above about 0.25 a
    column's mix has shifted enough to retrain or re-check its encoding.
    """
    drift = category_drift(spark, data_dir)
    train = F.greatest(F.col("train_share"), F.lit(PSI_FLOOR))
    test = F.greatest(F.col("test_share"), F.lit(PSI_FLOOR))
    return drift.groupBy("column_name").agg(
        F.sum((test - train) * F.ln(test / train)).alias("psi"), F.count(F.lit(1)).alias("levels"))


POPULATION_STABILITY_SQL = "WITH" + CODED_CTE + ",\nlong AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT split, '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM coded" for c in _DRIFT_COLUMNS) + """
),
n AS (SELECT count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test FROM coded),
shares AS (
  SELECT column_name, level,
         greatest(count(*) FILTER (WHERE split = 'train') / any_value(n_train), 1e-6) AS tr,
         greatest(count(*) FILTER (WHERE split = 'test') / any_value(n_test), 1e-6) AS te
  FROM long, n GROUP BY column_name, level
)
SELECT column_name, sum((te - tr) * ln(te / tr)) AS psi, count(*) AS levels FROM shares GROUP BY column_name
"""
