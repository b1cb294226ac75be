"""Rate encoding of high-cardinality columns, computed out of fold so labels never leak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickframe.functions import hash_fold
from clickframe.plans.common import STACKED_CTE, stacked
from clickframe.schema import TRAIN
from clickframe.session import stored_rows

# Columns with too many levels for one-hot blocks.
RATE_COLUMNS = ["siteid", "offerid"]
# Pseudo-rows of the prior rate mixed into every level's rate.
PRIOR_ROWS = 20.0
NUM_FOLDS = 3


def out_of_fold_rate_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed click rate of each row's site and offer, learned without the row's own fold.

    Labelled rows fall into id folds (MD5 of the id, mod 3); a labelled row's rate comes
    from labelled rows of the other folds, an unlabelled row's from all labelled rows.
    rate = (clicks + 20 * prior) / (rows + 20), the prior being the click rate of the same
    rows; a null level gets the prior.  Each fold's level counts are one aggregation of
    the labelled rows, subtracted from the totals, so the work stays one pass per column.
    """
    s = stacked(spark, data_dir).withColumn(
        "fold", F.when(F.col("split") == TRAIN, hash_fold("id", NUM_FOLDS)).otherwise(F.lit(-1)))
    labelled = s.where(F.col("split") == TRAIN)
    fold_totals = labelled.groupBy("fold").agg(F.count(F.lit(1)).alias("f_rows"), F.sum("click").alias("f_clicks"))
    # At most one row per fold: an unpartitioned window over it is free.
    whole = Window.partitionBy()
    all_rows, all_clicks = F.sum("f_rows").over(whole), F.sum("f_clicks").over(whole)
    priors = fold_totals.select("fold", (all_rows - F.col("f_rows")).alias("p_rows"),
                                (all_clicks - F.col("f_clicks")).alias("p_clicks"))
    total = labelled.agg(F.count(F.lit(1)).alias("p_rows"), F.sum("click").alias("p_clicks"))
    priors = priors.unionByName(total.select(F.lit(-1).alias("fold"), "p_rows", "p_clicks"))
    out = s.join(F.broadcast(priors), "fold", "left").withColumn("prior", F.col("p_clicks") / F.col("p_rows"))
    for c in RATE_COLUMNS:
        per_fold = labelled.where(F.col(c).isNotNull()).groupBy(c, "fold").agg(
            F.count(F.lit(1)).alias("n"), F.sum("click").alias("k"))
        totals = per_fold.groupBy(c).agg(F.sum("n").alias("tn"), F.sum("k").alias("tk"))
        # Counts of each level outside each fold (fold -1: all labelled rows).
        outside = (totals.join(per_fold, c, "left")
                   .select(c, "fold", (F.col("tn") - F.col("n")).alias("on"), (F.col("tk") - F.col("k")).alias("ok"))
                   .unionByName(totals.select(c, F.lit(-1).alias("fold"), F.col("tn").alias("on"),
                                              F.col("tk").alias("ok"))))
        # Once stored, the counts have a known size, and Spark shuffles no row for them if they are few.
        outside = stored_rows(outside, "level_counts")
        out = out.join(outside.withColumnsRenamed({"on": f"_{c}_n", "ok": f"_{c}_k"}), [c, "fold"], "left")
        rate = (F.coalesce(F.col(f"_{c}_k"), F.lit(0)) + PRIOR_ROWS * F.col("prior")) / \
            (F.coalesce(F.col(f"_{c}_n"), F.lit(0)) + PRIOR_ROWS)
        out = out.withColumn(f"{c}_rate", rate)
    return out.select("split", "id", "fold", *[f"{c}_rate" for c in RATE_COLUMNS])


def _rate_sql(column: str) -> str:
    return f"""
{column}_outside AS (
  SELECT l.{column}, f.fold, count(*) FILTER (WHERE l.fold <> f.fold) AS n,
         coalesce(sum(l.click) FILTER (WHERE l.fold <> f.fold), 0) AS k
  FROM labelled l CROSS JOIN (SELECT DISTINCT fold FROM keyed) f
  WHERE l.{column} IS NOT NULL GROUP BY l.{column}, f.fold
)"""


OUT_OF_FOLD_RATE_ENCODING_SQL = "WITH" + STACKED_CTE + """,
keyed AS (
  SELECT *, CASE WHEN split = 'train' THEN CAST(CAST(concat('0x', substr(md5(id), 1, 8)) AS BIGINT) % 3 AS INTEGER)
                 ELSE -1 END AS fold
  FROM stacked
),
labelled AS (SELECT * FROM keyed WHERE split = 'train'),
priors AS (
  SELECT f.fold, count(*) FILTER (WHERE l.fold <> f.fold) AS n, sum(l.click) FILTER (WHERE l.fold <> f.fold) AS k
  FROM labelled l CROSS JOIN (SELECT DISTINCT fold FROM keyed) f GROUP BY f.fold
),""" + ",".join(_rate_sql(c) for c in RATE_COLUMNS) + """
SELECT s.split, s.id, s.fold,
       (coalesce(a.k, 0) + 20.0 * p.k / p.n) / (coalesce(a.n, 0) + 20.0) AS siteid_rate,
       (coalesce(b.k, 0) + 20.0 * p.k / p.n) / (coalesce(b.n, 0) + 20.0) AS offerid_rate
FROM keyed s
JOIN priors p ON p.fold = s.fold
LEFT JOIN siteid_outside a ON a.siteid = s.siteid AND a.fold = s.fold
LEFT JOIN offerid_outside b ON b.offerid = s.offerid AND b.fold = s.fold
"""
