"""Approximate profiles in bounded memory: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.plans.common import stacked

# Relative standard deviation of the distinct-count sketches (reported error bound is 5x this).
DISTINCT_RSD = 0.01
# Sites at or above this share of rows are heavy; reporting starts a little lower to absorb sketch error.
HEAVY_SHARE = 0.01
REPORT_SHARE = 0.0075
# Most items a heavy-hitter sketch follows; its count error stays below ~3.5/this of all rows.
TRACKED_ITEMS = 10_000
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sites, offers and ids per side and day, from HyperLogLog++ sketches."""
    s = stacked(spark, data_dir)
    cols = ["siteid", "offerid", "id"]
    wide = s.groupBy("split", F.to_date("datetime").alias("day")).agg(
        *[F.approx_count_distinct(c, DISTINCT_RSD).alias(c) for c in cols])
    return wide.unpivot(["split", "day"], cols, "column_name", "approx_distinct")


def approx_heavy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites holding at least 1% of all rows, with estimated counts, from a frequent-items sketch."""
    sites = stacked(spark, data_dir).where(F.col("siteid").isNotNull())
    k = int(1 / REPORT_SHARE) + 1
    summary = sites.agg(F.count(F.lit(1)).alias("n"),
                        F.expr(f"approx_top_k(siteid, {k}, {TRACKED_ITEMS})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.col("n") * REPORT_SHARE)
            .select(F.col("t.item").cast("bigint").alias("siteid"), F.col("t.count").cast("bigint").alias("est_rows")))


def approx_site_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles (and the maximum) of rows per site on each side."""
    per_site = (stacked(spark, data_dir).where(F.col("siteid").isNotNull())
                .groupBy("split", "siteid").agg(F.count(F.lit(1)).alias("rows")))
    summary = per_site.groupBy("split").agg(
        F.percentile_approx("rows", QUANTILES, QUANTILE_ACCURACY).alias("qs"), F.max("rows").alias("top"))
    pairs = F.array(*[F.struct(F.lit(q).alias("q"), F.col("qs")[i].alias("value")) for i, q in enumerate(QUANTILES)],
                    F.struct(F.lit(1.0).alias("q"), F.col("top").alias("value")))
    return summary.select("split", F.inline(pairs)).select("split", "q", F.col("value").cast("bigint"))
