"""Streaming impressions and clicks per clock hour of event time and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickframe.schema import LABELED_SCHEMA
from clickframe.session import run_dir
from clickframe.streaming.common import BATCH_COLUMN, read_batches, run_until_caught_up, table_stream, write_batch


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Rows and clicks per hour window of ``datetime`` and country; undated rows are left out."""
    dated = rows.where(F.col("datetime").isNotNull())
    return dated.groupBy(F.window("datetime", "1 hour").start.alias("window_start"), "countrycode").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("click").cast("bigint").alias("clicks"))


def start_hourly_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start counting; each micro-batch writes the groups it changed, with their new totals.

    No watermark is set, because a late row must still count in its own hour however
    late it is; the state holds one row per (hour, country), which grows by hours, not
    by rows.
    """
    counts = hourly_counts(table_stream(spark, source, LABELED_SCHEMA, max_files_per_trigger))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current totals: for each group, the row written by the latest batch that changed it."""
    updates = read_batches(spark, out, "window_start timestamp_ntz, countrycode string, rows bigint, clicks bigint, "
                                       f"{BATCH_COLUMN} int")
    w = Window.partitionBy("window_start", "countrycode").orderBy(F.col(BATCH_COLUMN).desc())
    latest = updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select("window_start", "countrycode", "rows", "clicks")


def stream_hourly_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the labelled impressions to the end and return the hourly counts."""
    base = run_dir(spark, "stream_hourly_click_counts")
    run_until_caught_up(start_hourly_counts(spark, f"{data_dir.rstrip('/')}/labeled_impressions.parquet",
                                            f"{base}/updates", f"{base}/checkpoint"))
    return latest_counts(spark, f"{base}/updates")


HOURLY_CLICK_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, datetime) AS window_start, countrycode, count(*) AS rows,
       CAST(sum(click) AS BIGINT) AS clicks
FROM labeled_impressions WHERE datetime IS NOT NULL GROUP BY ALL
"""
