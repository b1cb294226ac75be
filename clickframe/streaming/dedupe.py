"""Streaming removal of repeated impression ids, keeping the first arrival of each id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickframe.schema import LABELED_SCHEMA
from clickframe.session import run_dir
from clickframe.streaming.common import run_until_caught_up, table_stream

DEDUPED_COLUMNS = ["id", "datetime", "siteid", "offerid", "click"]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_dedupe(spark: SparkSession, source: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start emitting each id once; seen ids live in checkpointed state.

    Every id ever seen stays in state (a late repeat must still be dropped), so state is
    kept in RocksDB, off the JVM heap.  The file sink commits each batch exactly once.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = table_stream(spark, source, LABELED_SCHEMA, max_files_per_trigger)
    first = rows.dropDuplicates(["id"]).select(*DEDUPED_COLUMNS)
    return (first.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def stream_dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the labelled impressions to the end and return one row per distinct id."""
    base = run_dir(spark, "stream_dedupe_impressions")
    run_until_caught_up(start_dedupe(spark, f"{data_dir.rstrip('/')}/labeled_impressions.parquet",
                                     f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").select(*DEDUPED_COLUMNS)
