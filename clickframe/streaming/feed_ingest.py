"""Streaming ingest of landed CSV lines into one table of both kinds of impressions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickframe.schema import FEED_SCHEMA, LABELED_COLUMNS, TEST, TRAIN
from clickframe.session import run_dir
from clickframe.sources.feed import data_lines, header_verdicts, parse_feed
from clickframe.streaming.common import read_batches, run_until_caught_up, table_stream, write_batch

INGESTED_COLUMNS = ["file_name", "line_no", "split"] + LABELED_COLUMNS


def checked_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate feed data lines of both kinds against header verdicts: typed columns, side, reason, status."""
    train = parse_feed(lines, "labeled", headers).withColumn("split", F.lit(TRAIN))
    test = (parse_feed(lines, "unlabeled", headers).withColumn("split", F.lit(TEST))
            .withColumn("click", F.lit(None).cast("int")))
    both = train.unionByName(test)
    return both.withColumn("status", F.when(F.col("reason").isNull(), "good").otherwise("rejected"))


def start_feed_ingest(spark: SparkSession, feed_path: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting every feed file present now; checked lines land under ``out/table``.

    A file's data lines are checked once its header line has arrived, in the same or an
    earlier micro-batch; until then they wait under ``out/pending``.  Header verdicts are
    kept under ``out/headers``.  Every micro-batch writes a new attempt folder and reads
    only the chosen attempts of earlier batches, so a replay after a failure neither
    loses nor doubles lines, and nothing is ever deleted.
    """
    table, headers_path, pending_path = f"{out}/table", f"{out}/headers", f"{out}/pending"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(header_verdicts(batch), headers_path, batch_id)
            known = read_batches(session, headers_path, "file_name string, header_ok boolean", batch_id, True)
            # Every batch parks all lines that still wait, so the latest one before this has them all, once.
            waiting = read_batches(session, pending_path, "file_name string, line_no bigint, line string", batch_id,
                                   latest=True)
            candidates = data_lines(batch).unionByName(waiting)
            ready = candidates.join(known.select("file_name"), "file_name", "left_semi")
            write_batch(checked_lines(ready, known), table, batch_id, ["status"])
            write_batch(candidates.join(known.select("file_name"), "file_name", "left_anti"), pending_path, batch_id)
        finally:
            batch.unpersist()

    lines = table_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger)
    return (lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


_TABLE_SCHEMA = ("file_name string, line_no bigint, split string, id string, datetime timestamp_ntz, "
                 "siteid bigint, offerid bigint, category bigint, merchant bigint, countrycode string, "
                 "browserid string, devid string, click int, reason string, line string, status string")


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """Good rows written so far by :func:`start_feed_ingest`."""
    rows = read_batches(spark, f"{out}/table", _TABLE_SCHEMA)
    return rows.where(F.col("status") == "good").select(*INGESTED_COLUMNS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines written so far, with their reason."""
    rows = read_batches(spark, f"{out}/table", _TABLE_SCHEMA)
    return rows.where(F.col("status") == "rejected").select("file_name", "line_no", "reason", "line")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed to the end and return the ingested good rows of both kinds."""
    base = run_dir(spark, "stream_feed_ingest")
    run_until_caught_up(start_feed_ingest(spark, f"{data_dir.rstrip('/')}/impression_feed.parquet",
                                          f"{base}/out", f"{base}/checkpoint"))
    return ingested(spark, f"{base}/out")


def _ingest_sql() -> str:
    from clickframe.plans.feed import LOAD_LABELED_FEED_SQL, LOAD_UNLABELED_FEED_SQL

    cols = ", ".join(LABELED_COLUMNS[:-1])
    return (f"SELECT file_name, line_no, 'train' AS split, {cols}, click FROM ({LOAD_LABELED_FEED_SQL})\n"
            f"UNION ALL\nSELECT file_name, line_no, 'test' AS split, {cols}, CAST(NULL AS INTEGER) AS click "
            f"FROM ({LOAD_UNLABELED_FEED_SQL})\n")


# Everything the ingest keeps: the good lines of both kinds, tagged with their side.
STREAM_FEED_INGEST_SQL = _ingest_sql()
