"""Streaming scoring of arriving unlabelled impressions with a stored fitted model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickframe.operators.models import score_column
from clickframe.schema import IMPRESSION_COLUMNS, UNLABELED_SCHEMA
from clickframe.session import run_dir
from clickframe.streaming.common import arrival_key, read_batches, run_until_caught_up, table_stream, write_batch
from clickframe.streaming.dedupe import ROCKSDB_PROVIDER


def first_scores(scored: DataFrame) -> DataFrame:
    """``id, score, new`` of the ids in each micro-batch, from rows with ``id, arrival, score``.

    The score is that of the id's first arrival.  ``new`` tells ids that no earlier micro-batch had: all rows of a
    micro-batch share its time, so the first and last time of such an id are the same.
    """
    first = F.min(F.struct("arrival", "score")).alias("first")
    return (scored.withColumn("batch_time", F.current_timestamp()).groupBy("id")
            .agg(first, (F.min("batch_time") == F.max("batch_time")).alias("new"))
            .select("id", F.col("first.score").alias("score"), "new"))


def start_scoring(spark: SparkSession, model_path: str, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start scoring each new id once, from the first-arriving row of the id.

    The stored model is applied to the stream.  Seen ids live in checkpointed state, so a repeat that arrives in a later
    micro-batch is dropped; each micro-batch writes the scores of its new ids (read them with :func:`scores_written`).
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = table_stream(spark, source, UNLABELED_SCHEMA, max_files_per_trigger)
    scored = PipelineModel.load(model_path).transform(rows.select(*IMPRESSION_COLUMNS, arrival_key().alias("arrival")))
    scores = first_scores(scored.select("id", "arrival", score_column(scored).alias("score")))
    return (scores.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: write_batch(batch.where("new").select("id", "score"), out, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def scores_written(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "id string, score double")


def stream_score_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the ordinal forest, then stream the unlabelled impressions through it."""
    from clickframe.plans.models import ordinal_model

    base = run_dir(spark, "stream_score_impressions")
    ordinal_model(spark, data_dir).write().save(f"{base}/model")
    run_until_caught_up(start_scoring(spark, f"{base}/model", f"{data_dir.rstrip('/')}/unlabeled_impressions.parquet",
                                      f"{base}/scores", f"{base}/checkpoint"))
    return scores_written(spark, f"{base}/scores")
