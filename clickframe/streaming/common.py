"""Sources, triggers and replay-safe batch writes shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the Parquet files of a table as they land, in a fixed schema.

    ``path`` may name a folder of part files or a single file (read through a glob,
    since a file source watches folders).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pattern = path if path.endswith("/") or any(ch in path for ch in "*?[") else f"{path.rstrip('/')}*"
    return reader.parquet(pattern)


def arrival_key() -> F.Column:
    """Order of arrival: file modification time, file, then row position within the file."""
    return F.struct(F.col("_metadata.file_modification_time").alias("t"), F.col("_metadata.file_path").alias("f"),
                    F.col("_metadata.row_index").alias("r"))


def write_batch(df: DataFrame, out: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one attempt of a micro-batch into a fresh folder of its own.

    Nothing is ever replaced: a batch replayed after a failure writes a second attempt,
    and readers take one complete attempt per batch (:func:`read_batches`).
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{out.rstrip('/')}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={uuid.uuid4().hex}")


def committed_attempts(spark: SparkSession, out: str) -> dict[int, str]:
    """The chosen complete attempt of each batch under ``out``: the first by name among those
    whose write finished (its ``_SUCCESS`` marker exists).  Attempts of one batch hold the
    same rows, because a micro-batch replays the same input through the same plan."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    pattern = hadoop(f"{out.rstrip('/')}/{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        attempt_dir = status.getPath().getParent()
        attempt = attempt_dir.getName().split("=", 1)[1]
        batch = int(attempt_dir.getParent().getName().split("=", 1)[1])
        chosen[batch] = min(chosen.get(batch, attempt), attempt)
    return chosen


def read_batches(spark: SparkSession, out: str, schema: str, before: int | None = None,
                 inclusive: bool = False, latest: bool = False) -> DataFrame:
    """Rows of the chosen attempt of every batch (or of batches before ``before``) under ``out``.

    With ``latest``, only the last of these batches is read.

    ``schema`` (a DDL string) names the columns to return; with no batch written yet the
    result is empty in that schema.
    """
    chosen = committed_attempts(spark, out)
    if before is not None:
        chosen = {b: a for b, a in chosen.items() if b < before or (inclusive and b == before)}
    if latest and chosen:
        chosen = {max(chosen): chosen[max(chosen)]}
    if not chosen:
        return spark.createDataFrame([], schema)
    paths = [f"{out.rstrip('/')}/{BATCH_COLUMN}={b}/{ATTEMPT_COLUMN}={a}" for b, a in sorted(chosen.items())]
    names = [field.strip().split(" ")[0] for field in schema.split(",")]
    # The schema is given, not inferred: a batch that wrote no rows leaves no data files.
    return spark.read.schema(schema).option("basePath", out).parquet(*paths).select(*names)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then surface any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
