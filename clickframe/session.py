"""Session helpers: shared storage for checkpoints, model stores and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stored models and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``, or else the session's RDD
    checkpoint folder, so jobs survive the loss of any executor.  A local session with
    neither gets a fresh private folder; a cluster session with neither is a
    configuration error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path
    current = sc.getCheckpointDir()
    if current:
        return current
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clickframe jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickframe-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/clickframe/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored_rows(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, for plans that read the same rows several times."""
    path = f"{run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD checkpointing (used by iterative ML fits) at the shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark).rstrip('/')}/rdd"
    spark.sparkContext.setCheckpointDir(path)
    return path


# Target size of one shuffle partition; adaptive execution coalesces or splits around it.
PARTITION_BYTES = 256 * 1024 * 1024
# Input bytes per initial shuffle partition (shuffles carry pruned, pre-aggregated rows),
# and the most partitions a shuffle starts with, to bound per-block bookkeeping.
INPUT_BYTES_PER_PARTITION = 1024 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 100_000


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffles start with about one partition per GB of input (never fewer than two per
    core, at most 100,000), adaptive execution coalesces them towards 256 MB and splits
    skewed joins, and file splits stay at 256 MB.  Pass these to ``SparkSession.builder.config`` when starting a
    cluster session; the jobs themselves never change session settings.
    """
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(2 * cores, -(-input_bytes // INPUT_BYTES_PER_PARTITION)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
