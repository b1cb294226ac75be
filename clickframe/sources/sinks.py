"""Sinks: partitioned columnar tables and header-less score files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps in text files keep their microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write Parquet partitioned by ``partition_by``, by default refusing to touch an existing ``path``.

    Each task writes its own file per partition value it holds.  The rows are not
    shuffled by the partition columns: with few values (such as a side tag) that would
    funnel every row of a value through a single task.
    """
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_partitioned` back in ``schema``'s column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_csv(df: DataFrame, path: str, *, header: bool = False, mode: str = "errorifexists") -> None:
    """Write CSV part files; by default without a header, failing if ``path`` exists."""
    (df.write.mode(mode).option("header", header).option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *, header: bool = False,
             mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV with a fixed schema; with a header, its names are checked against the schema."""
    return (spark.read.schema(schema).option("header", header).option("enforceSchema", not header)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("mode", mode).csv(path))
