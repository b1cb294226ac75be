"""Read the impression tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables are read with their fixed schema.

    A fixed schema avoids footer-based inference and makes a drifted file fail loudly
    instead of silently changing column types downstream.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_impressions")


def unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unlabeled_impressions")


def recode_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recode_rules")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def impression_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impression_feed")
