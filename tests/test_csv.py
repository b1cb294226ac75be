"""Typed CSV round trips: nulls, microseconds and header checks survive."""

import tempfile

import pytest
from pyspark.sql import functions as F

from clickframe.schema import LABELED_SCHEMA
from clickframe.sources import tables
from clickframe.sources.sinks import read_csv, write_csv


def test_labelled_rows_round_trip_through_csv(spark, small):
    rows = tables.labeled(spark, small)
    # Text columns may hold empty strings, which CSV cannot tell from null; compare with those as null.
    expected = rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" and c != "id" else F.col(c)
                             for c, t in rows.dtypes])
    path = tempfile.mkdtemp(prefix="csv-") + "/labeled"
    write_csv(rows, path, header=True)
    back = read_csv(spark, path, LABELED_SCHEMA, header=True)
    assert sorted(back.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_microseconds_survive(spark):
    df = spark.sql("SELECT 'a' AS id, TIMESTAMP_NTZ '2026-05-04 10:00:00.123456' AS datetime")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path, header=True)
    back = read_csv(spark, path, df.schema, header=True).collect()
    assert back[0].datetime.microsecond == 123456


def test_outer_spaces_survive(spark):
    df = spark.sql("SELECT ' Edge ' AS id, 1 AS n")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path)
    assert read_csv(spark, path, df.schema).collect() == df.collect()


def test_writing_twice_fails(spark):
    df = spark.sql("SELECT 'a' AS id, CAST(0.5 AS FLOAT) AS click")
    path = tempfile.mkdtemp(prefix="csv-") + "/scores"
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)


def test_swapped_header_is_refused(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/swapped"
    spark.sql("SELECT 'x' AS ID, 1 AS siteid").coalesce(1).write.option("header", True).csv(path)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("siteid", T.LongType()), T.StructField("ID", T.StringType())])
    with pytest.raises(Exception):
        read_csv(spark, path, schema, header=True, mode="FAILFAST").collect()
