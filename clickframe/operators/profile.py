"""Profiling building blocks: long-format frequency tables and one-pass null counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], columns: Sequence[str], *, value_type: str = "string",
         name: str = "column_name", value: str = "value") -> DataFrame:
    """Long format ``(*ids, column_name, value)``; every value is cast to ``value_type``.

    Integers cast to text in plain decimal, so one frequency table covers columns of
    mixed types.  The explode happens map-side, ahead of any partial aggregation.
    """
    cast = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, value)


def frequencies(df: DataFrame, ids: Sequence[str], columns: Sequence[str], *, value_type: str = "string",
                rows: str = "rows") -> DataFrame:
    """Rows per ``(*ids, column_name, value)``, null being a value of its own."""
    return (melt(df, ids, columns, value_type=value_type)
            .groupBy(*ids, "column_name", "value").agg(F.count(F.lit(1)).alias(rows)))


def null_counts_wide(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One aggregation giving the null count of every column per group, plus ``rows``."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns] + [F.count(F.lit(1)).alias("rows")]
    return df.groupBy(*by).agg(*aggs)


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, mode, rows)``: the commonest non-null value per column, ties to the lowest.

    Counting per (column, value) is a partial aggregation, so a value holding a third of
    the rows costs no more than any other.  The winner per column is a ``min`` over
    ``(-rows, value)``, not a sort.  A column without non-null values gives a null mode
    and rows 0.
    """
    freq = frequencies(df, [], columns, value_type="bigint")
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("rows")).alias("neg"), F.col("value").alias("v"))))
    return (freq.groupBy("column_name").agg(best.alias("_best"))
            .select("column_name", F.col("_best.v").alias("mode"),
                    F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("bigint").alias("rows")))


def learn_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, int | None]:
    """Collect :func:`column_modes` (one row per column) into fill values."""
    found = {r["column_name"]: r["mode"] for r in column_modes(df, columns).collect()}
    return {c: found.get(c) for c in columns}


def fill_values(df: DataFrame, values: dict[str, int | None]) -> DataFrame:
    """Fill nulls with constants, keeping each column's type; a None value leaves the column alone."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c]))
                           for c, v in values.items() if v is not None})
