"""Order-dependent operators that stay distributed when one group holds much of the data.

A plain ``Window.partitionBy(group).orderBy(...)`` puts every row of a group into one
task, so a site holding a third of all impressions would run on a single core.  Here
the rows are range-partitioned on (group, order) instead, running sums are computed
inside each range partition, and each partition adds the totals of the earlier
partitions of its group.  The totals table has at most one row per (partition, group)
pair, so it is small whatever the skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickframe.session import run_dir


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    values: Mapping[str, Column | str],
    *,
    inclusive: bool = False,
    prev_of: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, per row, the sum of each value over the earlier rows of its group.

    ``order`` are sort expressions (e.g. ``F.col('ts').asc_nulls_last()``).  Output
    column ``<name>`` holds the sum over rows strictly before the row (``inclusive``
    adds the row itself); rows tied on the order keys are ordered arbitrarily, so
    callers that need tie-free semantics aggregate to unique keys first.  With
    ``prev_of`` (a single ascending order column), ``prev_<prev_of>`` holds the value of
    that column on the previous row of the group, or null for the first row.

    The ranged rows are written below the shared folder first: the per-partition sums and the
    partition totals must see the same ranges, and a second range exchange would sample others.
    """
    n = _num_partitions(df, num_partitions)
    sort_exprs = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    inputs = {f"_v_{name}": (F.col(v) if isinstance(v, str) else v) for name, v in values.items()}
    ranged = df.withColumns(inputs).repartitionByRange(n, *sort_exprs).withColumn("_part", F.spark_partition_id())
    path = f"{run_dir(df.sparkSession, 'ranges')}/rows"
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)

    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy("_part", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local_cols = {f"_loc_{name}": F.sum(f"_v_{name}").over(local_w) for name in values}
    if prev_of is not None:
        local_cols["_loc_prev"] = F.lag(prev_of).over(Window.partitionBy("_part", *group_cols).orderBy(*order))
    local = ranged.withColumns(local_cols)

    total_aggs = [F.sum(f"_v_{name}").alias(f"_tot_{name}") for name in values]
    if prev_of is not None:
        total_aggs.append(F.max(prev_of).alias("_tot_last"))
    totals = ranged.groupBy("_part", *group_cols).agg(*total_aggs)
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum(f"_tot_{name}").over(earlier), F.lit(0)).alias(f"_off_{name}") for name in values]
    if prev_of is not None:
        offset_cols.append(F.last("_tot_last", ignorenulls=True).over(earlier).alias("_off_prev"))
    offsets = totals.select("_part", *[F.col(c).alias(f"_g_{c}") for c in group_cols], *offset_cols)

    offsets = offsets.withColumnRenamed("_part", "_o_part")
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols]
    joined = local.join(offsets, on=reduce(lambda a, b: a & b, cond), how="left")
    out = {name: F.coalesce(F.col(f"_loc_{name}"), F.lit(0)) + F.col(f"_off_{name}") for name in values}
    if prev_of is not None:
        out[f"prev_{prev_of}"] = F.coalesce(F.col("_loc_prev"), F.col("_off_prev"))
    drop = ["_part", "_o_part", *inputs, *local_cols, *[f"_g_{c}" for c in group_cols],
            *[f"_off_{name}" for name in values], "_off_prev"]
    return joined.withColumns(out).drop(*drop)


def positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
              name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Number the rows of each group 1..n in ``order`` without gaps, distributed."""
    out = running_totals(df, group_cols, order, {name: F.lit(1)}, inclusive=True, num_partitions=num_partitions)
    return out.withColumn(name, F.col(name).cast("bigint"))


def top_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per group inside each task
    before the shuffle (a partial window group limit), so a hot group ships k rows per
    task, not all of its rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
