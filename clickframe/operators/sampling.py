"""Synthetic minority oversampling (SMOTE, Chawla et al. 2002) without all-pairs joins.

Neighbour candidates come from sorted random projections: for each of a few random
directions the minority rows are range-partitioned and sorted by their projection, and
each row takes the ``k`` rows before and after it as candidates.  Every row therefore
gets at most ``2 * k * projections`` candidates, whatever the data size or skew (ties
are spread by a random key); the ``k`` nearest candidates by true distance are its
neighbours.  New rows lie on the segment between a row and one of its neighbours.  Codes have no
order, so nothing lies between two of them: they only differ or not, and the neighbours vote on those of a new row.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickframe.session import stored_rows


def _dot(cols: Sequence[Column], weights: Sequence[float]) -> Column:
    out = F.lit(0.0)
    for c, w in zip(cols, weights):
        out = out + c * F.lit(w)
    return out


def smote(minority: DataFrame, key: str, features: Sequence[str], *, codes: Sequence[str] = (), k: int = 5, per_row: int = 1,
          projections: int = 4, seed: int = 42, num_partitions: int | None = None) -> DataFrame:
    """New rows ``(source_key, neighbour_key, draw, *features)`` interpolated between neighbours.

    ``minority`` holds one row per ``key`` with non-null numeric ``features``.  Features
    are standardised for the distance only; new rows are interpolated in original units.
    Each row makes ``per_row`` new rows, each towards a neighbour drawn at random.  Columns in ``codes``, which are among
    the features, take the commonest value of the row's neighbours instead (ties to the lowest).
    """
    spark = minority.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = minority.select(key, *[F.col(c).cast("double").alias(c) for c in features])
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features])
    scale = stats.first()
    z = [((F.col(c) - F.lit(scale[f"m_{c}"] or 0.0)) / F.lit(scale[f"s_{c}"] or 1.0)) for c in features]
    rng = random.Random(seed)
    directions = [[rng.gauss(0.0, 1.0) for _ in features] for _ in range(projections)]
    scaled = rows.select(key, F.array(*z).alias("_z"), *features)

    projected = scaled.select(key, "_z", F.inline(F.array(*[
        F.struct(F.lit(p).alias("_p"), _dot([F.col("_z")[i] for i in range(len(features))], d).alias("_proj"))
        for p, d in enumerate(directions)])))
    ranged = (projected.withColumn("_tie", F.rand(seed))
              .repartitionByRange(n, "_p", "_proj", "_tie").withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part", "_p").orderBy("_proj", "_tie")
    row = F.struct(F.col(key).alias("_cand"), F.col("_z").alias("_cz"))
    near = [F.lag(row, i).over(w) for i in range(1, k + 1)] + [F.lead(row, i).over(w) for i in range(1, k + 1)]

    is_code = F.array(*[F.lit(c in codes) for c in features])

    def distance(other: Column) -> Column:
        apart = F.zip_with(F.zip_with("_z", other, lambda a, b: a - b), is_code,
                           lambda d, code: F.when(code, (d != 0).cast("double")).otherwise(d * d))
        return F.aggregate(apart, F.lit(0.0), lambda acc, x: acc + x)

    # Neighbours in order bring their features along, so only the k nearest of each direction leave their partition.
    found = F.transform(F.filter(F.array(*near), lambda x: x.isNotNull()),
                        lambda x: F.struct(distance(x["_cz"]).alias("_d"), x["_cand"].alias("_cand")))
    scored = (ranged.select(key, found.alias("_near")).select(key, F.inline(F.slice(F.array_sort("_near"), 1, k)))
              .repartition(key).distinct())
    rank = F.row_number().over(Window.partitionBy(key).orderBy("_d", "_cand"))
    # Stored, since the candidates of tied rows are drawn at random, and both uses below must see the same ones.
    neighbours = stored_rows(scored.withColumn("_rank", rank).where(F.col("_rank") <= k).select(key, "_cand", "_rank"), "neighbours")

    nb = scaled.select(F.col(key).alias("_cand"), *[F.col(c).alias(f"_n_{c}") for c in features])
    votes = [F.mode(f"_n_{c}", True).alias(f"_v_{c}") for c in codes]
    counts = neighbours.join(nb, "_cand").groupBy(key).agg(F.count(F.lit(1)).alias("_k"), *votes)
    draws = counts.select(key, "_k", *[f"_v_{c}" for c in codes], F.explode(F.sequence(F.lit(1), F.lit(per_row))).alias("draw"))
    draws = draws.withColumn("_rank", (F.floor(F.rand(seed + 1) * F.col("_k")) + 1).cast("int")) \
        .withColumn("_gap", F.rand(seed + 2))
    picked = draws.join(neighbours, [key, "_rank"])
    base = scaled.select(key, *[F.col(c).alias(f"_b_{c}") for c in features])
    out = picked.join(base, key).join(nb, "_cand")
    return out.select(F.col(key).alias("source_key"), F.col("_cand").alias("neighbour_key"), "draw",
                      *[F.col(f"_v_{c}").alias(c) if c in codes else
                        (F.col(f"_b_{c}") + F.col("_gap") * (F.col(f"_n_{c}") - F.col(f"_b_{c}"))).alias(c) for c in features])
