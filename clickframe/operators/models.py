"""Click models on assembled features, and turning their output into one score per id."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.functions import positive_label
from clickframe.schema import TRAIN

SEED = 42
# Partitions of a fit: so many, and one more for every so many rows.
LEAST_PARTITIONS = 8
PARTITION_ROWS = 100_000


def forest_classifier(num_trees: int = 20, seed: int = SEED, weight: str | None = None) -> RandomForestClassifier:
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees, seed=seed)
    return forest.setWeightCol(weight) if weight else forest


def forest_regressor(seed: int = SEED) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=20, maxDepth=4, maxBins=32,
                                 impurity="variance", featureSubsetStrategy="auto", subsamplingRate=1.0, seed=seed)


def boosted_regressor(seed: int = SEED) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="label", lossType="squared", maxIter=20, stepSize=0.1,
                        maxDepth=5, maxBins=32, seed=seed, checkpointInterval=10)


def boosted_classifier(seed: int = SEED) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", lossType="logistic", maxIter=20, stepSize=0.1,
                         maxDepth=5, maxBins=32, seed=seed, checkpointInterval=10)


def network_classifier(width: int, seed: int = 1234) -> MultilayerPerceptronClassifier:
    """Hidden layers 5 and 4 over ``width`` scaled inputs; the width is read at fit time."""
    return MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=[width, 5, 4, 2],
                                          maxIter=100, blockSize=128, seed=seed)


def scaler() -> StandardScaler:
    """Divide each slot by its standard deviation without centring, keeping vectors sparse."""
    return StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True)


def indexed_tree(seed: int = SEED) -> DecisionTreeClassifier:
    """A depth-5 gini tree on the slots that :func:`fit_slot_indexer` has marked."""
    return DecisionTreeClassifier(featuresCol="indexed", labelCol="label", maxDepth=5, impurity="gini", seed=seed)


def fit_slot_indexer(labelled: DataFrame, features: Sequence[str], vector: str = "features",
                     max_categories: int = 10) -> VectorIndexerModel:
    """Mark the slots of ``vector`` with at most ``max_categories`` values in the columns ``features`` as categories.

    Every row counts with the values that it has: a missing one is replaced by the lowest of its column, which adds none.
    """
    lowest = labelled.agg(*[F.min(c).alias(c) for c in features]).first().asDict()
    known = labelled.select(*features).fillna({c: v for c, v in lowest.items() if v is not None})
    assembler = VectorAssembler(inputCols=list(features), outputCol=vector, handleInvalid="keep")
    return VectorIndexer(inputCol=vector, outputCol="indexed", maxCategories=max_categories, handleInvalid="keep").fit(
        assembler.transform(known))


def stacker() -> LogisticRegression:
    return LogisticRegression(featuresCol="base_scores", labelCol="label", maxIter=100)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of an iterative fit over partitions, in a fixed order.

    Forests draw their samples by partition and row, so the place of a row must follow from the data alone: the same
    input then gives the same model on any number of cores and under any settings.
    """
    return df.repartition(LEAST_PARTITIONS + df.count() // PARTITION_ROWS, *df.columns).sortWithinPartitions(*df.columns)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` in memory (spilling to disk) for the passes of a fit, then release it."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def training_rows(featured: DataFrame, label: str = "click", complete: bool = True) -> DataFrame:
    """Labelled rows with a 0/1 ``label``, by default only those with all features present."""
    rows = featured.where(F.col("split") == TRAIN)
    return (rows.where("complete") if complete else rows).withColumn("label", positive_label(label))


def click_probability(col: str = "probability") -> Column:
    """Probability of the positive class from a classifier's probability vector."""
    return vector_to_array(col).getItem(1)


def score_column(scored: DataFrame, kind: str = "classifier") -> Column:
    """The click score in a fitted model's output: a probability, or the raw regression.

    It is null for rows that aren't complete, and for all if no row was complete enough to fit a model on.
    """
    if "prediction" not in scored.columns:
        return F.lit(None).cast("double")
    return F.when(F.col("complete"), F.col("prediction") if kind == "regressor" else click_probability())


def combine(features: PipelineModel, *models: Model) -> PipelineModel:
    """One model from raw rows to predictions: the fitted feature stages, then the model stages."""
    stages = list(features.stages)
    for m in models:
        stages += list(m.stages) if isinstance(m, PipelineModel) else [m]
    return PipelineModel(stages=stages)


def best_per_id(scored: DataFrame, score: str = "score", keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One score per id: an id scored on several rows keeps its highest non-null score."""
    return scored.groupBy(*keys).agg(F.max(score).alias(score))


def settings(model: Model) -> str:
    """A model's explicitly chosen settings as ``name=value`` pairs joined by ';'."""
    params = model.extractParamMap()
    pairs = []
    for p, v in sorted(params.items(), key=lambda kv: kv[0].name):
        if p.name in ("featuresCol", "labelCol", "predictionCol", "probabilityCol", "rawPredictionCol", "leafCol"):
            continue
        pairs.append(f"{p.name}={v}")
    return ";".join(pairs)
