"""Feature pipelines as ``pyspark.ml`` stages, so one fitted model goes from raw rows to scores.

All stages but the first, :class:`Preparation`, are stock Spark stages.  Fitted pipelines save and load
with the encoders inside, and all work on rows runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.util import DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions import add_time_parts
from clickframe.functions.recode import check_rules, join_codes
from clickframe.operators.profile import column_modes, fill_values
from clickframe.schema import MODE_FILL_COLUMNS, ONE_HOT_BLOCKS, ONE_HOT_ORDER, ORDINAL_FEATURES, RECODE_RULES_SCHEMA


class Preparation(Transformer, MLReadable, MLWritable):
    """Codes, time parts and filled values of raw impressions, by recode rules and fill values learned once.

    Both are kept as tables, in memory of the cluster and in a stored model alike.  Rows are joined with the rules,
    which Spark broadcasts if they are few.  A column that had no value to learn stays null where it is null.
    """

    def __init__(self, rules: DataFrame, fills: DataFrame):
        super().__init__()
        self.rules, self.fills = rules, fills

    @classmethod
    def fit(cls, rows: DataFrame, rules: DataFrame, columns: Sequence[str] = MODE_FILL_COLUMNS) -> Preparation:
        """Learn the commonest value of each of ``columns`` (ties to the lowest) after recoding."""
        check_rules(rules)
        fills = column_modes(join_codes(rows, rules), columns).select("column_name", F.col("mode").alias("value")).collect()
        return cls(rules, rows.sparkSession.createDataFrame(fills, FILLS))

    def _transform(self, rows: DataFrame) -> DataFrame:
        return fill_values(add_time_parts(join_codes(rows, self.rules)), {r["column_name"]: r["value"] for r in self.fills.collect()})

    def write(self) -> MLWriter:
        return _PreparationWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PreparationReader()


FILLS = "column_name string, value bigint"


class _PreparationWriter(MLWriter):
    def __init__(self, preparation: Preparation):
        super().__init__()
        self.preparation = preparation

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.preparation, path, self.sparkSession)
        self.preparation.rules.write.parquet(f"{path}/rules")
        self.preparation.fills.write.parquet(f"{path}/fills")


class _PreparationReader(MLReader):
    def load(self, path: str) -> Preparation:
        return Preparation(self.sparkSession.read.schema(RECODE_RULES_SCHEMA).parquet(f"{path}/rules"),
                           self.sparkSession.read.schema(FILLS).parquet(f"{path}/fills"))


def complete_stage(features: Sequence[str], out: str = "complete") -> SQLTransformer:
    """Flag rows whose features are all present; only those are trained on or scored."""
    cond = " AND ".join(f"{c} IS NOT NULL" for c in features)
    return SQLTransformer(statement=f"SELECT *, ({cond}) AS {out} FROM __THIS__")


def fit_ordinal_features(rows: DataFrame, rules: DataFrame) -> PipelineModel:
    """Recode, time parts, mode fill and the ten-slot ordinal vector, fitted on ``rows``."""
    return PipelineModel([Preparation.fit(rows, rules), complete_stage(ORDINAL_FEATURES),
                          VectorAssembler(inputCols=ORDINAL_FEATURES, outputCol="features", handleInvalid="keep")])


def fit_one_hot_features(rows: DataFrame, rules: DataFrame) -> PipelineModel:
    """Recode, time parts, mode fill, then one-hot blocks of k-1 slots for k levels.

    Vocabularies come from a frequency ``StringIndexer`` fitted on ``rows``.  A null (or a
    level never seen in fitting) shares the all-zero code of the least common level, so
    the vector keeps the k-1 layout whatever arrives at scoring time, and a missing number
    is 0.  So every row has a vector to learn from; ``complete`` flags rows with every feature
    present, and only those are scored.
    """
    idx_cols = [f"{b}_index" for b in ONE_HOT_BLOCKS]
    prep = Pipeline(stages=[
        Preparation.fit(rows, rules),
        StringIndexer(inputCols=ONE_HOT_BLOCKS, outputCols=idx_cols, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
    ]).fit(rows)
    indexer = prep.stages[-1]
    sizes = [len(labels) for labels in indexer.labelsArray]
    caps = ", ".join(f"CAST(least({c}, {max(k - 1, 0)}) AS DOUBLE) AS {c}_cap" for c, k in zip(idx_cols, sizes))
    cap = SQLTransformer(statement=f"SELECT *, {caps} FROM __THIS__")
    encoder = OneHotEncoder(inputCols=[f"{c}_cap" for c in idx_cols], outputCols=[f"{b}_vec" for b in ONE_HOT_BLOCKS],
                            dropLast=True, handleInvalid="error")
    capped = cap.transform(prep.transform(rows))
    encoder_model = encoder.fit(capped)
    numbers = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0) AS {c}_vec" for c in ONE_HOT_ORDER if c not in ONE_HOT_BLOCKS)
    assembled = [f"{c}_vec" for c in ONE_HOT_ORDER]
    stages: list[Transformer] = list(prep.stages) + [
        cap, encoder_model, complete_stage(ONE_HOT_ORDER), SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"),
        VectorAssembler(inputCols=assembled, outputCol="features", handleInvalid="keep")]
    return PipelineModel(stages=stages)


def feature_width(model: PipelineModel, rows: DataFrame) -> int:
    """Width of the assembled ``features`` vector, read from its column metadata."""
    meta = model.transform(rows.limit(0)).schema["features"].metadata
    return int(meta["ml_attr"]["num_attrs"])
