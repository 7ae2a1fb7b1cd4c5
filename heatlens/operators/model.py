"""Model building blocks: exact seeded split, imputer, scaler, forest, R².

The split ranks rows by a seeded hash of their key and cuts at an exact
count, so membership does not depend on partitioning.  The imputer (exact
training medians) and the scaler (training mean and population deviation)
are small estimators whose fitted parameters are a few scalars; both are
persisted with the forest as one ``PipelineModel``.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.operators.ordering import renumber
from heatlens.operators.quantiles import exact_quantiles
from heatlens.operators.profile import to_long

SPLIT_SEED = 123
FOREST_SEED = 42
FOREST_TREES = 100
FOREST_DEPTH = 10
FOREST_BINS = 64
# Session setting for the partitions of the training rows, and its default. The number bounds the tasks that fit
# a forest, so raise it with the cluster. It is part of the model's definition: another number draws other samples.
TRAINING_PARTITIONS_CONF = "spark.heatlens.trainingPartitions"
TRAINING_PARTITIONS = 8
# Training rows per task of a boosting job. Boosting draws no samples, so this affects its speed, not the model.
BOOSTING_ROWS = 250_000
# Stands for no held-out fold, when all rows are trained on.
NO_FOLD = -1


def exact_split(df: DataFrame, key: str, test_fraction: float = 0.3, seed: int = SPLIT_SEED,
                name: str = "split") -> DataFrame:
    """Tag rows 'train' or 'test' with exactly ``ceil(test_fraction·n)`` test rows.

    Rows are ordered by ``xxhash64(seed, key)`` (then the key) and numbered
    without a single-partition window; the first ``ceil(f·n)`` are test.
    """
    ranked = renumber(df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))), ["_h", key], "_rn")
    n = ranked.count()
    n_test = math.ceil(test_fraction * n)
    return ranked.withColumn(name, F.when(F.col("_rn") < n_test, "test").otherwise("train")).drop(
        "_h", "_rn")


def partition_setting(spark: SparkSession) -> int:
    """Number of partitions that forests are trained in."""
    return int(spark.conf.get(TRAINING_PARTITIONS_CONF, str(TRAINING_PARTITIONS)))


def training_partitions(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """The same rows, dealt by a hash of ``key`` and sorted by it within each partition.

    Tree learners draw their bootstrap samples partition by partition.  With
    rows always in the same place, a model doesn't depend on how its input
    was partitioned, on its row count, or on the number of cores.  Without
    ``partitions``, the session's setting applies.
    """
    partitions = partitions or partition_setting(df.sparkSession)
    return df.repartition(partitions, F.col(key)).sortWithinPartitions(key).checkpoint(eager=True)


def fold_assignment(df: DataFrame, key: str, folds: int, seed: int = SPLIT_SEED) -> DataFrame:
    """``fold`` in 0..folds−1, sizes differing by at most one, seeded and repeatable."""
    ranked = renumber(df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))), ["_h", key], "_rn")
    return ranked.withColumn("fold", (F.col("_rn") % folds).cast("int")).drop("_h", "_rn")


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns",
                      typeConverter=TypeConverters.toListString)
    values = Param(Params._dummy(), "values", "fitted per-column values",
                   typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted per-column scales",
                   typeConverter=TypeConverters.toListFloat)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class MedianImputerModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls of each column with its fitted median."""

    @keyword_only
    def __init__(self, inputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        meds = self.getOrDefault(self.values)
        return dataset.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m))
                                    for c, m in zip(self.getInputCols(), meds)})


class MedianImputer(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fits exact medians (linear interpolation) of each column, nulls skipped."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        got = {r["column"]: r["quantile"] for r in
               exact_quantiles(to_long(dataset, cols), ["column"], "value", [0.5]).collect()}
        meds = [float(got[c]) if got.get(c) is not None else 0.0 for c in cols]
        return MedianImputerModel(inputCols=cols, values=meds)


def fold_imputers(rows: DataFrame, columns: list[str], folds: int) -> dict[int, MedianImputerModel]:
    """Median imputers for the rows outside each ``fold``, and for all rows under :data:`NO_FOLD`.

    All medians come from one quantile run; a column without values is filled with 0.
    """
    held = F.explode(F.array(*(F.lit(k) for k in (NO_FOLD, *range(folds)))))
    long = to_long(rows.withColumn("held", held).where("held <> fold"), columns, ["held"])
    found = {(r["held"], r["column"]): float(r["quantile"])
             for r in exact_quantiles(long, ["held", "column"], "value", [0.5]).collect()}
    return {k: MedianImputerModel(inputCols=columns, values=[found.get((k, c), 0.0) for c in columns])
            for k in (NO_FOLD, *range(folds))}


class PopulationScalerModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """``(x − mean) / deviation`` per column; a zero deviation counts as 1."""

    @keyword_only
    def __init__(self, inputCols=None, values=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.values)
        sds = self.getOrDefault(self.scales)
        return dataset.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s)
                                    for c, m, s in zip(self.getInputCols(), means, sds)})


class PopulationScaler(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the mean and population deviation of each column in one aggregate."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        row = dataset.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                          *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        means = [float(row[f"m_{c}"] or 0.0) for c in cols]
        sds = [float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in cols]
        return PopulationScalerModel(inputCols=cols, values=means, scales=sds)


def heat_forest(label: str, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
                bins: int = FOREST_BINS, seed: int = FOREST_SEED) -> RandomForestRegressor:
    """A forest with bootstrap samples and every feature considered at each split."""
    return RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="offset",
        numTrees=trees, maxDepth=depth, maxBins=bins, seed=seed,
        featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0)


def around_mean(rows: DataFrame, label: str) -> tuple[DataFrame, float]:
    """Rows with the label's distance from its mean in place of the label, and that mean."""
    mean = float(rows.agg(F.avg(label)).first()[0])
    return rows.withColumn(label, F.col(label) - F.lit(mean)), mean


def fit_forest(rows: DataFrame, features: list[str], label: str, trees: int = FOREST_TREES,
               seed: int = FOREST_SEED) -> PipelineModel:
    """Fit imputer → scaler → assembler → random forest; the model adds ``prediction``.

    The forest learns the label's distance from its mean.  With very few rows
    a bootstrap sample can be empty, and MLlib's tree then predicts 0, which
    is the mean here instead of a value far outside the labels.
    """
    inputs = Pipeline(stages=[MedianImputer(inputCols=features), PopulationScaler(inputCols=features),
                              VectorAssembler(inputCols=features, outputCol="features")]).fit(rows)
    centred, mean = around_mean(inputs.transform(rows), label)
    forest = heat_forest(label, trees, seed=seed).fit(centred)
    shifted = SQLTransformer(statement=f"SELECT *, offset + {mean!r}D AS prediction FROM __THIS__")
    return PipelineModel([*inputs.stages, forest, shifted])


def with_prediction(fitted: PipelineModel, rows: DataFrame, name: str, features: dict[str, Column]) -> DataFrame:
    """``rows`` with the model's prediction for the given features as column ``name``.

    The model replaces its input columns, so ``rows`` must not bear their names.
    """
    return fitted.transform(rows.withColumns(features)).select(*rows.columns, F.col("prediction").alias(name))


def r2_by_group(pred: DataFrame, label: str, group: str, prediction: str = "prediction") -> DataFrame:
    """``1 − SSE/SST`` per group; a constant label scores 1 if matched exactly, else 0."""
    y, p = F.col(label), F.col(prediction)
    agg = pred.groupBy(group).agg(
        F.count("*").alias("n_rows"), F.sum((y - p) * (y - p)).alias("_sse"),
        (F.var_pop(label) * F.count("*")).alias("_sst"))
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(group, F.col("n_rows").cast("bigint"), r2.alias("r2"))


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
