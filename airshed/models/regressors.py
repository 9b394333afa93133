"""Regressors of the daily index on the 42 same-day and lag features, fitted on Spark.

One pooled model is fitted over all stations on the training rows of a
time-ordered split; predictions come from ``PipelineModel.transform``, so
scoring runs on the executors and a saved model predicts the same after a
reload.

Boosting follows the usual squared-loss recipe: start from the mean label and
add trees fitted to the residuals, scaled by the learning rate. MLlib fits
each tree to the negative gradient of (y - F)^2, which is twice the residual,
so its step size is half the learning rate; labels are centred on the
training mean so the ensemble starts from it.

A fit runs many short steps over the same rows. Each step costs a task per
partition, and each task of a tree step sends the statistics of all nodes it
saw, so the rows are packed into at most one partition per core first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.schema import LABEL, MODEL_FEATURES
from airshed.session import materialise

MAX_BINS = 128
# Fewer rows than this do not pay for a further task in every step of a fit.
ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class BoostingSpec:
    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42


PRODUCTION_BOOSTING = BoostingSpec()
DEEP_BOOSTING = BoostingSpec(trees=500, max_depth=6, learning_rate=0.15, seed=42)


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def packed(train: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """A copy of ``train`` in at most one partition per core, and in fewer if it has few rows.

    The copy does not remember how the rows were made; otherwise every task of every step would carry that plan.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return materialise(train.coalesce(max(1, min(cores, -(-train.count() // rows_per_task)))))


def fit_linear(train: DataFrame, features: list[str] = MODEL_FEATURES, label: str = LABEL) -> PipelineModel:
    """Ordinary least squares with an intercept and no penalty (normal equations)."""
    lr = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction", solver="normal",
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False,
    )
    return Pipeline(stages=[_assembler(features), lr]).fit(train)


def fit_random_forest(train: DataFrame, features: list[str] = MODEL_FEATURES, label: str = LABEL,
                      trees: int = 100, max_depth: int = 5, seed: int = 42) -> PipelineModel:
    """Bagged regression trees, every feature considered at each split.

    A node needs 4 rows to be split; MLlib expresses this as at least 2 rows in
    each child, which is the nearest rule it offers.
    """
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="prediction", numTrees=trees, maxDepth=max_depth,
        minInstancesPerNode=2, featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True, seed=seed,
        maxBins=MAX_BINS,
    )
    return Pipeline(stages=[_assembler(features), rf]).fit(packed(train))


def fit_boosting(train: DataFrame, spec: BoostingSpec = PRODUCTION_BOOSTING, features: list[str] = MODEL_FEATURES,
                 label: str = LABEL) -> PipelineModel:
    """Gradient boosted trees under squared loss, starting from the training mean."""
    mean = train.agg(F.avg(label)).first()[0] or 0.0
    centred = packed(train).withColumn("_centred_label", F.col(label) - F.lit(float(mean)))
    gbt = GBTRegressor(
        featuresCol="features", labelCol="_centred_label", predictionCol="_raw_prediction", lossType="squared",
        maxIter=spec.trees, maxDepth=spec.max_depth, stepSize=spec.learning_rate / 2.0, seed=spec.seed,
        subsamplingRate=1.0, featureSubsetStrategy="all", maxBins=MAX_BINS, checkpointInterval=10,
        cacheNodeIds=False,
    )
    shift = SQLTransformer(statement=f"SELECT *, _raw_prediction + {float(mean)!r} AS prediction FROM __THIS__")
    return Pipeline(stages=[_assembler(features), gbt, shift]).fit(centred)


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the model's unrounded ``prediction``."""
    return model.transform(rows).select(*keep, F.col("prediction").cast("double").alias("prediction"))


def boosting_offset(model: PipelineModel) -> float:
    """The training mean added to the trees' sum."""
    statement = model.stages[-1].getStatement()
    return float(statement.split("_raw_prediction + ")[1].split(" AS")[0])
