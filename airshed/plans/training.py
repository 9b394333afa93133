"""Model jobs: the time-ordered split, candidate fits, comparison and retraining.

Rows are the current stored feature rows with no null; the last
ceil(20%) of each station's rows by date form the test set. Scores measure how
well a model recovers the same-day index formula, not multi-day skill.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.cleaning import nan_to_null
from airshed.models import boosting, mlp, regressors, shap
from airshed.operators.features import chronological_split, complete_rows, is_complete
from airshed.schema import KEY, LABEL, MODEL_FEATURES
from airshed.sources.registry import ModelRegistry

MODEL_NAMES = ["linear", "random_forest", "gradient_boosting", "deep_boosting", "mlp"]


def split_rows(current: DataFrame) -> DataFrame:
    """Complete current rows with ``position`` and ``is_test``, persisted for the iterative fits; callers release them."""
    rows = complete_rows(current).select(KEY, "date", *MODEL_FEATURES, LABEL)
    return chronological_split(rows).persist()


def fit(kind: str, train: DataFrame):
    if kind == "linear":
        return regressors.fit_linear(train)
    if kind == "random_forest":
        return regressors.fit_random_forest(train)
    if kind == "gradient_boosting":
        return regressors.fit_boosting(train, regressors.PRODUCTION_BOOSTING)
    if kind == "deep_boosting":
        return boosting.fit_boosted_trees(train, regressors.DEEP_BOOSTING)
    if kind == "mlp":
        return mlp.fit_mlp(train)
    raise ValueError(f"unknown model {kind}")


def holdout_predictions(kind: str, current: DataFrame) -> DataFrame:
    """(station_id, date, label, prediction) for the test rows of a model fitted on the training rows."""
    rows = split_rows(current)
    model = fit(kind, rows.filter(~F.col("is_test")))
    rows.unpersist()
    test = rows.filter(F.col("is_test"))
    return regressors.predict(model, test, [KEY, "date", F.col(LABEL).alias("label")])


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: mse and r2 = 1 - mse / population variance of the labels (null if that is 0)."""
    err = F.col(prediction) - F.col(label)
    return pred.agg(
        F.avg(err * err).alias("mse"),
        F.var_pop(label).alias("_var"),
    ).select("mse", F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"))


def compare_models(current: DataFrame, kinds: list[str] = MODEL_NAMES) -> DataFrame:
    """mse and r2 of each candidate on one shared split.

    The fits run side by side: each is a long chain of small jobs that mostly waits for scheduling.
    """
    rows = split_rows(current)
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))

    def score(kind: str) -> tuple[str, float, float]:
        predicted = regressors.predict(fit(kind, train), test, [F.col(LABEL).alias("label")])
        return kind, *regression_metrics(predicted).first()

    rows.count()
    with ThreadPoolExecutor(len(kinds)) as pool:
        scores = list(pool.map(score, kinds))
    rows.unpersist()
    return current.sparkSession.createDataFrame(scores, "model STRING, mse DOUBLE, r2 DOUBLE")


def horizon_rows(current: DataFrame, horizons: int = 3) -> DataFrame:
    """Complete current rows with the station's index 1 to ``horizons`` calendar days later as ``label_<h>``, null if unknown."""
    label = nan_to_null(F.col(LABEL))
    day = Window.partitionBy(KEY).orderBy(F.unix_date("date"))
    later = current.select("*", *[F.first(label).over(day.rangeBetween(h, h)).alias(f"label_{h}") for h in range(1, horizons + 1)])
    return later.filter(is_complete(current))


def direct_forecast_models(current: DataFrame, horizons: int = 3) -> DataFrame:
    """One model per horizon that forecasts the index from a day's own row, compared with an unchanged index.

    Each is the production model fitted on the row's features and index, with the index ``horizon`` days later as
    label. The last fifth of each station's labelled rows tests it. The fits run side by side.
    """
    rows = horizon_rows(current, horizons).select(KEY, "date", *MODEL_FEATURES, LABEL, *[f"label_{h}" for h in range(1, horizons + 1)]).persist()
    features = [*MODEL_FEATURES, LABEL]

    def score(h: int) -> tuple | None:
        split = chronological_split(rows.withColumn("label", F.col(f"label_{h}")).filter("label is not null")).persist()
        n_train, n_test = split.agg(F.count_if(~F.col("is_test")), F.count_if("is_test")).first()
        if not n_train:
            split.unpersist()
            # A station's only row is a test row: without training rows there is no model to test.
            return (h, 0, n_test, None, None, None) if n_test else None
        model = regressors.fit_boosting(split.filter(~F.col("is_test")), regressors.PRODUCTION_BOOSTING, features, "label")
        predicted = regressors.predict(model, split.filter("is_test"), [LABEL, "label"]).persist()
        unchanged = F.col(LABEL) - F.col("label")
        found = (h, n_train, n_test, *regression_metrics(predicted).first(), predicted.agg(F.avg(unchanged * unchanged)).first()[0])
        predicted.unpersist()
        split.unpersist()
        return found

    with ThreadPoolExecutor(horizons) as pool:
        scores = [found for found in pool.map(score, range(1, horizons + 1)) if found]
    rows.unpersist()
    return current.sparkSession.createDataFrame(
        scores, "horizon INT, n_train BIGINT, n_test BIGINT, mse DOUBLE, r2 DOUBLE, persistence_mse DOUBLE"
    )


def retrain(current: DataFrame, registry: ModelRegistry, name: str = "aqi_model") -> DataFrame:
    """Fits the production model on the training rows, scores the holdout and registers a new version."""
    spark = current.sparkSession
    rows = split_rows(current)
    train = rows.filter(~F.col("is_test"))
    test = rows.filter(F.col("is_test"))
    model = regressors.fit_boosting(train, regressors.PRODUCTION_BOOSTING)
    pred = regressors.predict(model, test, [F.col(LABEL).alias("label")])
    metrics = regression_metrics(pred).first()
    counts = rows.groupBy("is_test").count().collect()
    n_test = sum(r["count"] for r in counts if r["is_test"])
    n_train = sum(r["count"] for r in counts if not r["is_test"])
    version = registry.next_version(name)
    registry.register(
        name, version, model, {"mse": metrics["mse"], "r2": metrics["r2"]}, MODEL_FEATURES,
        "Gradient boosting regressor of the daily index",
    )
    rows.unpersist()
    return spark.createDataFrame(
        [(name, version, n_train, n_test, metrics["mse"], metrics["r2"])],
        "name STRING, version INT, n_train BIGINT, n_test BIGINT, mse DOUBLE, r2 DOUBLE",
    )


def score_rows(current: DataFrame, registry: ModelRegistry, name: str = "aqi_model") -> DataFrame:
    """Latest registered model's unrounded prediction for every complete current row."""
    _, model, features = registry.load_latest(name)
    rows = complete_rows(current)
    return model.transform(rows.select(KEY, "date", LABEL, *features)).select(
        KEY, "date", LABEL, F.col("prediction").cast("double").alias("prediction")
    )


def station_errors(scored: DataFrame) -> DataFrame:
    err = F.col("prediction") - F.col(LABEL)
    return scored.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )


def background_rows(train: DataFrame, size: int = 100) -> DataFrame:
    """A fixed pseudo-random set of up to ``size`` training rows (a top-k by row hash)."""
    return train.orderBy(F.xxhash64(KEY, "date"), KEY, "date").limit(size)


def shap_values(current: DataFrame, work_dir: str, background_size: int = 100) -> DataFrame:
    """Per test row and feature: value, interventional Shapley value and base value of the production model."""
    spark = current.sparkSession
    rows = split_rows(current)
    train = rows.filter(~F.col("is_test"))
    model = regressors.fit_boosting(train, regressors.PRODUCTION_BOOSTING)
    ens = shap.read_ensemble(spark, model, work_dir)
    bg = background_rows(train, background_size).select(*MODEL_FEATURES).collect()
    rows.unpersist()
    background = np.array([[float(v) for v in r] for r in bg], dtype=np.float64).reshape(len(bg), len(MODEL_FEATURES))
    return shap.explain(rows.filter(F.col("is_test")), ens, background, MODEL_FEATURES)
