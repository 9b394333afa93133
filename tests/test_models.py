"""Model laws on small made-up data: planted coefficients, tree quality, gradients and Shapley additivity."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed import jobs
from airshed.models import mlp, regressors, shap
from airshed.operators.features import chronological_split, complete_rows
from airshed.plans.training import regression_metrics


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.RandomState(0)
    x = rng.uniform(0, 10, (300, 3))
    y = 2.0 + 3.0 * x[:, 0] - 1.5 * x[:, 1] + 0.5 * x[:, 2]
    rows = [(int(i), *map(float, x[i]), float(y[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y double")


def test_linear_recovers_planted_coefficients(planted):
    model = regressors.fit_linear(planted, ["a", "b", "c"], "y")
    lr = model.stages[-1]
    assert list(lr.coefficients) == pytest.approx([3.0, -1.5, 0.5], abs=1e-6)
    assert lr.intercept == pytest.approx(2.0, abs=1e-6)


def test_fits_run_on_few_partitions_whatever_the_training_rows_came_in(planted):
    packed = regressors.packed(planted.repartition(40))
    assert packed.rdd.getNumPartitions() == 1
    assert sorted(packed.collect()) == sorted(planted.collect())


def test_boosting_beats_the_mean_and_matches_its_trees(spark, planted, tmp_path):
    model = regressors.fit_boosting(planted, regressors.BoostingSpec(trees=10, max_depth=3), ["a", "b", "c"], "y")
    pred = model.transform(planted).select(F.col("y").alias("label"), "prediction", "a", "b", "c")
    m = regression_metrics(pred).first()
    assert m["r2"] > 0.5
    ens = shap.read_ensemble(spark, model, str(tmp_path))
    rows = pred.collect()
    x = np.array([[r["a"], r["b"], r["c"]] for r in rows])
    assert ens.predict(x) == pytest.approx([r["prediction"] for r in rows], rel=1e-9, abs=1e-9)


def test_shapley_values_add_up_and_ignore_unused_features(spark, planted, tmp_path):
    df = planted.withColumn("unused", F.lit(1.0))
    model = regressors.fit_boosting(df, regressors.BoostingSpec(trees=5, max_depth=3), ["a", "b", "c", "unused"], "y")
    ens = shap.read_ensemble(spark, model, str(tmp_path))
    rows = df.limit(40).collect()
    x = np.array([[r["a"], r["b"], r["c"], r["unused"]] for r in rows])
    z = x[:25]
    phi = shap.shapley_values(ens, x, z)
    assert phi.sum(axis=1) + shap.base_value(ens, z) == pytest.approx(ens.predict(x), rel=1e-6, abs=1e-9)
    assert np.all(phi[:, 3] == 0.0)


def test_shapley_values_match_brute_force_on_one_tree():
    # One depth-2 tree on two features, checked against enumerating all coalitions.
    leaves = [shap.Leaf(1.0, [(0, 0.5, True), (1, 0.5, True)]), shap.Leaf(2.0, [(0, 0.5, True), (1, 0.5, False)]),
              shap.Leaf(3.0, [(0, 0.5, False)])]
    ens = shap.Ensemble([leaves], [1.0], 0.0)
    x = np.array([[0.0, 1.0]])
    z = np.array([[1.0, 0.0], [0.0, 0.0]])

    def f(s):
        vals = []
        for zi in z:
            v = zi.copy()
            for i in s:
                v[i] = x[0, i]
            vals.append(ens.predict(v[None, :])[0])
        return np.mean(vals)

    brute = [0.5 * (f({0}) - f(set())) + 0.5 * (f({0, 1}) - f({1})),
             0.5 * (f({1}) - f(set())) + 0.5 * (f({0, 1}) - f({0}))]
    assert shap.shapley_values(ens, x, z)[0] == pytest.approx(brute)


def test_mlp_gradient_matches_finite_differences():
    rng = np.random.RandomState(1)
    params = mlp.init_params([3, 4, 2, 1], 0)
    x, y = rng.normal(size=(6, 3)), rng.normal(size=6)
    _, grads = mlp.gradient_sums(params, x, y)
    eps = 1e-6
    for k in range(len(params)):
        flat = params[k].ravel()
        for j in range(min(3, flat.size)):
            old = flat[j]
            flat[j] = old + eps
            up, _ = mlp.gradient_sums(params, x, y)
            flat[j] = old - eps
            down, _ = mlp.gradient_sums(params, x, y)
            flat[j] = old
            assert grads[k].ravel()[j] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-6)


def test_mlp_blocks_hold_every_training_row_once(planted):
    rows = planted.select("a", "b", "c", "y")
    blocks = mlp._blocks(regressors.packed(rows.repartition(40))).collect()
    assert len(blocks) == 1
    assert sorted(map(tuple, np.concatenate(blocks).tolist())) == sorted(map(tuple, rows.collect()))


def test_mlp_predictions_are_finite(planted):
    model = mlp.fit_mlp(planted, mlp.MLPSpec(hidden=(8, 4), max_passes=20), ["a", "b", "c"], "y")
    pred = model.transform(planted).select("prediction").collect()
    assert all(np.isfinite(r["prediction"]) for r in pred)
    assert model.passes <= 20


def test_mlp_passes_over_few_rows_are_one_job(spark, planted):
    spark.sparkContext.setJobGroup("passes", "network passes")
    model = mlp.fit_mlp(planted, mlp.MLPSpec(hidden=(8, 4), max_passes=60), ["a", "b", "c"], "y")
    jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup("passes")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert model.passes == 60 and 0 < len(jobs_run) < 10


def test_mlp_learns_the_same_from_spread_rows(planted):
    spec = mlp.MLPSpec(hidden=(8, 4), max_passes=20)
    one = mlp.fit_mlp(planted, spec, ["a", "b", "c"], "y")
    spread = mlp.fit_mlp(planted.repartition(3), spec, ["a", "b", "c"], "y", rows_per_task=100)
    assert spread.passes == one.passes
    for a, b in zip(one.params, spread.params):
        assert b == pytest.approx(a, rel=1e-6, abs=1e-9)


@pytest.fixture(scope="module")
def held_out_rows(spark, sf001):
    rows = complete_rows(jobs.feature_table_current(spark, sf001))
    return {(r.station_id, r.date): r.us_aqi for r in chronological_split(rows).filter("is_test").collect()}


@pytest.mark.parametrize("job", ["fit_linear", "fit_random_forest", "fit_gradient_boosting"])
def test_candidates_predict_every_test_row_better_than_the_mean(spark, sf001, held_out_rows, job):
    found = getattr(jobs, job)(spark, sf001).collect()
    assert {(r.station_id, r.date): r.label for r in found} == held_out_rows and len(found) == len(held_out_rows)
    labels = np.array([r.label for r in found])
    assert np.mean((labels - [r.prediction for r in found]) ** 2) < labels.var()


def test_importance_ranks_every_feature_by_its_attributions(spark, sf001, held_out_rows):
    rows = jobs.shap_importance(spark, sf001).orderBy("rank").collect()
    assert len(rows) == 42 and [r["rank"] for r in rows] == list(range(1, 43))
    values = [r["mean_abs_phi"] for r in rows]
    assert values == sorted(values, reverse=True) and values[0] > 0 and min(values) >= 0
