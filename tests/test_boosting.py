"""Boosted trees on binned features: one job for few rows, the same trees however the rows are spread."""

from __future__ import annotations

import numpy as np
import pytest

from airshed import jobs
from airshed.models import boosting
from airshed.models.regressors import BoostingSpec
from airshed.plans import training


@pytest.fixture(scope="module")
def stepped(spark):
    rng = np.random.RandomState(3)
    x = rng.randint(0, 40, (600, 3)).astype(float)
    y = np.where(x[:, 0] <= 11, 10.0, 50.0) + np.where(x[:, 1] <= 29, 0.0, 7.0) + x[:, 2] / 8
    return spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, y double")


def _predicted(model, rows) -> np.ndarray:
    found = model.transform(rows).select("a", "b", "c", "y", "prediction").collect()
    return np.array(sorted(tuple(r) for r in found))


def test_first_tree_splits_where_the_label_steps(stepped):
    model = boosting.fit_boosted_trees(stepped, BoostingSpec(trees=1, max_depth=1, learning_rate=1.0), ["a", "b", "c"], "y")
    found = _predicted(model, stepped)
    low = found[:, 0] <= 11
    assert found[low, 4] == pytest.approx(found[low, 3].mean()) and found[~low, 4] == pytest.approx(found[~low, 3].mean())


def test_spread_rows_give_the_same_trees_as_rows_in_one_task(stepped):
    spec = BoostingSpec(trees=4, max_depth=3, learning_rate=0.5)
    one = boosting.fit_boosted_trees(stepped, spec, ["a", "b", "c"], "y")
    spread = boosting.fit_boosted_trees(stepped.repartition(3), spec, ["a", "b", "c"], "y", rows_per_task=200)
    assert _predicted(spread, stepped) == pytest.approx(_predicted(one, stepped))
    found = _predicted(one, stepped)
    assert np.mean((found[:, 4] - found[:, 3]) ** 2) < 0.05 * found[:, 3].var()


def test_hundreds_of_trees_need_few_jobs(spark, stepped):
    spark.sparkContext.setJobGroup("many-trees", "many trees")
    boosting.fit_boosted_trees(stepped, BoostingSpec(trees=300, max_depth=6, learning_rate=0.15), ["a", "b", "c"], "y")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("many-trees")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 30


def test_a_constant_label_is_predicted_as_it_is(spark):
    rows = spark.createDataFrame([(float(i), 5.0) for i in range(10)], "a double, y double")
    model = boosting.fit_boosted_trees(rows, BoostingSpec(trees=3), ["a"], "y")
    assert {r.prediction for r in model.transform(rows).collect()} == {5.0}


def test_comparison_fits_its_large_ensemble_in_few_jobs(spark, sf001):
    rows = training.split_rows(jobs.feature_table_current(spark, sf001))
    spark.sparkContext.setJobGroup("comparison", "large ensemble")
    model = training.fit("deep_boosting", rows.filter("not is_test"))
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("comparison")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rows.unpersist()
    assert len(model.trees) == 500 and 0 < len(started) < 30
