"""The nightly run: stages store their results in order, a rerun replaces forecasts, a failed stage stops the later ones."""

from __future__ import annotations

import os

import pytest

from airshed import jobs
from airshed.models import regressors
from airshed.operators.features import current_features
from airshed.plans import nightly
from airshed.sources.feature_store import FeatureStore
from airshed.sources.forecast_store import ForecastStore
from airshed.sources.registry import ModelRegistry
from airshed.sources.tables import Catalog


def test_nightly_run(spark, data_root, tmp_path, monkeypatch):
    # A few trees are enough to see the stages work together.
    monkeypatch.setattr(regressors, "PRODUCTION_BOOSTING", regressors.BoostingSpec(trees=2))
    data = os.path.join(data_root, "sf0.001")
    features, models, forecasts = (str(tmp_path / name) for name in ("features", "models", "forecasts"))
    store, registry = FeatureStore(spark, features), ModelRegistry(spark, models)
    store.import_stored(current_features(Catalog(spark, data).daily_features()))

    def run():
        return sorted(map(tuple, jobs.nightly_run(spark, data, features, models, forecasts).collect()))

    first = run()
    assert first and {r[1] for r in first} == {1, 2, 3} and {r[5] for r in first} == {1}
    assert all((r[3] is None) != (r[4] is None) for r in first)
    stored = store.stored()
    assert stored.count() == stored.select("station_id", "date").distinct().count()

    again = run()
    assert [r[:5] for r in again] == [r[:5] for r in first] and {r[5] for r in again} == {2}
    kept = ForecastStore(spark, forecasts)
    assert sorted(map(tuple, kept.load(jobs.RUN_DAY).collect())) == again
    assert kept.load("2025-10-25").isEmpty()

    def broken(*args, **options):
        raise RuntimeError("no late readings today")

    monkeypatch.setattr(nightly, "rebuild_late_days", broken)
    with pytest.raises(RuntimeError):
        run()
    assert registry.next_version("aqi_model") == 3
    assert sorted(map(tuple, kept.load(jobs.RUN_DAY).collect())) == again
