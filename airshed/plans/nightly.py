"""The whole nightly cycle for one day: features, late corrections, a new model, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import parse_day
from airshed.plans.features import feature_catchup, rebuild_late_days
from airshed.plans.forecast import forecast_inputs, station_forecast, today_estimate
from airshed.plans.training import retrain
from airshed.sources.feature_store import FeatureStore
from airshed.sources.forecast_store import ForecastStore
from airshed.sources.registry import ModelRegistry
from airshed.sources.tables import Catalog


def nightly_run(feeds: Catalog, store: FeatureStore, registry: ModelRegistry, forecasts: ForecastStore, run_day,
                name: str = "aqi_model") -> DataFrame:
    """Runs the four stages as of the last second of ``run_day`` and returns the forecasts stored.

    Each stage works on what the ones before it stored. A stage that fails ends the run with its error: later stages
    store nothing and earlier forecasts stay. Running a day again replaces its forecasts and registers a further
    model version.
    """
    day = parse_day(run_day)
    as_of = f"{day} 23:59:59"
    weather, pollution = feeds.weather_hourly(), feeds.pollution_hourly()
    feature_catchup(weather, pollution, store, day)
    rebuild_late_days(weather, pollution, store, last_day=day)
    version = retrain(store.current(), registry, name).first()["version"]
    model, features = registry.load(name, version)
    current = store.current()
    today = today_estimate(weather, pollution, current, as_of)
    inputs = forecast_inputs(feeds.weather_responses(), feeds.pollution_responses(), as_of)
    rows = station_forecast(current, today, inputs, model, features, as_of)
    return forecasts.save(day, rows.drop("day_label").withColumn("model_version", F.lit(version)))
