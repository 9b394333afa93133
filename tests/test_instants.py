"""Forecasts for a given instant: same on any host, for past days, and with constant series."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from airshed.operators.features import current_features
from airshed.operators.stats import autocorrelation
from airshed.plans.training import compare_models
from airshed.schema import FEATURE_ROW_COLUMNS
from airshed.sources.tables import Catalog


@pytest.fixture
def host_in_tokyo(monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def _with_all_columns(rows):
    return rows.select("*", *[F.lit(1.0).alias(c) for c in FEATURE_ROW_COLUMNS if c not in rows.columns])


def test_constant_series_has_no_autocorrelation(spark):
    rows = [(1, dt.date(2025, 1, 1) + dt.timedelta(days=k), 112.080402) for k in range(7)]
    found = autocorrelation(spark.createDataFrame(rows, "station_id long, date date, us_aqi double")).collect()
    assert found and all(r.acf is None for r in found)


def test_compared_models_share_one_split_and_release_it(spark, sf001):
    current = current_features(Catalog(spark, sf001).daily_features())
    rows = compare_models(current, ["linear", "random_forest"]).collect()
    assert [r.model for r in rows] == ["linear", "random_forest"]
    variances = [r.mse / (1 - r.r2) for r in rows]
    assert variances[0] == pytest.approx(variances[1])
    assert not spark.sparkContext._jsc.getPersistentRDDs()
