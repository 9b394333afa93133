"""Errors of provider forecasts and of direct forecast models, on made-up responses and feature rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from airshed.plans.training import direct_forecast_models, horizon_rows
from airshed.schema import MODEL_FEATURES

DAY = dt.date(2025, 1, 10)
T0 = 1736467200  # DAY 00:00:00 UTC
RESPONSES = ("response_id long, station_id long, kind string, range_start long, range_end long, fetched_at timestamp, "
             "http_status int, body string")
COMPONENTS = ["co", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]


def _response(response_id, hour, entries, status=200):
    at = dt.datetime.fromtimestamp(T0 + hour * 3600, dt.timezone.utc)
    return response_id, 1, "forecast", None, None, at, status, json.dumps({"list": entries})


def _weather(day, temp):
    return {"dt": T0 + day * 86400 + 3600, "main": {"temp": temp, "humidity": None}, "wind": {"speed": 1}}


def _pollution(day, pm2_5):
    return {"dt": T0 + day * 86400, "main": {"aqi": 2}, "components": {c: pm2_5 if c == "pm2_5" else -1 for c in COMPONENTS}}


@pytest.fixture(scope="module")
def features(spark):
    rows = []
    for station in (1, 2):
        for n in range(120):
            if station == 2 and n % 10 == 3:
                continue
            index = 50 + 30 * math.sin(n / 5) + station
            values = {**dict.fromkeys(MODEL_FEATURES, 1.0), "temp": math.nan if n == 50 else math.cos(n / 5), "month": 1}
            rows.append((station, DAY + dt.timedelta(days=n), *values.values(), math.nan if n == 60 else index))
    kinds = ", ".join(f"{c} {'long' if c == 'month' else 'double'}" for c in MODEL_FEATURES)
    return spark.createDataFrame(rows, f"station_id long, date date, {kinds}, us_aqi double")


def test_labels_lie_exactly_so_many_days_later(features):
    index = {(r.station_id, r.date): r.us_aqi for r in features.collect() if not math.isnan(r.us_aqi)}
    rows = horizon_rows(features).collect()
    incomplete = {DAY + dt.timedelta(days=n) for n in (50, 60)}
    assert {(r.station_id, r.date) for r in rows} == {k for k in index if k[1] not in incomplete}
    for r in rows:
        for h in (1, 2, 3):
            assert r[f"label_{h}"] == index.get((r.station_id, r.date + dt.timedelta(days=h)))


def test_direct_models_beat_an_unchanged_index(features):
    labelled = horizon_rows(features).collect()
    found = {r.horizon: r for r in direct_forecast_models(features).collect()}
    assert set(found) == {1, 2, 3}
    for h, r in found.items():
        own = [x for x in labelled if x[f"label_{h}"] is not None]
        assert r.n_train + r.n_test == len(own)
        tested = [x for s in (1, 2) for x in sorted((x for x in own if x.station_id == s), key=lambda x: x.date)[-math.ceil(sum(x.station_id == s for x in own) / 5):]]
        assert r.n_test == len(tested)
        assert r.persistence_mse == pytest.approx(sum((x.us_aqi - x[f"label_{h}"]) ** 2 for x in tested) / len(tested))
        assert r.mse < r.persistence_mse and r.r2 > 0
    assert direct_forecast_models(features.limit(0)).collect() == []
