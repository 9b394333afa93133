"""Forecast ranges against a plain ranking, and the replay with served and perfect measures on a made-up model."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from airshed.plans.forecast_quality import forecast_error_sources, forecast_intervals, network_margins
from airshed.schema import FEATURE_ROW_COLUMNS
from airshed.sources.feature_store import feature_schema

DAY = dt.date(2025, 1, 10)
T0 = 1736467200  # DAY 00:00:00 UTC


def _margin(errors):
    k = -(-9 * (len(errors) + 1) // 10)
    return sorted(errors)[k - 1] if k <= len(errors) else None


@pytest.mark.parametrize("n, values", [(1, 9), (8, 9), (9, 9), (1999, 10**9), (2000, 10**9), (20_000, 10**9), (20_000, 7)])
def test_network_margin_is_exact(spark, n, values):
    draw = random.Random(n)
    errors = [float(draw.randrange(values)) for _ in range(n)]
    row = network_margins(spark.createDataFrame([(1, e) for e in errors], "horizon int, err double")).first()
    assert (row.n, row.margin) == (n, _margin(errors))


def test_ranges_come_from_the_station_or_the_network(spark):
    errors = [(1, 1, float(-e)) for e in range(1, 11)] + [(2, 1, 50.0)] + [(2, 2, 1.0)]
    forecast = [(s, h, DAY, p) for s, h, p in ((1, 1, 5), (2, 1, 100), (2, 2, 7), (2, 3, 7), (3, 1, None))]
    rows = forecast_intervals(
        spark.createDataFrame(forecast, "station_id long, horizon int, date date, predicted_aqi long"),
        spark.createDataFrame(errors, "station_id long, horizon int, err double"),
    ).collect()
    assert {(r.station_id, r.horizon): (r.low, r.high, r.margin, r.n, r.basis) for r in rows} == {
        (1, 1): (0.0, 15.0, 10.0, 10, "station"),
        (2, 1): (50.0, 150.0, 50.0, 11, "network"),
        (2, 2): (None, None, None, 1, "network"),
        (2, 3): (None, None, None, 0, "network"),
        (3, 1): (None, None, 50.0, 11, "network"),
    }


class _TemperaturePlusLag:
    """Predicts the day's temperature plus the index of the day before."""

    def transform(self, rows):
        return rows.withColumn("prediction", F.col("temp") + F.col("aqi_lag_1_day"))


def _response(response_id, hour, body):
    return response_id, 1, "forecast", None, None, dt.datetime.fromtimestamp(T0 + hour * 3600, dt.timezone.utc), 200, json.dumps({"list": body})


def test_served_and_perfect_measures_on_the_same_cases(spark):
    def weather(day, temp):
        return {"dt": T0 + day * 86400, "main": {"temp": temp, "humidity": 1}, "wind": {"speed": 1}}

    components = dict.fromkeys(["co", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"], 1)
    pollution = [{"dt": T0 + day * 86400, "main": {"aqi": 1}, "components": components} for day in range(5)]
    schema = "response_id long, station_id long, kind string, range_start long, range_end long, fetched_at timestamp, http_status int, body string"
    weather_responses = [
        _response(1, 6, [weather(1, 12), weather(2, 13)]),  # the latest at noon of day 0
        _response(2, 13, [weather(1, 99), weather(2, 15)]),  # fetched after that noon, so it serves day 1
        _response(3, 37, [weather(2, 99), weather(3, 99)]),  # serves day 2, whose next day is not stored
    ]
    stored = []
    for day, temp, index in ((0, 10.0, 100.0), (1, 10.0, 111.0), (2, 10.0, 120.0)):
        values = {c: 1.0 for c in FEATURE_ROW_COLUMNS[2:]} | {"temp": temp, "us_aqi": index, "month": 1}
        stored.append((1, DAY + dt.timedelta(days=day), *values.values()))
    rows = forecast_error_sources(
        spark.createDataFrame(stored, feature_schema(False)), spark.createDataFrame(weather_responses, schema),
        spark.createDataFrame([_response(1, 0, pollution)], schema), _TemperaturePlusLag(), ["temp", "aqi_lag_1_day"],
    ).collect()
    # One day ahead: from day 0, 112 served and 110 perfect for 111; from day 1, 126 and 121 for 120.
    # Two days ahead: from day 0, 125 served and 120 perfect for 120.
    assert {r.horizon: tuple(r)[1:] for r in rows} == {1: (2, 3.5, 1.0, 10.0, 3.5), 2: (1, 5.0, 0.0, 20.0, 5.0)}
    assert all(math.fabs(r.served_mae - r.perfect_mae) <= r.mean_shift for r in rows)
