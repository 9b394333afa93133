"""Requests for the holes in the hourly feeds, and what they bring. Stations, readings and responses are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from airshed.schema import POLLUTION_MEASURES, WEATHER_MEASURES
from airshed.sources.backfill_plan import PIECE_SECONDS, gap_requests
from airshed.sources.tables import Catalog

T0 = 1735689600  # 2025-01-01 00:00:00 UTC
HOUR = 3600
RESPONSES = ("response_id long, station_id long, kind string, range_start long, range_end long, fetched_at timestamp, "
             "http_status int, body string")


def _feed(spark, measures, rows):
    """``rows``: (station, epoch second); every measure is 1."""
    df = spark.createDataFrame(rows, "station_id long, dt long")
    return df.select("*", *[F.lit(1.0).alias(m) for m in measures], F.timestamp_seconds("dt").alias("ingested_at"))


@pytest.fixture(scope="module")
def landed(spark):
    stations = spark.createDataFrame([(1, 10.0, 20.0), (2, 1.0, 2.0), (3, 0.0, 0.0)], "station_id long, latitude double, longitude double")
    far = 400 * 24  # hours
    weather = _feed(spark, WEATHER_MEASURES, [(1, T0 + 59), (1, T0 + 59), (1, T0 + 3 * HOUR), (1, T0 + far * HOUR), (9, T0), (9, T0 + 9 * HOUR)])
    pollution = _feed(spark, POLLUTION_MEASURES, [(1, T0 - HOUR), (1, T0 + HOUR - 1), (1, T0 + far * HOUR), (2, T0), (2, T0 + HOUR)])
    return stations, weather, pollution, far


def test_requests_cover_exactly_the_holes(landed):
    stations, weather, pollution, far = landed
    found = {}
    for r in gap_requests(stations, weather, pollution).collect():
        found.setdefault((r.feed, r.station_id, r.latitude), []).append((r.range_start, r.range_end))
    assert found.keys() == {("weather", 1, 10.0), ("pollution", 1, 10.0), ("weather", 2, 1.0)}
    assert found["pollution", 1, 10.0] == [(T0 + HOUR, T0 + far * HOUR - 1)]
    assert found["weather", 2, 1.0] == [(T0, T0 + 2 * HOUR - 1)]
    first, second, *pieces = sorted(found["weather", 1, 10.0])
    assert (first, second) == ((T0 - HOUR, T0 - 1), (T0 + HOUR, T0 + 3 * HOUR - 1))
    start, end = T0 + 4 * HOUR, T0 + far * HOUR - 1
    expected = [(s, min(s + PIECE_SECONDS, end)) for s in range(start, end, PIECE_SECONDS + 1)]
    assert pieces == expected and len(pieces) > 50


def _weather_body(*entries):
    return json.dumps({"list": [{"dt": d, "main": {"temp": t, "humidity": 50}, "wind": {"speed": 2}} for d, t in entries]})


def _store(spark, landed, folder):
    feeds = Catalog(spark, str(folder))
    for name, df in (("weather_hourly", landed[1]), ("pollution_hourly", landed[2])):
        df.write.parquet(feeds.path(name))
    return feeds
