"""The clean hourly table on made-up readings, and that a second run changes nothing."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from airshed import jobs
from airshed.schema import MEASURES, POLLUTION_MEASURES

HOUR = 1736467200  # 2025-01-10 00:00:00 UTC


def _at(minutes):
    return dt.datetime.fromtimestamp(HOUR + minutes * 60, dt.timezone.utc)


@pytest.fixture()
def feeds(spark, tmp_path):
    weather = [
        (1, HOUR, 280.0, 50.0, 1.0, _at(1)),
        (1, HOUR, 280.0, 50.0, 1.0, _at(1)),  # delivered twice
        (1, HOUR, 290.0, 101.0, math.nan, _at(9)),  # corrects the temperature, its humidity is impossible
        (1, HOUR + 5, 300.0, None, -1.0, _at(2)),
        (1, HOUR + 3600, None, None, None, _at(70)),
        (2, HOUR, 270.0, math.inf, 2.0, _at(1)),
        (2, HOUR, 275.0, 10.0, 2.0, _at(1)),  # arrived together: the largest stays
    ]
    pollution = [(1, HOUR + 60, *[float(n) for n in range(len(POLLUTION_MEASURES))], _at(3))]
    weather = spark.createDataFrame(weather, "station_id long, dt long, temp double, humidity double, wind_speed double, ingested_at timestamp")
    columns = ", ".join(f"{c} double" for c in POLLUTION_MEASURES)
    pollution = spark.createDataFrame(pollution, f"station_id long, dt long, {columns}, ingested_at timestamp")
    weather.write.parquet(str(tmp_path / "weather_hourly.parquet"))
    pollution.write.parquet(str(tmp_path / "pollution_hourly.parquet"))
    return str(tmp_path)


def test_clean_hours_and_values_set_aside(spark, feeds, tmp_path):
    out = str(tmp_path / "out")
    rows = jobs.clean_hourly_table(spark, feeds, out)
    hour = dt.datetime(2025, 1, 10)
    found = {(r.station_id, int((r.hour - hour).total_seconds()) // 3600): r for r in rows.collect()}
    assert set(found) == {(1, 0), (1, 1), (2, 0)}
    first = found[1, 0]
    assert (first.temp, first.humidity, first.wind_speed) == (295.0, 50.0, 1.0)
    assert [first[c] for c in POLLUTION_MEASURES] == [float(n) for n in range(len(POLLUTION_MEASURES))]
    assert all(found[1, 1][c] is None for c in MEASURES)
    assert (found[2, 0].temp, found[2, 0].humidity, found[2, 0].aqi) == (275.0, 10.0, None)

    def stored():
        return sorted(map(tuple, spark.read.parquet(f"{out}/hourly").collect()), key=str), sorted(
            map(tuple, spark.read.parquet(f"{out}/set_aside").collect()))

    before = stored()
    assert [r[:4] + r[5:6] for r in before[1]] == [
        ("weather", 1, HOUR, "humidity", 101.0), ("weather", 1, HOUR + 5, "wind_speed", -1.0), ("weather", 2, HOUR, "humidity", math.inf),
    ]
    jobs.clean_hourly_table(spark, feeds, out)
    assert stored() == before


def test_a_correction_replaces_its_hour_only(spark, feeds, tmp_path):
    out = str(tmp_path / "out")
    jobs.clean_hourly_table(spark, feeds, out)
    late = [(1, HOUR + 3600, 260.0, None, None, _at(999))]
    spark.createDataFrame(late, spark.read.parquet(f"{feeds}/weather_hourly.parquet").schema).write.mode("append").parquet(
        f"{feeds}/weather_hourly.parquet")
    rows = jobs.clean_hourly_table(spark, feeds, out).collect()
    assert sorted((r.station_id, r.temp) for r in rows) == [(1, 260.0), (1, 295.0), (2, 275.0)]
    assert spark.read.parquet(f"{out}/hourly").count() == 4
