"""The restated index on hand-computed means, with the US bands and with a table of bands of one's own."""

from __future__ import annotations

import datetime as dt

import pytest

from airshed.operators.restated import BANDS_SCHEMA, restate_index, us_bands
from airshed.schema import DAILY_COLUMNS

DAY = dt.date(2025, 1, 10)


def _daily(spark, *days):
    rows = [(n, DAY, *[{"us_aqi": None, **day}.get(c) for c in DAILY_COLUMNS]) for n, day in enumerate(days)]
    return spark.createDataFrame(rows, "station_id long, date date, " + ", ".join(f"{c} double" for c in DAILY_COLUMNS))


def test_units_gaps_and_tops(spark):
    found = {r.station_id: r for r in restate_index(_daily(
        spark,
        {"pm2_5": 12.07, "us_aqi": 50.0},  # between two bands: cut to 12.0
        {"o3": 120.0},  # 61.125 ppb are 0.061 ppm
        {"pm10": 9999.0, "us_aqi": 501.0},  # above the top band
        {"pm2_5": 12.0, "pm10": 54.9},  # both at 50
        {"pm2_5": -1.0, "temp": 280.0},
        {"o3": 9999.0},  # the top ozone band ends at 300
        {"pm2_5": 35.4},
    ), us_bands(spark)).collect()}
    assert (found[0].restated_aqi, found[0].band, found[0].restated_band, found[0].pollutants) == (50.0, 1, 1, ["pm2_5"])
    assert found[1].restated_aqi == pytest.approx(51 + 49 / 0.015 * 0.006)
    assert (found[1].us_aqi, found[1].band, found[1].restated_band) == (None, None, 2)
    assert (found[2].restated_aqi, found[2].band, found[2].restated_band) == (500.0, 8, 7)
    assert found[3].pollutants == ["pm10", "pm2_5"]
    assert (found[4].restated_aqi, found[4].restated_band, found[4].pollutants) == (None, None, [])
    assert found[5].restated_aqi == 300.0
    assert found[6].restated_aqi == pytest.approx(100.0)


def test_bands_of_ones_own(spark):
    bands = spark.createDataFrame([("nh3", None, 1.0, 0, 0.0, 9.0, 0.0, 90.0), ("nh3", None, 1.0, 0, 10.0, 10.0, 91.0, 91.0)], BANDS_SCHEMA)
    rows = restate_index(_daily(spark, {"nh3": 3.9, "pm2_5": 400.0}, {"nh3": 77.0}), bands).collect()
    assert {r.station_id: (r.restated_aqi, r.pollutants) for r in rows} == {0: (30.0, ["nh3"]), 1: (91.0, ["nh3"])}
