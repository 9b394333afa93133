"""Response validation and parsing; the bodies are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airshed.sources.backfill_plan import missing_pieces, range_pieces

SCHEMA = ("response_id long, station_id long, kind string, range_start long, range_end long, "
          "fetched_at timestamp, http_status int, body string")
T0 = dt.datetime(2025, 1, 1, 0, 0)

GOOD = '{"list": [{"dt": 1704067200, "main": {"temp": 295.5, "humidity": 60}, "wind": {"speed": 3.25}}]}'
QUOTED = '{"list": [{"dt": "1704070800", "main": {"temp": "296", "humidity": null}, "wind": {"speed": 1}, "x": 1}]}'
NO_WIND = '{"list": [{"dt": 1704067200, "main": {"temp": 295.5, "humidity": 60}}]}'
CUT = '{"list": [{"dt": 1704067200, "main": {"temp": 29'


def _responses(spark, bodies):
    rows = [(i, 7, "history", 0, 10, T0, status, body) for i, (status, body) in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_range_pieces(spark):
    stations = spark.createDataFrame([(1,), (2,)], "station_id long")
    plan = range_pieces(stations, 1730073600, 1761436800)
    one = plan.filter("station_id = 1").orderBy("piece").collect()
    assert len(one) == 52
    assert one[-1]["piece_start"] == 1760918451 and one[-1]["piece_end"] == 1761436800
    assert one[1]["piece_start"] == one[0]["piece_end"] + 1
    # A piece that would start exactly at the end is not made.
    edge = range_pieces(stations, 0, 604801).filter("station_id = 1").collect()
    assert [(r["piece_start"], r["piece_end"]) for r in edge] == [(0, 604800)]


def test_missing_pieces_ignore_failed_and_foreign_ranges(spark):
    stations = spark.createDataFrame([(7,)], "station_id long")
    plan = range_pieces(stations, 0, 1209700)
    rows = [(1, 7, "history", 0, 604800, T0, 200, GOOD), (2, 7, "history", 604801, 1209601, T0, 500, None),
            (3, 7, "history", 5, 10, T0, 200, GOOD), (4, 7, "history", 0, 604800, T0, 200, GOOD)]
    resp = spark.createDataFrame(rows, SCHEMA)
    left = sorted(r["piece"] for r in missing_pieces(plan, resp).collect())
    assert left == [2, 3]
    assert plan.agg(F.max("piece_end")).first()[0] == 1209700
