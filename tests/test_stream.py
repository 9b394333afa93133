"""The streaming feature job equals the batch job, also when stopped and restarted between files.

The readings are made up for the test: two stations, hourly for three weeks, with repeated seconds,
a weather reading that matches no pollution second, and readings delivered days late.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from airshed.plans.features import feature_rows
from airshed.operators.daily import daily_aqi
from airshed.schema import FEATURE_ROW_COLUMNS
from airshed.sources.feature_store import FeatureStore
from airshed.streaming.daily_stream import close_open_days, closed_days_stream, run_daily_feature_stream

START = 1735689600  # 2025-01-01 00:00:00 UTC
HOURS = 21 * 24


def _readings(spark, hours=HOURS):
    weather, pollution = [], []
    for station in (1, 2):
        for h in range(hours):
            if station == 2 and 100 <= h < 130:
                continue  # a gap of more than a day
            dt = START + h * 3600
            weather.append((station, dt, 270.0 + (h % 17) * 0.25, 40.0 + (h % 9), (h % 11) * 0.25))
            pollution.append((station, dt, 1.0 + h % 5, 200.0 + h % 7, 10.0 + h % 13, 0.0625, 5.0 + h % 3,
                              10.0 + (h % 40) * 0.25, 30.0 + h % 50, 1.0))
        weather.append((station, START + 7, 280.0, 50.0, 1.0))  # matches no pollution second
        weather.append((station, START + 5 * 3600, 281.0, 51.0, 2.0))  # a repeated second
    w = spark.createDataFrame(weather, "station_id long, dt long, temp double, humidity double, wind_speed double")
    p = spark.createDataFrame(
        pollution,
        "station_id long, dt long, aqi double, co double, no2 double, o3 double, so2 double, pm2_5 double, "
        "pm10 double, nh3 double",
    )
    return w, p


def _land(df, folder, lo, hi, name):
    part = df.filter((F.col("dt") >= lo) & (F.col("dt") < hi))
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_with_restart_equals_batch(spark, tmp_path):
    w, p = _readings(spark)
    base = str(tmp_path)
    cut = START + 10 * 86400
    # Readings of days 1-10 land first, one hour of day 8 held back; the rest lands after a restart.
    late = START + 7 * 86400 + 3 * 3600
    for df, feed in ((w, "weather"), (p, "pollution")):
        folder = os.path.join(base, feed)
        _land(df.filter(F.col("dt") != late), folder, 0, cut, "part1")
    store = FeatureStore(spark, os.path.join(base, "table"))
    ckpt = os.path.join(base, "checkpoint")
    wdir, pdir = os.path.join(base, "weather"), os.path.join(base, "pollution")
    # The file source reads a folder; each landed part is a sub-folder of parquet files.
    run_daily_feature_stream(spark, wdir + "/*", pdir + "/*", store, ckpt)
    for df, feed in ((w, "weather"), (p, "pollution")):
        folder = os.path.join(base, feed)
        rest = df.filter((F.col("dt") >= cut) | (F.col("dt") == late))
        rest.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "part2"))
    watermark = run_daily_feature_stream(spark, wdir + "/*", pdir + "/*", store, ckpt)
    close_open_days(w, p, store, watermark)
    got = {tuple(r) for r in store.current().select(*FEATURE_ROW_COLUMNS).collect()}
    want = {tuple(r) for r in feature_rows(daily_aqi(w, p)).collect()}
    assert {r[:2] for r in got} == {r[:2] for r in want}
    assert got == want


def test_a_reading_15_days_late_still_counts(spark, tmp_path):
    w, p = _readings(spark, 40 * 24)
    late, cut = START + 15 * 86400 + 7 * 3600, START + 30 * 86400 + 3600
    store, checkpoint = FeatureStore(spark, str(tmp_path / "table")), str(tmp_path / "checkpoint")
    folders = {"weather": w, "pollution": p}
    for part, landed in (("part1", (F.col("dt") < cut) & (F.col("dt") != late)), ("part2", (F.col("dt") >= cut) | (F.col("dt") == late))):
        for feed, df in folders.items():
            df.filter(landed).coalesce(1).write.parquet(str(tmp_path / feed / part))
        watermark = run_daily_feature_stream(spark, *[str(tmp_path / feed / "*") for feed in folders], store, checkpoint)
    # Without the flush of open days: the day itself, and days whose lags reach it, were closed by the stream.
    closed = F.col("date") < F.lit(watermark.date())
    got = {tuple(r) for r in store.current().select(*FEATURE_ROW_COLUMNS).filter(closed).collect()}
    assert got == {tuple(r) for r in feature_rows(daily_aqi(w, p)).filter(closed).collect()}
    assert max(r[1] for r in got).isoformat() == "2025-01-23"


def test_an_open_day_is_one_entry_of_state_however_many_readings_it_has(spark, tmp_path):
    w, p = _readings(spark, 3 * 24)
    for feed, df in (("weather", w), ("pollution", p)):
        df.coalesce(1).write.parquet(str(tmp_path / feed))
    days = closed_days_stream(spark, str(tmp_path / "weather"), str(tmp_path / "pollution"), "16 days")
    query = (
        days.writeStream.format("noop").outputMode("append").option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert [op["numRowsTotal"] for op in query.lastProgress["stateOperators"]] == [2 * 3]
