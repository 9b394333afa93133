"""Hand-written cases: band edges, join order, lags after a missing day, fills, splits and metrics.

All inputs here are small rows made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.functions.aqi import sub_index, us_aqi
from airshed.operators.daily import daily_aqi, daily_means
from airshed.operators.features import chronological_split, holdout_size
from airshed.operators.fills import fill_forward_backward, linear_interpolate, trailing_mean
from airshed.operators.hourly import hourly_join, station_month_health, unmatched_hours
from airshed.operators.lags import with_calendar_lags, with_row_lags
from airshed.operators.stats import autocorrelation, correlation_matrix
from airshed.plans.training import regression_metrics
from airshed.schema import MEASURES

SUB_INDEX_CASES = [
    ("pm2_5", 0.0, 0.0), ("pm2_5", 12.0, 50.0), ("pm2_5", 12.05, None), ("pm2_5", 12.1, 51.0),
    ("pm2_5", 40.0, 112.080402), ("pm2_5", 500.4, 500.0), ("pm2_5", 500.5, None), ("pm2_5", -1.0, None),
    ("pm10", 54.5, None), ("pm10", 100.0, 73.272727), ("o3", 0.06, 67.333333), ("o3", 60.0, None),
    ("no2", 20.0, 18.867925), ("so2", 10.0, 14.285714), ("co", 5.0, 56.0), ("co", 300.0, None),
]


@pytest.mark.parametrize("pollutant,value,expected", SUB_INDEX_CASES)
def test_sub_index(spark, pollutant, value, expected):
    got = spark.range(1).select(sub_index(F.lit(value), pollutant).alias("s")).first()["s"]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-6)


def _day(spark, **vals):
    cols = {p: F.lit(vals.get(p)).cast("double") for p in ["pm2_5", "pm10", "o3", "no2", "so2", "co"]}
    return spark.range(1).select(us_aqi(cols).alias("a")).first()["a"]


def test_us_aqi_sample_and_extreme_day(spark):
    sample = dict(co=300, no2=20, o3=60, so2=10, pm2_5=40, pm10=100)
    assert _day(spark, **sample) == pytest.approx(112.080402, abs=1e-6)
    # An off-scale pm2_5 has no sub-index, so the day scores lower.
    assert _day(spark, **{**sample, "pm2_5": 600}) == pytest.approx(73.272727, abs=1e-6)
    assert _day(spark) is None


def _feeds(spark, weather_rows, pollution_rows):
    w = spark.createDataFrame(weather_rows, "station_id long, dt long, temp double, humidity double, wind_speed double")
    p = spark.createDataFrame(
        pollution_rows,
        "station_id long, dt long, aqi double, co double, no2 double, o3 double, so2 double, pm2_5 double, "
        "pm10 double, nh3 double",
    )
    return w, p


def test_utc_midnight(spark):
    w, p = _feeds(
        spark,
        [(1, 1730159999, 1.0, 1.0, 1.0), (1, 1730160000, 2.0, 2.0, 2.0)],
        [(1, 1730159999, 1.0, 1.0, 1.0, 0.01, 1.0, 1.0, 1.0, 1.0), (1, 1730160000, 1.0, 1.0, 1.0, 0.01, 1.0, 1.0, 1.0, 1.0)],
    )
    dates = sorted(r["date"] for r in daily_aqi(w, p).collect())
    assert dates == [dt.date(2024, 10, 28), dt.date(2024, 10, 29)]


def test_join_then_average_differs_from_average_then_join(spark):
    w, p = _feeds(spark, [(1, 0, 10.0, 1.0, 1.0), (1, 3600, 20.0, 1.0, 1.0)],
                  [(1, 0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    history = daily_aqi(w, p).first()["temp"]
    forecast = daily_means(w, ["temp"]).join(daily_means(p, ["aqi"]), ["station_id", "date"]).first()["temp"]
    assert history == 10.0 and forecast == 15.0


def test_repeated_second_multiplies_pairs(spark):
    w, p = _feeds(spark, [(1, 0, 1.0, 1.0, 1.0)] * 2, [(1, 0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)] * 2)
    assert hourly_join(w, p).count() == 4


def test_pair_means_equal_means_over_materialised_pairs(spark):
    # Made-up feeds: a second repeated 3 x 2 times, nulls in some copies, an unmatched second
    # and a day with only null temperatures.
    w, p = _feeds(
        spark,
        [(1, 0, 10.0, None, 1.0), (1, 0, 20.0, 5.0, None), (1, 0, None, 7.0, 3.0), (1, 3600, 4.0, 1.0, 1.0),
         (1, 7200, 9.0, 9.0, 9.0), (2, 90000, None, 2.0, 2.0), (2, 90000, None, 4.0, 2.0)],
        [(1, 0, 1.0, 100.0, 10.0, 0.05, 2.0, 15.0, 30.0, 1.0), (1, 0, None, 300.0, None, 0.02, 4.0, None, 60.0, 3.0),
         (1, 3600, 3.0, 200.0, 20.0, 0.04, 1.0, 30.0, 90.0, None), (2, 90000, 2.0, 50.0, 5.0, 0.01, 1.0, 5.0, 10.0, 1.0)],
    )
    got = {r["station_id"]: r.asDict() for r in daily_aqi(w, p).collect()}
    brute = {r["station_id"]: r.asDict() for r in daily_means(hourly_join(w, p)).collect()}
    assert got.keys() == brute.keys() == {1, 2}
    for k in got:
        for c in MEASURES:
            if brute[k][c] is None:
                assert got[k][c] is None, (k, c)
            else:
                assert got[k][c] == pytest.approx(brute[k][c], rel=1e-12), (k, c)
    assert got[2]["temp"] is None


def test_station_month_health_by_hand(spark):
    # Made-up feeds: station 1 has a second delivered twice by weather and paired once, one
    # weather-only and one pollution-only second; station 2 reports weather only, in February.
    one = (1.0, 1.0, 1.0)
    w, p = _feeds(
        spark,
        [(1, 0, *one), (1, 0, *one), (1, 3600, *one), (2, 86400 * 40, *one)],
        [(1, 0, *([1.0] * 8)), (1, 7200, *([1.0] * 8))],
    )
    got = {r["station_id"]: r.asDict() for r in station_month_health(w, p).collect()}
    assert got[1] == dict(station_id=1, month=dt.date(1970, 1, 1), weather_seconds=2, pollution_seconds=2,
                          paired_seconds=1, paired_share=pytest.approx(1 / 3), repeated_seconds=1, paired_days=1)
    assert got[2] == dict(station_id=2, month=dt.date(1970, 2, 1), weather_seconds=1, pollution_seconds=0,
                          paired_seconds=0, paired_share=0.0, repeated_seconds=0, paired_days=0)


def _series(spark, values, days=None, column="us_aqi"):
    days = days or list(range(1, len(values) + 1))
    rows = [(1, dt.date(2024, 1, d), v) for d, v in zip(days, values)]
    df = spark.createDataFrame(rows, f"station_id long, date date, {column} double")
    for c in MEASURES + ["us_aqi"]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    return df


def test_row_and_calendar_lags_after_missing_day(spark):
    df = _series(spark, [10.0, 20.0, 40.0], days=[1, 2, 4])
    row = with_row_lags(df).filter(F.col("date") == dt.date(2024, 1, 4)).first()
    cal = with_calendar_lags(df).filter(F.col("date") == dt.date(2024, 1, 4)).first()
    assert row["aqi_lag_1_day"] == 20.0
    assert cal["aqi_lag_1_day"] is None
    assert cal["aqi_lag_3_day"] == 10.0


def _column(df, name="us_aqi"):
    return [r[name] for r in df.orderBy("date").collect()]


def test_fill_forward_then_backward(spark):
    df = _series(spark, [None, 1.0, None, 3.0, None])
    assert _column(fill_forward_backward(df, ["us_aqi"])) == [1.0, 1.0, 1.0, 3.0, 3.0]


def test_linear_interpolation(spark):
    df = _series(spark, [None, 1.0, None, 3.0, None])
    assert _column(linear_interpolate(df, ["us_aqi"])) == [None, 1.0, 2.0, 3.0, 3.0]


def test_linear_interpolation_uses_positions_not_days(spark):
    df = _series(spark, [0.0, None, 9.0], days=[1, 2, 10])
    assert _column(linear_interpolate(df, ["us_aqi"])) == [0.0, 4.5, 9.0]


def test_trailing_mean_excludes_current_row(spark):
    df = _series(spark, [10.0, 20.0, 30.0])
    out = trailing_mean(df, {"m": "us_aqi"})
    assert _column(out, "m") == [None, 10.0, 15.0]


@pytest.mark.parametrize("n,n_test", [(10, 2), (11, 3), (357, 72), (15, 3), (1, 1)])
def test_chronological_split(spark, n, n_test):
    assert holdout_size(n) == n_test
    df = _series(spark, [float(i) for i in range(n)], days=None) if n <= 28 else None
    if df is None:
        rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(n)]
        df = spark.createDataFrame(rows, "station_id long, date date")
    out = chronological_split(df)
    assert out.filter("is_test").count() == n_test
    last_train = out.filter("not is_test").agg(F.max("date")).first()[0]
    first_test = out.filter("is_test").agg(F.min("date")).first()[0]
    assert last_train is None or last_train < first_test


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    m = regression_metrics(df).first()
    assert m["mse"] == pytest.approx(1 / 3) and m["r2"] == pytest.approx(0.5)


def test_regression_metrics_constant_label(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert regression_metrics(df).first()["r2"] is None


def test_pairwise_complete_correlation(spark):
    rows = [(1, dt.date(2024, 1, d), x, y) for d, x, y in [(1, 1.0, 1.0), (2, 2.0, 3.0), (3, 3.0, None), (4, 4.0, 4.0)]]
    df = spark.createDataFrame(rows, "station_id long, date date, x double, y double")
    out = {(r["x"], r["y"]): r["r"] for r in correlation_matrix(df, ["x", "y"]).collect()}
    assert out[("x", "y")] == pytest.approx(0.928571, abs=1e-6)
    assert out[("y", "x")] == out[("x", "y")]
    assert out[("x", "x")] == 1.0


def test_constant_column_has_no_correlation(spark):
    rows = [(1, dt.date(2024, 1, d), 5.0, float(d)) for d in range(1, 5)]
    df = spark.createDataFrame(rows, "station_id long, date date, x double, y double")
    out = {(r["x"], r["y"]): r["r"] for r in correlation_matrix(df, ["x", "y"]).collect()}
    assert out[("x", "y")] is None and out[("x", "x")] is None


def test_autocorrelation_one_to_five(spark):
    df = _series(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    acf = {r["lag"]: r for r in autocorrelation(df).collect()}
    assert sorted(acf) == [0, 1, 2, 3, 4]
    assert acf[0]["acf"] == pytest.approx(1.0)
    assert acf[1]["acf"] == pytest.approx(0.4)
    assert acf[2]["acf"] == pytest.approx(-0.1)
    assert acf[0]["band"] is None
    assert acf[1]["band"] == pytest.approx(1.96 * (1 / 5) ** 0.5)
    assert acf[2]["band"] == pytest.approx(1.96 * ((1 + 2 * 0.16) / 5) ** 0.5)


def test_round_half_to_even(spark):
    out = spark.createDataFrame([(100.5,), (101.5,)], "p double").select(F.bround("p", 0).cast("long").alias("r"))
    assert [r["r"] for r in out.collect()] == [100, 102]


def test_unmatched_hours_stay_spread_over_all_shuffle_partitions(spark):
    weather = spark.createDataFrame([(1, 0), (1, 60), (1, 60), (None, 60)], "station_id long, dt long")
    pollution = spark.createDataFrame([(1, 0), (2, 60), (None, 60)], "station_id long, dt long")
    found = unmatched_hours(weather, pollution)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("pollution", 2, 60, 1), ("pollution", None, 60, 1), ("weather", 1, 60, 2), ("weather", None, 60, 1),
    ]
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
