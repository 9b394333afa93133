"""Feature table: load guard, upsert by key, idempotent reruns and the catch-up equivalence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.operators.daily import daily_aqi
from airshed.operators.features import current_features
from airshed.operators.hourly import late_reading_reruns
from airshed.plans.features import catchup_feature_rows, daily_feature_rows, feature_rows, rebuild_late_days
from airshed.schema import FEATURE_ROW_COLUMNS
from airshed.sources.feature_store import FeatureStore
from airshed.sources.tables import Catalog


def _rows_as_set(df):
    return {tuple(r) for r in df.select(*FEATURE_ROW_COLUMNS).collect()}


def test_load_fails_on_repeated_key(spark, tmp_path):
    cat_rows = spark.createDataFrame([(1, dt.date(2024, 1, 1))] * 2, "station_id long, date date")
    for c in FEATURE_ROW_COLUMNS[2:]:
        cat_rows = cat_rows.withColumn(c, F.lit(1.0) if c != "month" else F.lit(1).cast("long"))
    with pytest.raises(Exception):
        FeatureStore(spark, str(tmp_path / "t")).load(cat_rows)


def test_upsert_fails_on_repeated_key_and_leaves_table(spark, tmp_path):
    def one_row(station, day, value):
        df = spark.createDataFrame([(station, day)], "station_id long, date date")
        for c in FEATURE_ROW_COLUMNS[2:]:
            df = df.withColumn(c, F.lit(value) if c != "month" else F.lit(1).cast("long"))
        return df

    store = FeatureStore(spark, str(tmp_path / "t"))
    store.load(one_row(1, dt.date(2024, 1, 1), 1.0))
    before = _rows_as_set(store.current())
    repeated = one_row(1, dt.date(2024, 1, 1), 2.0).unionByName(one_row(1, dt.date(2024, 1, 1), 3.0))
    with pytest.raises(ValueError):
        store.upsert(repeated)
    assert _rows_as_set(store.current()) == before


def test_current_takes_latest_write(spark):
    rows = [(1, dt.date(2024, 1, 1), 1.0, dt.datetime(2024, 1, 2)), (1, dt.date(2024, 1, 1), 2.0, dt.datetime(2024, 1, 5)),
            (1, dt.date(2024, 1, 1), 2.0, dt.datetime(2024, 1, 5))]
    df = spark.createDataFrame(rows, "station_id long, date date, temp double, written_at timestamp")
    out = current_features(df).collect()
    assert len(out) == 1 and out[0]["temp"] == 2.0


def test_daily_update_rerun_leaves_table_unchanged(spark, sf001, tmp_path):
    cat = Catalog(spark, sf001)
    store = FeatureStore(spark, str(tmp_path / "store"))
    store.import_stored(cat.daily_features())
    from airshed.plans.features import daily_feature_update

    first = _rows_as_set(daily_feature_update(cat.weather_hourly(), cat.pollution_hourly(), store, "2025-10-26"))
    snapshot = {tuple(r) for r in store.stored().collect()}
    again = _rows_as_set(daily_feature_update(cat.weather_hourly(), cat.pollution_hourly(), store, "2025-10-26"))
    assert first == again
    assert {tuple(r) for r in store.stored().collect()} == snapshot
    assert all(r[1] == dt.date(2025, 10, 26) for r in first)


def test_catchup_equals_day_by_day_updates(spark, sf001):
    """One pass over all missing days equals running the daily update day after day."""
    cat = Catalog(spark, sf001)
    w, p = cat.weather_hourly(), cat.pollution_hourly()
    stored = current_features(cat.daily_features())
    # Two stations keep the day-by-day loop short: the one furthest behind by a few weeks and one current.
    last = {r["station_id"]: r["m"] for r in stored.groupBy("station_id").agg(F.max("date").alias("m")).collect()}
    run_day = dt.date(2025, 10, 26)
    behind = [s for s, d in last.items() if d < run_day]
    pick = sorted(behind, key=lambda s: last[s])[-2:]
    run_day = max(last[s] for s in pick) + dt.timedelta(days=20)
    cur = stored.filter(F.col("station_id").isin(pick)).select(*FEATURE_ROW_COLUMNS, "written_at")
    one_pass = _rows_as_set(catchup_feature_rows(w, p, cur, run_day))

    acc = cur
    produced = set()
    start = min(last[s] for s in pick) + dt.timedelta(days=1)
    day = start
    while day <= run_day:
        todo = [s for s in pick if last[s] < day]
        if todo:
            new = daily_feature_rows(w, p, acc.filter(F.col("station_id").isin(todo)), day)
            new = new.filter(F.col("station_id").isin(todo)).withColumn("written_at", F.current_timestamp())
            rows = new.collect()
            produced |= {tuple(r[c] for c in FEATURE_ROW_COLUMNS) for r in rows}
            if rows:
                acc = acc.unionByName(spark.createDataFrame(rows, acc.schema))
        day += dt.timedelta(days=1)
    assert one_pass == produced


def test_rebuilt_late_days_equal_a_fresh_build(spark, sf001, tmp_path):
    cat = Catalog(spark, sf001)
    w, p = cat.weather_hourly(), cat.pollution_hourly()
    store = FeatureStore(spark, str(tmp_path / "store"))
    store.import_stored(cat.daily_features())
    before = {(r.station_id, r.date): tuple(r) for r in store.current().select(*FEATURE_ROW_COLUMNS).collect()}

    rebuilt = {(r.station_id, r.date): tuple(r) for r in rebuild_late_days(w, p, store).collect()}
    outdated = {tuple(r) for r in late_reading_reruns(w, p).collect()}
    fresh = {(r.station_id, r.date): tuple(r) for r in feature_rows(daily_aqi(w, p)).collect()}
    assert rebuilt and rebuilt == {key: fresh[key] for key in fresh.keys() & outdated}
    after = {(r.station_id, r.date): tuple(r) for r in store.current().select(*FEATURE_ROW_COLUMNS).collect()}
    assert after == before | rebuilt

    snapshot = {tuple(r) for r in store.stored().collect()}
    rebuild_late_days(w, p, store)
    assert {tuple(r) for r in store.stored().collect()} == snapshot


def test_unchanged_rows_write_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(s, dt.date(2024, 1, d)) for s in (1, 2) for d in (1, 2)], "station_id long, date date")
    rows = rows.withColumns({c: F.lit(1).cast("long" if c == "month" else "double") for c in FEATURE_ROW_COLUMNS[2:]})
    store = FeatureStore(spark, str(tmp_path / "t"))
    store.upsert(rows)

    def files():
        return {str(f): f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}

    before = files()
    assert len(_rows_as_set(store.upsert(rows))) == 4 and files() == before
    changed = rows.withColumn("temp", F.when((F.col("station_id") == 1) & (F.dayofmonth("date") == 2), 5.0).otherwise(1.0))
    assert len(_rows_as_set(store.upsert(changed))) == 4
    # Only the date with a changed row was written anew, and nothing lies beside the table.
    assert {f for f in before if f not in files()} == {f for f in before if "2024-01-02" in f}
    assert [f.name for f in tmp_path.iterdir()] == ["t"] and _rows_as_set(store.current()) == _rows_as_set(changed)
