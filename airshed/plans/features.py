"""Feature-table jobs: backfill, the daily update and the catch-up after missed runs.

Each is one lazy plan over all stations: the hourly join and the daily
aggregate shuffle on the reading key, the lag window shuffles once on
``station_id``, and the result is written once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import SECONDS_PER_DAY, day_bounds, day_start_epoch, parse_day
from airshed.operators.daily import DAILY_ROW_COLUMNS, daily_aqi
from airshed.operators.features import complete_rows
from airshed.operators.hourly import day_slice, late_reading_reruns
from airshed.operators.lags import with_bounded_row_lags, with_month, with_row_lags
from airshed.schema import FEATURE_ROW_COLUMNS, KEY
from airshed.session import materialise
from airshed.sources.feature_store import FeatureStore


def feature_rows(daily: DataFrame) -> DataFrame:
    """Daily rows plus 30 row-counted lags and month; null lags kept."""
    return with_month(with_row_lags(daily)).select(*FEATURE_ROW_COLUMNS)


def backfill_feature_rows(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Complete feature rows: lags are taken first, then rows with any null are dropped."""
    return complete_rows(feature_rows(daily_aqi(weather, pollution)))


def backfill_features(weather: DataFrame, pollution: DataFrame, store: FeatureStore) -> DataFrame:
    """Builds the complete feature rows and loads them as the whole feature table."""
    store.load(backfill_feature_rows(weather, pollution))
    # Keys are unique by the load's guard, so the stored rows are the current rows.
    return store.stored().select(*FEATURE_ROW_COLUMNS)


def _guard_run_day(rows: DataFrame, run_day: _dt.date) -> DataFrame:
    bad = F.when(F.col("date") != F.lit(run_day), F.raise_error(F.lit(f"feature row not dated {run_day}")))
    return rows.filter(bad.isNull())


def daily_feature_rows(weather: DataFrame, pollution: DataFrame, current: DataFrame, run_day,
                       lookback_days: int = 10) -> DataFrame:
    """The run day's feature row per station from that day's readings and recent stored rows.

    Readings with ``dt`` in the UTC day are joined and averaged whenever they
    arrived. The history is the current stored rows dated after
    ``run_day - lookback_days`` and before the run day; rows already dated on
    the run day are ignored, so reruns give the same row. A station with no
    weather, no pollution or no joined pair that day gets no row.
    """
    day = parse_day(run_day)
    lo, hi = day_bounds(day)
    new = daily_aqi(day_slice(weather, lo, hi), day_slice(pollution, lo, hi))
    history = (
        current.filter((F.col("date") > F.lit(day - _dt.timedelta(days=lookback_days))) & (F.col("date") < F.lit(day)))
        .select(*DAILY_ROW_COLUMNS)
        .join(new.select(KEY), KEY, "left_semi")
    )
    lagged = with_month(with_row_lags(history.unionByName(new)))
    return _guard_run_day(lagged.filter(F.col("date") == F.lit(day)), day).select(*FEATURE_ROW_COLUMNS)


def daily_feature_update(weather: DataFrame, pollution: DataFrame, store: FeatureStore, run_day,
                         lookback_days: int = 10) -> DataFrame:
    """Builds the run day's rows and upserts them by (station_id, date); returns them."""
    rows = daily_feature_rows(weather, pollution, store.current(), run_day, lookback_days)
    return store.upsert(rows)


def catchup_feature_rows(weather: DataFrame, pollution: DataFrame, current: DataFrame, run_day,
                         lookback_days: int = 10, first_day=None) -> DataFrame:
    """Every missing day's row from each station's latest stored date L up to the run day.

    Equivalent to running the daily update for L+1, L+2, ..., run_day in order
    with each day's row stored before the next is built: the lags count rows
    of stored and newly built days together, and a row k rows back counts only
    if it lies within the look-back window of the day being built. Days
    without joined readings produce no row and are skipped by later lags.
    """
    day = parse_day(run_day)
    last = current.groupBy(KEY).agg(F.max("date").alias("_last")).filter(F.col("_last") < F.lit(day))
    if first_day is None:
        earliest = last.agg(F.min("_last")).first()[0]
        if earliest is None:
            return current.limit(0).select(*FEATURE_ROW_COLUMNS)
        first_day = earliest + _dt.timedelta(days=1)
    lo = day_start_epoch(first_day)
    _, hi = day_bounds(day)

    def missing(feed: DataFrame) -> DataFrame:
        # Each station's own missing days only: one station far behind must not make all others read that far back.
        own = day_slice(feed, lo, hi).join(last, KEY)
        return own.filter(F.col("dt") >= (F.unix_date("_last").cast("long") + 1) * SECONDS_PER_DAY).drop("_last")

    new = daily_aqi(missing(weather), missing(pollution))
    history = (
        current.join(last, KEY)
        .filter(F.col("date") > F.date_sub(F.col("_last"), lookback_days))
        .select(*DAILY_ROW_COLUMNS)
        .withColumn("_new", F.lit(False))
    )
    series = history.unionByName(new.withColumn("_new", F.lit(True)))
    lagged = with_month(with_bounded_row_lags(series, lookback_days))
    return lagged.filter(F.col("_new")).select(*FEATURE_ROW_COLUMNS)


def feature_catchup(weather: DataFrame, pollution: DataFrame, store: FeatureStore, run_day,
                    lookback_days: int = 10) -> DataFrame:
    """Builds and upserts every missing day's row up to the run day; returns the rows produced.

    All days are committed by one dynamic partition overwrite, so a stopped
    run leaves the table as it was and the next run resumes from each
    station's last stored day.
    """
    rows = catchup_feature_rows(weather, pollution, store.current(), run_day, lookback_days)
    return store.upsert(rows)


def rebuild_late_days(weather: DataFrame, pollution: DataFrame, store: FeatureStore,
                      run_delay_seconds: int = 3600, last_day=None) -> DataFrame:
    """Rebuilds and upserts the rows of all station-days that late readings have made outdated; returns them.

    Lags count rows over each station's whole daily series, built from all
    readings landed by now, never from stored rows. A day without joined
    readings gives no row, and its stored row stays. Days after ``last_day``
    are left alone.
    """
    outdated = late_reading_reruns(weather, pollution, run_delay_seconds)
    if last_day is not None:
        outdated = outdated.filter(F.col("date") <= F.lit(parse_day(last_day)))
    outdated = materialise(outdated)
    stations = outdated.select(KEY).distinct()
    daily = daily_aqi(weather.join(stations, KEY, "left_semi"), pollution.join(stations, KEY, "left_semi"))
    rows = feature_rows(daily).join(outdated, [KEY, "date"], "left_semi")
    return store.upsert(rows)
