"""Ready-made jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame. Jobs that write (ingest, the
feature table load, CSV exports) write below the session's checkpoint folder.
Parameters default to the last day of the stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import day_bounds, day_start_epoch
from airshed.operators import daily as daily_ops
from airshed.operators import features as feat
from airshed.operators import as_known, clean_hourly, fills, hourly, lags, restated, series, stats
from airshed.schema import DAILY_COLUMNS, KEY
from airshed.plans import features as feature_plans
from airshed.plans import forecast
from airshed.plans import forecast_quality
from airshed.plans import ingest as ingest_plans
from airshed.plans import nightly
from airshed.plans import training
from airshed.models import shap
from airshed.streaming import daily_stream
from airshed.sources import backfill_plan, csv_io, payloads
from airshed.session import work_path
from airshed.sources.change_table import ChangeTable
from airshed.sources.feature_store import FeatureStore
from airshed.sources.forecast_store import ForecastStore
from airshed.sources.provider import Provider, RecordedProvider
from airshed.sources.registry import ModelRegistry, latest_versions
from airshed.sources.tables import Catalog
from airshed.sources.training_sets import TrainingSets

RUN_DAY = "2025-10-26"
AS_OF = "2025-10-26 12:00:00"


def _daily(cat: Catalog) -> DataFrame:
    return daily_ops.daily_aqi(cat.weather_hourly(), cat.pollution_hourly())


# --- hourly feeds -----------------------------------------------------------

def hourly_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather x pollution pairs at the same station and second."""
    cat = Catalog(spark, data_dir)
    return hourly.hourly_join(cat.weather_hourly(), cat.pollution_hourly())


def station_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows, pollution rows and joined pairs per station and UTC day, counted without building the pairs."""
    cat = Catalog(spark, data_dir)
    return hourly.station_daily_coverage(cat.weather_hourly(), cat.pollution_hourly())


def station_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feed health per station: coverage of each feed, pairing and repeated deliveries."""
    cat = Catalog(spark, data_dir)
    return hourly.station_month_health(cat.weather_hourly(), cat.pollution_hourly())


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, (station, second) keys delivered more than once, with how many distinct versions arrived."""
    # Raw tables: a NaN copy and a null copy are different versions.
    cat = Catalog(spark, data_dir)
    return hourly.duplicate_readings(cat.table("weather_hourly"), cat.table("pollution_hourly"))


def unknown_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per feed whose station is missing from the station registry."""
    cat = Catalog(spark, data_dir)
    return hourly.unknown_station_readings(cat.stations(), cat.weather_hourly(), cat.pollution_hourly())


def unmatched_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the (station, second) keys the other feed lacks; these hours drop out of the daily index."""
    cat = Catalog(spark, data_dir)
    return hourly.unmatched_hours(cat.weather_hourly(), cat.pollution_hourly())


def late_reading_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose stored feature row must be rebuilt because readings landed after the daily run."""
    cat = Catalog(spark, data_dir)
    return hourly.late_reading_reruns(cat.weather_hourly(), cat.pollution_hourly())


def daily_run_status(spark: SparkSession, data_dir: str, run_day=RUN_DAY) -> DataFrame:
    """Why each open station can or cannot get a feature row for ``run_day``."""
    cat = Catalog(spark, data_dir)
    lo, hi = day_bounds(run_day)
    w = hourly.day_slice(cat.weather_hourly(), lo, hi)
    p = hourly.day_slice(cat.pollution_hourly(), lo, hi)
    w_keys = w.select(KEY).distinct().withColumn("has_w", F.lit(True))
    p_keys = p.select(KEY).distinct().withColumn("has_p", F.lit(True))
    pairs = (
        w.select(KEY, "dt").distinct().join(p.select(KEY, "dt").distinct(), [KEY, "dt"])
        .select(KEY).distinct().withColumn("has_pair", F.lit(True))
    )
    status = (
        F.when(F.col("has_w").isNull(), "no_weather")
        .when(F.col("has_p").isNull(), "no_pollution")
        .when(F.col("has_pair").isNull(), "no_match")
        .otherwise("ok")
    )
    return (
        feat.open_stations(cat.stations(), run_day)
        .select(KEY)
        .join(w_keys, KEY, "left")
        .join(p_keys, KEY, "left")
        .join(pairs, KEY, "left")
        .select(KEY, status.alias("status"))
    )


# --- daily index ----------------------------------------------------------

def daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means and US index per station and UTC day."""
    return _daily(Catalog(spark, data_dir))


def pollutant_sub_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated pollutant's daily mean, band number and sub-index per station-day."""
    return daily_ops.pollutant_sub_indices(_daily(Catalog(spark, data_dir)))


def dominant_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pollutants whose sub-index sets each station-day's index (ties give a row each)."""
    return daily_ops.dominant_pollutants(_daily(Catalog(spark, data_dir)))


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index rows with 1-, 3- and 7-day lags counted in calendar days (null after a missing day)."""
    return lags.with_calendar_lags(_daily(Catalog(spark, data_dir)))


def lag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days where row-counted and calendar-day lags disagree because days are missing."""
    return lags.lag_mismatch(_daily(Catalog(spark, data_dir)))


def gap_fill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows with each null carried forward from the last value, then backward from the next one."""
    return fills.fill_forward_backward(_daily(Catalog(spark, data_dir)), DAILY_COLUMNS)


def linear_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows with nulls filled on a straight line between neighbouring values, by row position."""
    return fills.linear_interpolate(_daily(Catalog(spark, data_dir)), DAILY_COLUMNS)


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of pm2_5 and temperature over each station's previous seven rows, the current row excluded."""
    daily = _daily(Catalog(spark, data_dir)).select(KEY, "date", "pm2_5", "temp")
    out = fills.trailing_mean(daily, {"pm2_5_7_day_avg": "pm2_5", "temp_7_day_avg": "temp"})
    return out.select(KEY, "date", "pm2_5_7_day_avg", "temp_7_day_avg")


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily index numbered in date order."""
    out = series.ordered_series(_daily(Catalog(spark, data_dir)).select(KEY, "date", "us_aqi"))
    return out.select(KEY, "position", "date", "us_aqi")


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each station's first ``n`` daily rows."""
    out = series.first_n(_daily(Catalog(spark, data_dir)), n)
    return out.select(KEY, "position", "date", *DAILY_COLUMNS)


def last_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each station's last ``n`` daily rows."""
    out = series.last_n(_daily(Catalog(spark, data_dir)), n)
    return out.select(KEY, "position", "date", *DAILY_COLUMNS)


def missing_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days missing inside each station's daily series."""
    return series.missing_days(_daily(Catalog(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of daily measures per station, in long form."""
    return stats.correlation_matrix(_daily(Catalog(spark, data_dir)))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the daily measures ranked by their correlation with the index."""
    return stats.target_correlations(_daily(Catalog(spark, data_dir)))


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the daily index autocorrelation at lags 0 to 14 with its 95% band."""
    return stats.autocorrelation(_daily(Catalog(spark, data_dir)))


def monthly_aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month: days, days with an index, mean and maximum of the daily index."""
    return stats.monthly_summary(_daily(Catalog(spark, data_dir)))


def aqi_band_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the number of days in each index band."""
    return stats.band_days(_daily(Catalog(spark, data_dir)))


def restate_index(spark: SparkSession, data_dir: str, bands_path: str | None = None) -> DataFrame:
    """The index history with concentrations in the bands' own units, next to the index as stored.

    ``bands_path``: a Parquet table of bands and units in place of the US ones (see ``operators.restated``).
    """
    daily = _daily(Catalog(spark, data_dir))
    return restated.restate_index(daily, spark.read.parquet(bands_path) if bands_path else restated.us_bands(spark))


def worst_stations(spark: SparkSession, data_dir: str, first_day="2025-01-01", last_day="2025-03-31",
                   k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest mean daily index over an inclusive date range."""
    # Only readings of the range's UTC days can reach its daily rows; slicing by dt first lets the
    # Parquet scans skip everything else.
    cat = Catalog(spark, data_dir)
    lo, hi = day_start_epoch(first_day), day_bounds(last_day)[1]
    daily = daily_ops.daily_aqi(
        hourly.day_slice(cat.weather_hourly(), lo, hi), hourly.day_slice(cat.pollution_hourly(), lo, hi)
    )
    return stats.worst_stations(daily, first_day, last_day, k)


def clean_hourly_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores one clean row per station and clock hour in ``out_dir``, and beside it the impossible values set aside."""
    cat = Catalog(spark, data_dir)
    feeds = cat.weather_hourly(), cat.pollution_hourly()
    out_dir = out_dir or work_path(spark, "clean-hourly")
    aside = clean_hourly.impossible_values(*feeds)
    ChangeTable(spark, f"{out_dir}/set_aside", aside.columns).merge(aside)
    return ChangeTable(spark, f"{out_dir}/hourly", [KEY, "hour"]).merge(clean_hourly.clean_hourly(*feeds))


# --- stored feature table -------------------------------------------------

def _current(cat: Catalog) -> DataFrame:
    return feat.current_features(cat.daily_features())


def feature_table_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table as readers see it: the latest write of each station and date."""
    return _current(Catalog(spark, data_dir))


def feature_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, date) keys written more than once to the stored feature table."""
    return feat.feature_key_violations(Catalog(spark, data_dir).daily_features())


def latest_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's newest current feature row."""
    cur = _current(Catalog(spark, data_dir))
    return series.latest_row(cur).select(*cur.columns)


def recent_history(spark: SparkSession, data_dir: str, anchor_day=RUN_DAY, lookback_days: int = 10) -> DataFrame:
    """Current feature rows in the look-back window before ``anchor_day``."""
    return feat.recent_history(_current(Catalog(spark, data_dir)), anchor_day, lookback_days)


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: newest stored date, stored rows and complete rows."""
    return feat.history_summary(_current(Catalog(spark, data_dir)))


def train_test_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete stored rows numbered in time order per station, the last fifth marked as test rows."""
    rows = feat.complete_rows(_current(Catalog(spark, data_dir)))
    return feat.chronological_split(rows.select(KEY, "date")).select(KEY, "date", "position", "is_test")


def stale_stations(spark: SparkSession, data_dir: str, run_day=RUN_DAY) -> DataFrame:
    """Open stations whose stored features stop short of ``run_day``, with the gap in days."""
    cat = Catalog(spark, data_dir)
    return feat.stale_stations(cat.stations(), cat.daily_features(), run_day)


# --- feature table jobs ---------------------------------------------------

def backfill_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily feature rows of every station, without storing them."""
    cat = Catalog(spark, data_dir)
    return feature_plans.backfill_feature_rows(cat.weather_hourly(), cat.pollution_hourly())


def backfill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the complete feature rows and loads them as a new feature table; returns the stored rows."""
    cat = Catalog(spark, data_dir)
    store = FeatureStore(spark, work_path(spark, "feature-table"))
    return feature_plans.backfill_features(cat.weather_hourly(), cat.pollution_hourly(), store)


# --- landed responses -----------------------------------------------------

def _ingest(spark: SparkSession, responses: DataFrame, feed, name: str) -> DataFrame:
    return ingest_plans.ingest_history(responses, feed, work_path(spark, f"{name}-ingest"))


def ingest_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses weather history responses into readings, writes them and a quarantine; returns the readings table."""
    cat = Catalog(spark, data_dir)
    return _ingest(spark, cat.weather_responses(), payloads.WEATHER, "weather")


def ingest_pollution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the usable pollution history responses as hourly readings; unusable ones go to quarantine."""
    cat = Catalog(spark, data_dir)
    return _ingest(spark, cat.pollution_responses(), payloads.POLLUTION, "pollution")


def parse_weather_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather forecast readings from each station's landed forecast responses."""
    return payloads.parse_forecasts(Catalog(spark, data_dir).weather_responses(), payloads.WEATHER)


def parse_pollution_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pollution forecast readings from each station's landed forecast responses."""
    return payloads.parse_forecasts(Catalog(spark, data_dir).pollution_responses(), payloads.POLLUTION)


def bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable landed response with the first reason that applies."""
    cat = Catalog(spark, data_dir)
    return payloads.bad_responses(cat.weather_responses(), cat.pollution_responses())


def chunked_range_plan(spark: SparkSession, data_dir: str, start: int = backfill_plan.DEFAULT_START,
                       end: int = backfill_plan.DEFAULT_END) -> DataFrame:
    """Each station's history backfill as 7-day request pieces over an epoch range."""
    return backfill_plan.range_pieces(Catalog(spark, data_dir).stations(), start, end)


def backfill_missing_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned history pieces still lacking a usable landed response; a stopped backfill resumes with these."""
    cat = Catalog(spark, data_dir)
    plan = backfill_plan.range_pieces(cat.stations())
    return backfill_plan.missing_pieces(plan, cat.weather_responses())


def gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider requests that would fill the hours missing from the landed feeds of registered stations."""
    cat = Catalog(spark, data_dir)
    return backfill_plan.gap_requests(cat.stations(), cat.weather_hourly(), cat.pollution_hourly())


def refetch_gaps(spark: SparkSession, data_dir: str, feeds_dir: str, provider: Provider | None = None) -> DataFrame:
    """Fills the holes in the hourly feeds stored in ``feeds_dir`` and returns the readings added.

    Without a ``provider`` the requests are answered from the responses recorded in ``data_dir``.
    """
    cat = Catalog(spark, data_dir)
    recorded = RecordedProvider(cat.weather_responses(), cat.pollution_responses())
    return ingest_plans.refetch_gaps(cat.stations(), Catalog(spark, feeds_dir), provider or recorded)


def daily_feature_update(spark: SparkSession, data_dir: str, store_path: str, run_day=RUN_DAY,
                         lookback_days: int = 10) -> DataFrame:
    """Builds each station's row for ``run_day`` and upserts it into the feature table at ``store_path``."""
    cat = Catalog(spark, data_dir)
    store = FeatureStore(spark, store_path)
    return feature_plans.daily_feature_update(cat.weather_hourly(), cat.pollution_hourly(), store, run_day,
                                              lookback_days)


def feature_catchup(spark: SparkSession, data_dir: str, store_path: str, run_day=RUN_DAY,
                    lookback_days: int = 10) -> DataFrame:
    """Builds and upserts every day missing since each station's last stored day, up to ``run_day``."""
    cat = Catalog(spark, data_dir)
    store = FeatureStore(spark, store_path)
    return feature_plans.feature_catchup(cat.weather_hourly(), cat.pollution_hourly(), store, run_day,
                                         lookback_days)


def rebuild_late_days(spark: SparkSession, data_dir: str, store_path: str) -> DataFrame:
    """Rebuilds and upserts the feature rows that readings landed after their day's run have made outdated."""
    cat = Catalog(spark, data_dir)
    return feature_plans.rebuild_late_days(cat.weather_hourly(), cat.pollution_hourly(), FeatureStore(spark, store_path))


def point_in_time_training_set(spark: SparkSession, data_dir: str, sets_dir: str | None = None,
                               version: str = "v1") -> DataFrame:
    """Stores, under a version name, each day's features as known that noon with the index of the following days."""
    sets = TrainingSets(spark, sets_dir or work_path(spark, "training-sets"))
    return sets.save(version, as_known.point_in_time_rows(Catalog(spark, data_dir).daily_features()))


# --- models ---------------------------------------------------------------

def _fit_query(kind: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return training.holdout_predictions(kind, _current(Catalog(spark, data_dir)))

    run.__name__ = f"fit_{kind}"
    run.__doc__ = f"Test-row predictions of the {kind.replace('_', ' ')} model fitted on the training rows."
    return run


fit_linear = _fit_query("linear")
fit_random_forest = _fit_query("random_forest")
fit_gradient_boosting = _fit_query("gradient_boosting")
fit_deep_boosting = _fit_query("deep_boosting")
fit_mlp = _fit_query("mlp")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores of the five candidate regressors on the same time-ordered split."""
    return training.compare_models(_current(Catalog(spark, data_dir)))


def direct_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-, two- and three-day forecasts by a model of their own each, next to assuming an unchanged index."""
    return training.direct_forecast_models(_current(Catalog(spark, data_dir)))


def model_load_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest registered version of each model."""
    return latest_versions(Catalog(spark, data_dir).model_versions())


def retrain(spark: SparkSession, data_dir: str, registry_root: str, name: str = "aqi_model") -> DataFrame:
    """Trains the pooled production model, scores the holdout and registers it in the registry at ``registry_root``."""
    return training.retrain(_current(Catalog(spark, data_dir)), ModelRegistry(spark, registry_root), name)


def score_history(spark: SparkSession, data_dir: str, registry_root: str, name: str = "aqi_model") -> DataFrame:
    """Every complete current feature row scored with the latest registered model."""
    return training.score_rows(_current(Catalog(spark, data_dir)), ModelRegistry(spark, registry_root), name)


def station_model_errors(spark: SparkSession, data_dir: str, registry_root: str, name: str = "aqi_model") -> DataFrame:
    """Per station, how well the latest registered model fits its stored history."""
    return training.station_errors(score_history(spark, data_dir, registry_root, name))


# --- serving --------------------------------------------------------------

def today_estimate(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each station's row for today from the readings so far, else its newest complete stored row re-dated."""
    cat = Catalog(spark, data_dir)
    return forecast.today_estimate(cat.weather_hourly(), cat.pollution_hourly(), _current(cat), as_of)


def forecast_inputs(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily input rows for the coming days from each station's latest forecast responses."""
    cat = Catalog(spark, data_dir)
    return forecast.forecast_inputs(cat.weather_responses(), cat.pollution_responses(), as_of)


def forecast_feed_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the provider's forecasts were from the later readings, by measure and days ahead."""
    cat = Catalog(spark, data_dir)
    return forecast.forecast_feed_error(cat.weather_responses(), cat.pollution_responses(), _daily(cat))


def recursive_forecast(spark: SparkSession, data_dir: str, registry_root: str, as_of=AS_OF,
                       name: str = "aqi_model") -> DataFrame:
    """Three-day recursive forecast per station with the latest registered model."""
    _, model, features = ModelRegistry(spark, registry_root).load_latest(name)
    return _station_forecast(Catalog(spark, data_dir), model, features, as_of)


def _station_forecast(cat: Catalog, model, features: list[str], as_of) -> DataFrame:
    current = _current(cat)
    today = forecast.today_estimate(cat.weather_hourly(), cat.pollution_hourly(), current, as_of)
    inputs = forecast.forecast_inputs(cat.weather_responses(), cat.pollution_responses(), as_of)
    return forecast.station_forecast(current, today, inputs, model, features, as_of)


def forecast_backtest(spark: SparkSession, data_dir: str, registry_root: str, first_anchor="2025-09-01",
                      last_anchor="2025-10-23", name: str = "aqi_model") -> DataFrame:
    """One-, two- and three-day error of the recursive forecast replayed over past anchor days."""
    cat = Catalog(spark, data_dir)
    _, model, features = ModelRegistry(spark, registry_root).load_latest(name)
    return forecast.forecast_backtest(_current(cat), model, features, first_anchor, last_anchor)


def forecast_intervals(spark: SparkSession, data_dir: str, registry_root: str, as_of=AS_OF, first_anchor="2025-09-01",
                       last_anchor="2025-10-23", name: str = "aqi_model") -> DataFrame:
    """The three-day forecast with a range that held in 90% of the forecasts replayed over past anchor days."""
    cat = Catalog(spark, data_dir)
    _, model, features = ModelRegistry(spark, registry_root).load_latest(name)
    errors = forecast.backtest_errors(_current(cat), model, features, first_anchor, last_anchor)
    return forecast_quality.forecast_intervals(_station_forecast(cat, model, features, as_of), errors)


def forecast_error_sources(spark: SparkSession, data_dir: str, registry_root: str, name: str = "aqi_model") -> DataFrame:
    """Past forecasts replayed with the provider's forecasts of the time and with perfect ones, per horizon."""
    cat = Catalog(spark, data_dir)
    _, model, features = ModelRegistry(spark, registry_root).load_latest(name)
    return forecast_quality.forecast_error_sources(
        _current(cat), cat.weather_responses(), cat.pollution_responses(), model, features
    )


def nightly_run(spark: SparkSession, data_dir: str, store_path: str, registry_root: str, forecasts_path: str,
                run_day=RUN_DAY) -> DataFrame:
    """Brings features up to date, retrains and stores the next three days' forecasts; returns the forecasts."""
    return nightly.nightly_run(
        Catalog(spark, data_dir), FeatureStore(spark, store_path), ModelRegistry(spark, registry_root),
        ForecastStore(spark, forecasts_path), run_day,
    )


def forecast_skill_by_station(spark: SparkSession, data_dir: str, registry_root: str, first_anchor="2025-09-01",
                              last_anchor="2025-10-23", name: str = "aqi_model") -> DataFrame:
    """The replayed forecast's error per station and horizon."""
    cat = Catalog(spark, data_dir)
    _, model, features = ModelRegistry(spark, registry_root).load_latest(name)
    return forecast.forecast_skill_by_station(_current(cat), model, features, first_anchor, last_anchor)


def station_forecast_watchlist(spark: SparkSession, data_dir: str, registry_root: str) -> DataFrame:
    """Stations to review before forecasts are published: large one-day errors, with their latest feed health."""
    skill = forecast_skill_by_station(spark, data_dir, registry_root)
    return forecast.forecast_watchlist(skill, station_health_report(spark, data_dir)).select(
        "station_id", "n", "mae", "median_mae", "month", "weather_seconds", "pollution_seconds", "paired_seconds",
        "paired_share", "repeated_seconds", "paired_days",
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley attribution of each test prediction of the production model to its 42 inputs."""
    return training.shap_values(_current(Catalog(spark, data_dir)), work_path(spark, "shap"))


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over the test rows."""
    return shap.importance(shap_values(spark, data_dir))


def stream_daily_features(spark: SparkSession, data_dir: str, delay: str = daily_stream.LATENESS) -> DataFrame:
    """Feature rows built by the streaming job over both hourly feeds, after every day has closed."""
    cat = Catalog(spark, data_dir)
    return daily_stream.stream_daily_features(
        spark, data_dir, cat.weather_hourly(), cat.pollution_hourly(), work_path(spark, "stream"), delay
    )


# --- CSV exports ----------------------------------------------------------

def export_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined hourly readings plus their UTC timestamp, written as CSV and read back."""
    cat = Catalog(spark, data_dir)
    rows = hourly.hourly_join(cat.weather_hourly(), cat.pollution_hourly()).withColumn(
        "datetime", F.timestamp_seconds(F.col("dt"))
    )
    return csv_io.round_trip(rows, work_path(spark, "hourly-csv"))


def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index rows written as CSV and read back."""
    return csv_io.round_trip(_daily(Catalog(spark, data_dir)), work_path(spark, "daily-csv"))
