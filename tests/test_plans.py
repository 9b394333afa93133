"""Plan shape: native expressions only, one shuffle for the lag window, filters at the scan."""

from __future__ import annotations

from airshed import jobs
from airshed.functions.dates import day_bounds
from airshed.operators.hourly import day_slice
from airshed.sources.tables import Catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python(spark, sf001):
    plan = _plan(jobs.backfill_feature_rows(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_lags_share_one_window(spark, sf001):
    plan = _plan(jobs.backfill_feature_rows(spark, sf001))
    assert plan.count("Window [") == 1


def test_day_filter_reaches_the_scan(spark, sf001):
    lo, hi = day_bounds("2025-10-26")
    df = day_slice(Catalog(spark, sf001).weather_hourly(), lo, hi)
    plan = _plan(df)
    assert "PushedFilters" in plan and "dt" in plan.split("PushedFilters")[1][:200]


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.daily_aqi(spark, sf001).select("station_id", "date", "us_aqi")
    plan = _plan(df)
    assert "ingested_at" not in plan
