"""Lag features: row-counted (training) and calendar-day (serving).

Row lags count earlier rows of the station; calendar lags look up the row
dated exactly k days earlier. They disagree after a missing day, and both are
kept on purpose. All lags of one kind share one window specification, so
Spark plans a single shuffle on ``station_id`` and a single sort for all 30.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.dates import month_number
from airshed.schema import KEY, LAG_SOURCES, LAG_STEPS, lag_name


def station_window(keys: list[str] | None = None):
    return Window.partitionBy(*(keys or [KEY])).orderBy("date")


def row_lag_columns(keys: list[str] | None = None, steps=LAG_STEPS, sources=LAG_SOURCES) -> dict[str, Column]:
    w = station_window(keys)
    return {lag_name(p, k): F.lag(F.col(src), k).over(w) for p, src in sources for k in steps}


def with_row_lags(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Adds the 30 lag columns, each the source value k rows earlier (null if none)."""
    return daily.withColumns(row_lag_columns(keys))


def with_bounded_row_lags(series: DataFrame, lookback_days: int, keys: list[str] | None = None) -> DataFrame:
    """Row lags that only see rows dated within ``lookback_days`` before the current row.

    The row k rows back counts only if its date is after ``date - lookback_days``;
    this equals taking lags over a history read with that look-back filter.
    """
    w = station_window(keys)
    cols = {}
    for k in LAG_STEPS:
        in_reach = F.lag(F.col("date"), k).over(w) > F.date_sub(F.col("date"), lookback_days)
        for p, src in LAG_SOURCES:
            cols[lag_name(p, k)] = F.when(in_reach, F.lag(F.col(src), k).over(w))
    return series.withColumns(cols)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_number(F.col("date")))


def calendar_lag_columns(keys: list[str] | None = None, steps=LAG_STEPS, sources=LAG_SOURCES) -> dict[str, Column]:
    """Value of the row dated exactly k days earlier, via a one-row range frame on the day number."""
    order = F.unix_date(F.col("date"))
    cols = {}
    for k in steps:
        w = Window.partitionBy(*(keys or [KEY])).orderBy(order).rangeBetween(-k, -k)
        for p, src in sources:
            cols[lag_name(p, k)] = F.first(F.col(src)).over(w)
    return cols


def with_calendar_lags(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Adds the 30 calendar lag columns; null where that day has no row."""
    return daily.withColumns(calendar_lag_columns(keys))


def lag_mismatch(daily: DataFrame) -> DataFrame:
    """Station-days and k where the row-counted and calendar lags of ``us_aqi`` differ.

    Both null is equal; exactly one null, or two unequal values, is a mismatch.
    """
    src = [("aqi", "us_aqi")]
    row = row_lag_columns(sources=src)
    cal = calendar_lag_columns(sources=src)
    lagged = daily.select(KEY, "date", "us_aqi").withColumns(
        {**{f"r{k}": row[lag_name("aqi", k)] for k in LAG_STEPS}, **{f"c{k}": cal[lag_name("aqi", k)] for k in LAG_STEPS}}
    )
    pairs = F.array(
        *[
            F.struct(F.lit(k).alias("k"), F.col(f"r{k}").alias("row_lag"), F.col(f"c{k}").alias("calendar_lag"))
            for k in LAG_STEPS
        ]
    )
    return lagged.select(KEY, "date", F.inline(pairs)).filter(
        ~F.col("row_lag").eqNullSafe(F.col("calendar_lag"))
    )
