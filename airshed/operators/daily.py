"""Daily means and the daily US index.

History is joined first and averaged second (unmatched hours are lost and
repeated seconds weigh as often as they pair); forecasts are averaged per feed
first and joined second. Both orders are kept because they give different
answers. Averages skip nulls and need no minimum coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.aqi import RATED_POLLUTANTS, band_number, sub_index, us_aqi
from airshed.functions.dates import epoch_to_date
from airshed.schema import DAILY_COLUMNS, KEY, MEASURES, POLLUTION_MEASURES, WEATHER_MEASURES

DAILY_ROW_COLUMNS = [KEY, "date"] + DAILY_COLUMNS


def daily_means(hourly: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Mean of each measure per station and UTC day of ``dt``; combines map-side."""
    measures = measures or [c for c in MEASURES if c in hourly.columns]
    return (
        hourly.withColumn("date", epoch_to_date(F.col("dt")))
        .groupBy(KEY, "date")
        .agg(*[F.avg(c).alias(c) for c in measures])
    )


def with_us_aqi(daily: DataFrame) -> DataFrame:
    return daily.withColumn("us_aqi", us_aqi())


def _per_second_sums(df: DataFrame, measures: list[str], rows: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(rows)]
    for c in measures:
        aggs += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"k_{c}")]
    return df.groupBy(KEY, "dt").agg(*aggs)


def _weighted_mean(c: str, weight: str):
    num = F.sum(F.col(f"s_{c}") * F.col(weight))
    den = F.sum(F.col(f"k_{c}") * F.col(weight))
    return F.when(den > 0, num / den).alias(c)


def daily_pair_means(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Daily means over every weather x pollution pair at one second, without building the pairs.

    With ``a`` weather and ``b`` pollution rows at one second, each weather value
    appears in ``b`` pairs and each pollution value in ``a``. Both feeds are
    first summed to one row per ``(station_id, dt)`` (combined map-side), the two
    summaries join one-to-one on the same hash partitioning, and each daily mean
    is a weighted ratio. A second delivered many times therefore costs one row in
    the join instead of ``a*b``. Unmatched seconds drop out, as in the pair join.
    """
    w = _per_second_sums(weather, WEATHER_MEASURES, "w_rows")
    p = _per_second_sums(pollution, POLLUTION_MEASURES, "p_rows")
    return (
        w.join(p, [KEY, "dt"], "inner")
        .withColumn("date", epoch_to_date(F.col("dt")))
        .groupBy(KEY, "date")
        .agg(
            *[_weighted_mean(c, "p_rows") for c in WEATHER_MEASURES],
            *[_weighted_mean(c, "w_rows") for c in POLLUTION_MEASURES],
        )
    )


def daily_pair_means_of_union(readings: DataFrame) -> DataFrame:
    """As ``daily_pair_means``, from the readings of both feeds in one table with a ``date``.

    ``from_weather`` tells the feed; measures of the other feed are null. Grouping by station and day first keeps rows
    that already lie together by these two where they are.
    """
    sums = [f(c).alias(f"{name}_{c}") for c in MEASURES for f, name in ((F.sum, "s"), (F.count, "k"))]
    seconds = readings.filter(F.col(KEY).isNotNull()).groupBy(KEY, "date", "dt").agg(
        F.count_if("from_weather").alias("w_rows"), F.count_if(~F.col("from_weather")).alias("p_rows"), *sums
    )
    return seconds.filter("w_rows > 0 and p_rows > 0").groupBy(KEY, "date").agg(
        *[_weighted_mean(c, "p_rows") for c in WEATHER_MEASURES],
        *[_weighted_mean(c, "w_rows") for c in POLLUTION_MEASURES],
    )


def daily_aqi(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """One row per station and UTC day with at least one joined pair: 11 means and ``us_aqi``."""
    return with_us_aqi(daily_pair_means(weather, pollution)).select(*DAILY_ROW_COLUMNS)


def _sub_index_parts():
    return F.array(
        *[
            F.struct(
                F.lit(p).alias("pollutant"),
                F.col(p).alias("concentration"),
                band_number(F.col(p), p).alias("band"),
                sub_index(F.col(p), p).alias("sub_index"),
            )
            for p in RATED_POLLUTANTS
        ]
    )


def pollutant_sub_indices(daily: DataFrame) -> DataFrame:
    """Six rows per station-day: each rated pollutant's mean, band number and sub-index."""
    return daily.select(KEY, "date", F.inline(_sub_index_parts()))


def dominant_pollutants(daily: DataFrame) -> DataFrame:
    """Pollutants whose sub-index equals the day's index; ties give a row each.

    The index is the greatest of the same sub-index expressions, so equality is exact.
    """
    return (
        daily.filter(F.col("us_aqi").isNotNull())
        .select(KEY, "date", "us_aqi", F.inline(_sub_index_parts()))
        .filter(F.col("sub_index") == F.col("us_aqi"))
        .select(KEY, "date", "pollutant", "us_aqi")
    )
