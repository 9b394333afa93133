"""One row per station and clock hour from both feeds, with corrections applied and impossible values set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.schema import KEY, MEASURES, POLLUTION_MEASURES, WEATHER_MEASURES

HIGHEST = {"humidity": 100.0}


def is_valid(measure: str) -> Column:
    """Whether a value is possible: finite, not negative and, for humidity, at most 100. Null for a missing value."""
    c = F.col(measure)
    return (c >= 0) & (c <= HIGHEST[measure] if measure in HIGHEST else c < float("inf"))


def _settled(feed: DataFrame, measures: list[str]) -> DataFrame:
    """One row per station and second: of each measure the valid value that arrived last, the largest of several."""
    # Aggregates combine before the shuffle, so a second delivered many times travels as one row.
    last = {c: F.max(F.when(is_valid(c), F.struct("ingested_at", c)))[c].alias(c) for c in measures}
    return feed.groupBy(KEY, "dt").agg(*last.values())


def clean_hourly(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Means of the settled values per station and UTC clock hour in which either feed has a reading.

    The feeds need not share a second. A measure without a valid value is null. Repeated or reordered deliveries
    change nothing.
    """
    settled = _settled(weather, WEATHER_MEASURES).unionByName(
        _settled(pollution, POLLUTION_MEASURES), allowMissingColumns=True
    )
    hour = F.timestamp_seconds(F.floor(F.col("dt") / 3600) * 3600)
    return settled.groupBy(KEY, hour.alias("hour")).agg(*[F.avg(c).alias(c) for c in MEASURES])


def impossible_values(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Each impossible value once: feed, station, second, measure, time of arrival and the value."""
    def one(readings: DataFrame, feed: str, measures: list[str]) -> DataFrame:
        found = F.array(*[
            F.struct(F.lit(c).alias("measure"), F.when(~is_valid(c), F.col(c)).alias("value")) for c in measures
        ])
        return readings.select(F.lit(feed).alias("feed"), KEY, "dt", "ingested_at", F.inline(found)).filter("value IS NOT NULL")

    both = one(weather, "weather", WEATHER_MEASURES).unionByName(one(pollution, "pollution", POLLUTION_MEASURES))
    return both.distinct().select("feed", KEY, "dt", "measure", "ingested_at", "value")
