"""Planning of provider requests: whole history ranges and the holes in what has landed, in 7-day pieces.

A piece starting at ``s`` ends at ``min(s + length, end)``; the next starts one
second after that end, so starts drift by one second per piece. Pieces are
made while their start is below ``end``. The plan is a generated sequence per
station, so it is built on the executors and grows only with the stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.schema import KEY
from airshed.sources.payloads import WEATHER, validated

DEFAULT_START = 1730073600
DEFAULT_END = 1761436800
PIECE_SECONDS = 604800
HOUR = 3600


def piece_starts(start: Column, end: Column, piece_seconds: int = PIECE_SECONDS) -> Column:
    """Where the pieces of a range start; ``end`` lies after ``start``."""
    return F.sequence(start.cast("long"), end.cast("long") - 1, F.lit(piece_seconds + 1).cast("long"))


def piece_end(piece_start: Column, end: Column, piece_seconds: int = PIECE_SECONDS) -> Column:
    return F.least(piece_start + F.lit(piece_seconds), end.cast("long"))


def range_pieces(stations: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
                 piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """(station_id, piece, piece_start, piece_end) for every station."""
    if end <= start:
        return stations.select(KEY).limit(0).select(
            KEY, F.lit(0).alias("piece"), F.lit(0).cast("long").alias("piece_start"), F.lit(0).cast("long").alias("piece_end")
        )
    return stations.select(KEY, F.posexplode(piece_starts(F.lit(start), F.lit(end), piece_seconds)).alias("i", "piece_start")).select(
        KEY,
        (F.col("i") + 1).cast("int").alias("piece"),
        "piece_start",
        piece_end(F.col("piece_start"), F.lit(end), piece_seconds).alias("piece_end"),
    )


def missing_pieces(plan: DataFrame, weather_responses: DataFrame) -> DataFrame:
    """Planned pieces with no usable landed history response for exactly that range."""
    done = (
        validated(weather_responses.filter(F.col("kind") == "history"), WEATHER)
        .filter(F.col("reason").isNull())
        .select(KEY, F.col("range_start").alias("piece_start"), F.col("range_end").alias("piece_end"))
        .distinct()
    )
    return plan.join(done, [KEY, "piece_start", "piece_end"], "left_anti")


def missing_ranges(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Longest runs of clock hours without any reading of a feed: ``(feed, station_id, range_start, range_end)``.

    Hours count from a station's first reading in either feed to its last. Each feed is first reduced to its
    distinct hours, and a run is read off from the next hour that has a reading, so no row is made for an hour
    that is missing, however long the hole.
    """
    feeds = {"weather": weather, "pollution": pollution}
    seen = [
        df.select(KEY, F.floor(F.col("dt") / HOUR).alias("hour"), *[F.lit(name == feed).alias(name) for name in feeds])
        for feed, df in feeds.items()
    ]
    hours = seen[0].unionByName(seen[1]).groupBy(KEY, "hour").agg(*[F.max(name).alias(name) for name in feeds])
    order = Window.partitionBy(KEY).orderBy("hour")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    first, is_last = F.first("hour").over(order), F.lead("hour").over(order).isNull()
    edges = {"first": first, "is_last": is_last}
    for name in feeds:
        edges[f"{name}_before"] = F.last(F.when(F.col(name), F.col("hour")), ignorenulls=True).over(before)
    runs = F.array(*[
        F.struct(
            F.lit(name).alias("feed"),
            F.coalesce(F.col(f"{name}_before") + 1, "first").alias("lo"),
            F.when(F.col(name), F.col("hour") - 1).when(F.col("is_last"), F.col("hour")).alias("hi"),
        )
        for name in feeds
    ])
    return hours.withColumns(edges).select(KEY, F.inline(runs)).filter("lo <= hi").select(
        "feed", KEY, (F.col("lo") * HOUR).alias("range_start"), ((F.col("hi") + 1) * HOUR - 1).alias("range_end")
    )


def gap_requests(stations: DataFrame, weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """The requests that would fill the holes in both feeds of registered stations.

    Weather ranges are cut into pieces as in a backfill, pollution ranges stay whole.
    """
    ranges = missing_ranges(weather, pollution)
    start, end = F.col("range_start"), F.col("range_end")
    starts = F.when(F.col("feed") == "weather", piece_starts(start, end)).otherwise(F.array(start))
    pieces = ranges.withColumn("piece_start", F.explode(starts)).select(
        "feed", KEY, F.col("piece_start").alias("range_start"),
        F.when(F.col("feed") == "weather", piece_end(F.col("piece_start"), end)).otherwise(end).alias("range_end"),
    )
    return pieces.join(stations.select(KEY, "latitude", "longitude"), KEY).select(
        "feed", KEY, "latitude", "longitude", "range_start", "range_end"
    )
