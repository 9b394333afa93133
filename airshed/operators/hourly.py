"""Operators over the hourly feeds: the exact-second join and feed diagnostics.

The join is an inner equi-join on ``(station_id, dt)``. It spreads over the
cluster by hash of both keys, so a station that reports at many irregular
seconds does not land in one task. Diagnostics pre-aggregate each feed to one
row per ``(station_id, dt)`` before any join, so repeated deliveries never
multiply rows in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import SECONDS_PER_DAY, epoch_to_date
from airshed.schema import KEY, POLLUTION_MEASURES, WEATHER_MEASURES

HOURLY_COLUMNS = [KEY, "dt"] + WEATHER_MEASURES + POLLUTION_MEASURES


def hourly_join(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Every weather x pollution pair of one station at the same epoch second.

    Unmatched readings drop out and repeated readings multiply (a weather rows
    and b pollution rows at one second give a*b pairs); nothing is deduplicated.
    """
    w = weather.select(KEY, "dt", *WEATHER_MEASURES)
    p = pollution.select(KEY, "dt", *POLLUTION_MEASURES)
    return w.join(p, [KEY, "dt"], "inner").select(*HOURLY_COLUMNS)


def day_slice(df: DataFrame, start_epoch: int, end_epoch: int) -> DataFrame:
    """Readings with ``start_epoch <= dt <= end_epoch``; pushed down to the Parquet scan."""
    return df.filter(F.col("dt").between(F.lit(start_epoch), F.lit(end_epoch)))


def _per_second_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(KEY, "dt").agg(F.count(F.lit(1)).alias(name))


def station_daily_coverage(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Weather rows, pollution rows and joined pairs per station and UTC day.

    Pairs at one second are the product of the two feeds' counts there, so the
    count is exact without materialising the pairs.
    """
    wc = _per_second_counts(weather, "wc")
    pc = _per_second_counts(pollution, "pc")
    both = wc.join(pc, [KEY, "dt"], "full_outer")
    return (
        both.withColumn("date", epoch_to_date(F.col("dt")))
        .groupBy(KEY, "date")
        .agg(
            F.coalesce(F.sum("wc"), F.lit(0)).cast("long").alias("weather_rows"),
            F.coalesce(F.sum("pc"), F.lit(0)).cast("long").alias("pollution_rows"),
            F.coalesce(F.sum(F.col("wc") * F.col("pc")), F.lit(0)).cast("long").alias("joined_pairs"),
        )
    )


def station_month_health(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Per station and calendar month (first day of the month, UTC): how well the two feeds line up.

    ``weather_seconds`` / ``pollution_seconds`` count distinct reading seconds of each feed,
    ``paired_seconds`` those present in both, ``paired_share`` their share of all seconds either
    feed reported, ``repeated_seconds`` the (feed, second) keys delivered more than once, and
    ``paired_days`` the UTC days with at least one paired second (the days that can get an index).
    Each feed is first counted per second, then per day, then per month; every step combines
    map-side, so a second delivered many times stays one row.
    """
    wc = _per_second_counts(weather, "wc")
    pc = _per_second_counts(pollution, "pc")
    paired = F.col("wc").isNotNull() & F.col("pc").isNotNull()
    repeats = F.when(F.col("wc") > 1, 1).otherwise(0) + F.when(F.col("pc") > 1, 1).otherwise(0)
    per_day = (
        wc.join(pc, [KEY, "dt"], "full_outer")
        .withColumn("date", epoch_to_date(F.col("dt")))
        .groupBy(KEY, "date")
        .agg(
            F.count("wc").alias("w"),
            F.count("pc").alias("p"),
            F.count(F.when(paired, 1)).alias("b"),
            F.count(F.lit(1)).alias("n"),
            F.sum(repeats).alias("r"),
        )
    )
    return (
        per_day.withColumn("month", F.trunc("date", "month"))
        .groupBy(KEY, "month")
        .agg(
            F.sum("w").alias("weather_seconds"),
            F.sum("p").alias("pollution_seconds"),
            F.sum("b").alias("paired_seconds"),
            F.sum("n").alias("_seconds"),
            F.sum("r").alias("repeated_seconds"),
            F.count(F.when(F.col("b") > 0, 1)).alias("paired_days"),
        )
        .withColumn("paired_share", F.col("paired_seconds") / F.col("_seconds"))
        .select(
            KEY, "month", "weather_seconds", "pollution_seconds", "paired_seconds", "paired_share",
            "repeated_seconds", "paired_days",
        )
    )


def unmatched_hours(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Per feed, the (station, second) keys the other feed lacks, with their row counts.

    One aggregate over both feeds. Keys compress so well that adaptive execution would pack too many into one task, so
    they are dealt over all shuffle partitions.
    """
    parts = int(weather.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = weather.select(KEY, "dt", F.lit("weather").alias("feed")).unionByName(
        pollution.select(KEY, "dt", F.lit("pollution").alias("feed"))
    )
    counts = keys.repartition(parts, KEY, "dt").groupBy(KEY, "dt").agg(
        F.count_if(F.col("feed") == "weather").alias("w"), F.count_if(F.col("feed") == "pollution").alias("p")
    )
    # A missing station or second matches nothing, not even another missing one.
    unmatched = (F.col("w") == 0) | (F.col("p") == 0) | F.col(KEY).isNull() | F.col("dt").isNull()
    feeds = F.array(F.struct(F.lit("weather").alias("feed"), F.col("w").alias("rows")),
                    F.struct(F.lit("pollution").alias("feed"), F.col("p").alias("rows")))
    return counts.filter(unmatched).select(KEY, "dt", F.inline(feeds)).filter("rows > 0").select("feed", KEY, "dt", "rows")


def duplicate_readings(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Per feed, (station, second) keys delivered more than once.

    ``versions`` counts distinct measure combinations, a null equal to a null
    and NaN equal to NaN: a first aggregate groups by the measures themselves
    (Spark's grouping treats nulls and NaNs as equal), a second one counts
    those groups. Both aggregates combine map-side.
    """

    def one(df: DataFrame, feed: str, measures: list[str]) -> DataFrame:
        per_version = df.groupBy(KEY, "dt", *measures).agg(
            F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("last")
        )
        return (
            per_version.groupBy(KEY, "dt")
            .agg(
                F.sum("n").cast("long").alias("copies"),
                F.count(F.lit(1)).cast("long").alias("versions"),
                F.max("last").alias("last_ingested"),
            )
            .filter(F.col("copies") > 1)
            .withColumn("feed", F.lit(feed))
        )

    cols = ["feed", KEY, "dt", "copies", "versions", "last_ingested"]
    return one(weather, "weather", WEATHER_MEASURES).select(*cols).unionByName(
        one(pollution, "pollution", POLLUTION_MEASURES).select(*cols)
    )


def unknown_station_readings(stations: DataFrame, weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Per feed, readings whose station id is missing from the registry."""
    known = stations.select(KEY).distinct()

    def one(df: DataFrame, feed: str) -> DataFrame:
        per_station = df.groupBy(KEY).agg(
            F.count(F.lit(1)).cast("long").alias("readings"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        return per_station.join(known, KEY, "left_anti").withColumn("feed", F.lit(feed))

    cols = ["feed", KEY, "readings", "first_dt", "last_dt"]
    return one(weather, "weather").select(*cols).unionByName(one(pollution, "pollution").select(*cols))


def late_reading_reruns(weather: DataFrame, pollution: DataFrame, run_delay_seconds: int = 3600,
                        lag_reach: int = 7) -> DataFrame:
    """Station-days to rebuild because a reading arrived after its day's run.

    A reading is late when it arrived after the next UTC midnight plus the run
    delay. Its day and the ``lag_reach`` following days need rebuilding, since
    row lags reach that many rows back.
    """
    def late(df: DataFrame) -> DataFrame:
        day_end = (F.floor(F.col("dt") / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
        deadline = F.timestamp_seconds(day_end + F.lit(run_delay_seconds))
        return df.filter(F.col("ingested_at") > deadline).select(
            KEY, epoch_to_date(F.col("dt")).alias("day")
        )

    days = late(weather).unionByName(late(pollution)).distinct()
    return (
        days.select(KEY, F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), lag_reach))).alias("date"))
        .distinct()
    )
