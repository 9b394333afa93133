"""Daily feature rows from the hourly feeds as a Structured Streaming job.

Both feeds are read as streams with event time ``dt`` and a watermark delay
(the lateness allowance). One aggregation over their union collects the
readings of each station and UTC day, so an open day is one entry of state
however many readings it has; the watermark closes the day, emits it once and
drops its state. Each closed day's readings are then paired by exact second
and averaged as in the batch job. ``foreachBatch`` adds the index and the
row-counted lags, read from the feature table for the earlier days, and
upserts the rows by key; the upsert skips rows equal to the stored ones, so a
replayed batch after a restart changes nothing. Progress lives in the
checkpoint folder.

A bounded input leaves the last days open (the watermark never passes
them). ``close_open_days`` then builds those days in batch from the same
readings, which is the end-of-input flush of this job.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.aqi import us_aqi
from airshed.functions.cleaning import nulls_for_nan
from airshed.functions.dates import day_start_epoch
from airshed.operators.daily import DAILY_ROW_COLUMNS, daily_aqi, daily_pair_means_of_union
from airshed.operators.hourly import day_slice
from airshed.operators.lags import with_month, with_row_lags
from airshed.schema import FEATURE_ROW_COLUMNS, KEY, MEASURES, POLLUTION_MEASURES, WEATHER_MEASURES
from airshed.sources.feature_store import FeatureStore


#: Corrections can arrive more than 14 days after the reading's hour.
LATENESS = "16 days"


def _source_path(spark: SparkSession, path: str) -> str:
    """The file source lists folders; a single file is named by a glob that matches only it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _stream(spark: SparkSession, path: str, measures: list[str], delay: str) -> DataFrame:
    schema = spark.read.parquet(path).schema
    raw = spark.readStream.schema(schema).parquet(_source_path(spark, path))
    return nulls_for_nan(raw.select(KEY, "dt", *measures), measures).withColumn(
        "ts", F.timestamp_seconds(F.col("dt"))
    ).withWatermark("ts", delay).select(KEY, "ts", F.struct("dt", *measures).alias("reading"))


def closed_days_stream(spark: SparkSession, weather_path: str, pollution_path: str, delay: str) -> DataFrame:
    """Closed station-days: the readings of either feed, emitted once per day."""
    w = _stream(spark, weather_path, WEATHER_MEASURES, delay).withColumnRenamed("reading", "weather")
    p = _stream(spark, pollution_path, POLLUTION_MEASURES, delay).withColumnRenamed("reading", "pollution")
    return (
        w.unionByName(p, allowMissingColumns=True)
        .groupBy(KEY, F.window("ts", "1 day").alias("day"))
        .agg(F.collect_list("weather").alias("weather"), F.collect_list("pollution").alias("pollution"))
        .select(KEY, F.to_date(F.col("day.start")).alias("date"), "weather", "pollution")
    )


def daily_means_of(closed: DataFrame) -> DataFrame:
    """The 11 means of the exact-second pairs of each closed day; a day without a pair has no row."""
    def full(feed: str, measures: list[str]):
        def row(r):
            values = [(r[c] if c in measures else F.lit(None).cast("double")).alias(c) for c in MEASURES]
            return F.struct(r["dt"].alias("dt"), F.lit(feed == "weather").alias("from_weather"), *values)
        return F.transform(feed, row)

    readings = F.concat(full("weather", WEATHER_MEASURES), full("pollution", POLLUTION_MEASURES))
    return daily_pair_means_of_union(closed.select(KEY, "date", F.inline(readings)))


def _feature_rows_for(store: FeatureStore, days: DataFrame) -> DataFrame:
    """Lags over the stored earlier rows of the same stations plus the new days."""
    daily = days.withColumn("us_aqi", us_aqi()).select(*DAILY_ROW_COLUMNS)
    earlier = (
        store.current()
        .select(*DAILY_ROW_COLUMNS)
        .join(daily.select(KEY).distinct(), KEY, "left_semi")
        .join(daily.select(KEY, "date"), [KEY, "date"], "left_anti")
        .withColumn("_new", F.lit(False))
    )
    series = earlier.unionByName(daily.withColumn("_new", F.lit(True)))
    return with_month(with_row_lags(series)).filter(F.col("_new")).select(*FEATURE_ROW_COLUMNS)


def run_daily_feature_stream(spark: SparkSession, weather_path: str, pollution_path: str, store: FeatureStore,
                             checkpoint: str, delay: str = LATENESS):
    """Processes all available readings (``availableNow``) and upserts every closed day.

    Returns the final watermark as a UTC datetime, or None when no batch ran.
    """

    def upsert(batch: DataFrame, _epoch: int) -> None:
        days = daily_means_of(batch).persist()
        # Counting reads every partition of the batch once; the steps below read the means kept.
        if days.count():
            store.upsert(_feature_rows_for(store, days))
        days.unpersist()

    query = (
        closed_days_stream(spark, weather_path, pollution_path, delay)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    marks = [p.get("eventTime", {}).get("watermark") for p in query.recentProgress]
    marks = [m for m in marks if m]
    if not marks:
        return None
    return _dt.datetime.fromisoformat(max(marks).replace("Z", "+00:00"))


def close_open_days(weather: DataFrame, pollution: DataFrame, store: FeatureStore, watermark=None) -> None:
    """Builds, in batch, the days the stream left open at end of input and upserts them.

    Every day that ends at or before the watermark was emitted by the stream,
    so only readings from the start of the watermark's day on are read.
    """
    w, p = weather, pollution
    if watermark is not None:
        lo = day_start_epoch(watermark.date())
        w, p = day_slice(weather, lo, 2**62), day_slice(pollution, lo, 2**62)
    # A day built by an earlier flush may have been half complete, so it is built again; equal rows are not rewritten.
    days = daily_aqi(w, p).select(KEY, "date", *MEASURES)
    store.upsert(_feature_rows_for(store, days))


def stream_daily_features(spark: SparkSession, data_dir: str, weather: DataFrame, pollution: DataFrame,
                          work_dir: str, delay: str = LATENESS) -> DataFrame:
    """Runs the stream over the landed feeds, flushes the open days and returns the feature table."""
    store = FeatureStore(spark, os.path.join(work_dir, "features"))
    watermark = run_daily_feature_stream(
        spark, os.path.join(data_dir, "weather_hourly.parquet"), os.path.join(data_dir, "pollution_hourly.parquet"),
        store, os.path.join(work_dir, "checkpoint"), delay,
    )
    close_open_days(weather, pollution, store, watermark)
    return store.current().select(*FEATURE_ROW_COLUMNS)
