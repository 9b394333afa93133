"""Stored forecasts by run day. A further run for a day replaces its forecasts; until then the earlier ones stay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import instant_literal, parse_day


class ForecastStore:
    """A Parquet table at ``path``, partitioned by ``run_day``; of each run day the rows saved last count."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def save(self, run_day, rows: DataFrame) -> DataFrame:
        """Stores ``rows`` as the forecasts of ``run_day`` and returns them as stored."""
        stamp = instant_literal(_dt.datetime.now(_dt.timezone.utc))
        rows.withColumns({"run_day": F.lit(parse_day(run_day)), "saved_at": stamp}).write.mode("append").partitionBy(
            "run_day"
        ).parquet(self.path)
        return self.load(run_day)

    def load(self, run_day) -> DataFrame:
        """The forecasts of ``run_day``; no rows if it has none."""
        saved = self.spark.read.parquet(self.path).filter(F.col("run_day") == F.lit(parse_day(run_day)))
        last = saved.agg(F.max("saved_at").alias("saved_at"))
        return saved.join(F.broadcast(last), "saved_at", "left_semi").drop("run_day", "saved_at")
