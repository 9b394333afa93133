"""A folder of Parquet tables, one ``<name>.parquet`` per table.

Readers apply the cleaning every operator relies on: NaN measures become
NULL. Nothing is deduplicated here; repeated deliveries stay visible to the
operators that care about them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.cleaning import nulls_for_nan
from airshed.schema import POLLUTION_MEASURES, WEATHER_MEASURES
from airshed.session import configure_session


class Catalog:
    """Table reader over one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stations(self) -> DataFrame:
        return self.table("stations")

    def weather_hourly(self) -> DataFrame:
        return nulls_for_nan(self.table("weather_hourly"), WEATHER_MEASURES)

    def pollution_hourly(self) -> DataFrame:
        return nulls_for_nan(self.table("pollution_hourly"), POLLUTION_MEASURES)

    def weather_responses(self) -> DataFrame:
        return self.table("weather_responses")

    def pollution_responses(self) -> DataFrame:
        return self.table("pollution_responses")

    def daily_features(self) -> DataFrame:
        """The stored feature table as written, every write kept (see ``current_features``)."""
        return self.table("daily_features")

    def model_versions(self) -> DataFrame:
        return self.table("model_versions")
