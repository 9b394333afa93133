"""Named training sets: each is written once and never changes, whatever happens to the tables it came from."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession


class TrainingSets:
    """Training sets as Parquet tables below ``root``, one per version name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, version: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", version):
            raise ValueError(f"not a version name: {version!r}")
        return os.path.join(self.root, version)

    def save(self, version: str, rows: DataFrame) -> DataFrame:
        """Stores ``rows`` as ``version``, which must be new, and returns the stored set."""
        rows.write.mode("error").parquet(self._path(version))
        return self.load(version)

    def load(self, version: str) -> DataFrame:
        return self.spark.read.parquet(self._path(version))
