"""A Parquet table that only grows: a write appends the rows that are new or differ, readers see the latest of each key.

Running a job again therefore leaves its table as it was, a failed write leaves no trace, and readers are never
without a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.session import materialise


class ChangeTable:
    """A table at ``path`` with one current row per value of ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.keys = keys

    def exists(self) -> bool:
        sc = self.spark.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return bool(folder.getFileSystem(sc._jsc.hadoopConfiguration()).exists(folder))

    def writes(self, schema: T.StructType) -> DataFrame:
        """Every row ever written, with ``written_at``."""
        stored = T.StructType([*schema.fields, T.StructField("written_at", T.TimestampType())])
        if not self.exists():
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(self.path)

    def current(self, schema: T.StructType) -> DataFrame:
        """The row written last for each key."""
        values = [f.name for f in schema.fields if f.name not in self.keys]
        latest = F.max_by(F.struct("written_at", *values), "written_at").alias("_row")
        return self.writes(schema).groupBy(*self.keys).agg(latest).select(*self.keys, "_row.*").select(*schema.names)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Appends the rows of ``rows`` (one per key) that the table lacks or has otherwise; returns the current table."""
        new, schema = rows, rows.schema
        if self.exists():
            def same(columns):
                every = F.lit(True)
                for c in columns:
                    every = every & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
                return every

            new = rows.alias("n").join(self.current(schema).alias("o"), same(rows.columns), "left_anti")
            new = materialise(new)
            if new.isEmpty():
                return self.current(schema)
        new.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(self.path)
        return self.current(schema)
