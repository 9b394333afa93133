"""Model registry: a Parquet table of versions plus the saved Spark ML models.

Each version row carries the metrics map, the feature list in the model's
input order and the model's path relative to the registry's model root. Only
this metadata ever reaches the driver; models are loaded by Spark ML.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType()), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("features", T.ArrayType(T.StringType()), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per name, the highest version number (as an integer), whatever its scores."""
    pick = F.max_by(F.struct("version", "path", "metrics", "features"), F.col("version").cast("long"))
    return (
        versions.groupBy("name")
        .agg(pick.alias("_v"))
        .select(
            "name",
            F.col("_v.version").cast("int").alias("version"),
            F.col("_v.path").alias("path"),
            F.col("_v.metrics").getItem("mse").alias("mse"),
            F.col("_v.metrics").getItem("r2").alias("r2"),
            F.col("_v.features").alias("features"),
        )
    )


class ModelRegistry:
    """Versions table at ``<root>/versions``; models saved below ``<root>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table_path = os.path.join(root, "versions")

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.table_path)
        return bool(hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))

    def versions(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(self.table_path)

    def import_versions(self, versions: DataFrame) -> None:
        versions.select(*[F.col(f.name).cast(f.dataType) for f in VERSION_SCHEMA.fields]).write.mode(
            "append"
        ).parquet(self.table_path)

    def next_version(self, name: str) -> int:
        top = self.versions().filter(F.col("name") == name).agg(F.max("version")).first()[0]
        return int(top or 0) + 1

    def model_path(self, relative: str) -> str:
        return relative if os.path.isabs(relative) or "://" in relative else os.path.join(self.root, relative)

    def register(self, name: str, version: int, model: PipelineModel, metrics: dict[str, float | None],
                 features: list[str], description: str | None = None) -> str:
        """Saves the model first, then appends its version row; returns the relative path."""
        relative = f"models/{name}/{version}"
        model.write().overwrite().save(self.model_path(relative))
        row = [(name, version, {k: v for k, v in metrics.items() if v is not None}, description, relative,
                list(features), _dt.datetime.now(_dt.timezone.utc))]
        self.spark.createDataFrame(row, VERSION_SCHEMA).write.mode("append").parquet(self.table_path)
        return relative

    def latest(self, name: str):
        """(version, absolute model path, features) of the newest version of ``name``."""
        row = latest_versions(self.versions().filter(F.col("name") == name)).first()
        if row is None:
            raise LookupError(f"no registered version of {name}")
        return row["version"], self.model_path(row["path"]), list(row["features"])

    def load(self, name: str, version: int):
        """(model, features) of one registered version of ``name``."""
        row = self.versions().filter((F.col("name") == name) & (F.col("version") == version)).first()
        if row is None:
            raise LookupError(f"no version {version} of {name}")
        return PipelineModel.load(self.model_path(row["path"])), list(row["features"])

    def load_latest(self, name: str):
        version, path, features = self.latest(name)
        return version, PipelineModel.load(path), features
