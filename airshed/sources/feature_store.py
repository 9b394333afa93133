"""The daily feature table on Parquet, partitioned by ``date``.

The table keeps ``written_at`` on every row; readers take the latest write of
each ``(station_id, date)``. Writes:

* ``load`` replaces the whole table and fails if a key repeats.
* ``upsert`` replaces rows by key. Only date partitions with a changed row are
  rewritten: they are merged first, then swapped in with a dynamic partition
  overwrite, so readers of other dates are unaffected and a failed job leaves
  the table as it was. Rows equal to the stored current row are skipped, so a
  rerun writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.dates import instant_literal
from airshed.operators.features import current_features
from airshed.schema import FEATURE_ROW_COLUMNS, KEY
from airshed.session import materialise


def feature_schema(with_written_at: bool = True) -> T.StructType:
    fields = []
    for c in FEATURE_ROW_COLUMNS:
        if c == KEY:
            t = T.LongType()
        elif c == "date":
            t = T.DateType()
        elif c == "month":
            t = T.LongType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t, True))
    if with_written_at:
        fields.append(T.StructField("written_at", T.TimestampType(), True))
    return T.StructType(fields)


STORED_COLUMNS = FEATURE_ROW_COLUMNS + ["written_at"]


class FeatureStore:
    """A feature table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _jfs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        hpath, fs = self._jfs()
        return bool(fs.exists(hpath))

    def stored(self) -> DataFrame:
        """Every write, as stored."""
        if not self.exists():
            return self.spark.createDataFrame([], feature_schema())
        return self.spark.read.schema(feature_schema()).parquet(self.path).select(*STORED_COLUMNS)

    def current(self) -> DataFrame:
        """Latest write of each (station_id, date)."""
        return current_features(self.stored())

    @staticmethod
    def _with_key_guard(rows: DataFrame) -> DataFrame:
        """``rows`` unchanged, failing the job if a (station_id, date) repeats.

        One aggregate per key: with a single copy its values are the row itself,
        and copies of a repeated key combine map-side before the job fails, so
        no sort of the rows is needed and a hot key never lands whole in a task.
        """
        others = [c for c in rows.columns if c not in (KEY, "date")]
        per_key = rows.groupBy(KEY, "date").agg(
            F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in others]
        )
        guard = F.when(F.col("_copies") > 1, F.raise_error(F.lit("feature rows repeat a (station_id, date) key")))
        return per_key.withColumn("_guard", guard).filter(F.col("_guard").isNull()).select(*rows.columns)

    def _write(self, df: DataFrame, path: str, mode: str, dynamic: bool = False) -> None:
        # Rebalance on date: adaptive execution splits a date holding many rows across tasks and
        # packs small dates together, so a hot day never lands in one writer.
        writer = df.select(*STORED_COLUMNS).hint("rebalance", "date").write.mode(mode).partitionBy("date")
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)

    def load(self, rows: DataFrame, written_at=None) -> None:
        """Replace the table with ``rows``; the job fails if a (station_id, date) repeats."""
        stamp = instant_literal(written_at) if written_at is not None else F.current_timestamp()
        guarded = self._with_key_guard(rows.select(*FEATURE_ROW_COLUMNS)).withColumn("written_at", stamp)
        self._write(guarded, self.path, "overwrite")

    def import_stored(self, stored: DataFrame) -> None:
        """Replace the table with already-stored rows, every write and ``written_at`` kept."""
        self._write(stored.select(*STORED_COLUMNS), self.path, "overwrite")

    def upsert(self, rows: DataFrame, written_at=None) -> DataFrame:
        """Replace stored rows by (station_id, date) with ``rows``; returns the rows written.

        The incoming rows are computed first, so their dates are known before the table is read: only those
        date partitions are scanned and compared, and only those with a changed row are rewritten. Intermediate
        rows live in the session's checkpoint folder, nothing is left beside the table.
        """
        stamp = instant_literal(written_at) if written_at is not None else F.current_timestamp()
        incoming = materialise(rows.select(*FEATURE_ROW_COLUMNS).withColumn("written_at", stamp))
        written = incoming.select(*FEATURE_ROW_COLUMNS)
        if not incoming.groupBy(KEY, "date").count().filter(F.col("count") > 1).isEmpty():
            raise ValueError("feature rows repeat a (station_id, date) key; nothing was written to the table")
        touched = self._on_dates_of(incoming)
        current = current_features(touched).select(*FEATURE_ROW_COLUMNS)
        same = F.lit(True)
        for c in FEATURE_ROW_COLUMNS:
            same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
        key_match = (F.col(f"n.{KEY}") == F.col(f"o.{KEY}")) & (F.col("n.date") == F.col("o.date"))
        changed = materialise(
            incoming.alias("n")
            .join(current.alias("o"), key_match, "left")
            .filter(~F.coalesce(same, F.lit(False)))
            .select(*[F.col(f"n.{c}").alias(c) for c in STORED_COLUMNS])
        )
        if changed.isEmpty():
            return written
        kept = self._on_dates_of(changed).join(changed.select(KEY, "date"), [KEY, "date"], "left_anti")
        # The rows kept are read from the partitions that the write replaces, so they are computed before it.
        merged = changed if kept.isEmpty() else materialise(kept.unionByName(changed))
        self._write(merged, self.path, "overwrite", dynamic=True)
        return written

    def _on_dates_of(self, rows: DataFrame) -> DataFrame:
        # One value per day of the run: bounded by the run's span, not by the data.
        return self.stored().filter(F.col("date").isin([r[0] for r in rows.select("date").distinct().collect()]))
