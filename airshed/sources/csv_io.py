"""CSV folders: written with a header and no row-number column, read back with a declared schema.

Doubles are written in Java's shortest round-trip form and nulls as empty
fields, so a write followed by a read with the same schema gives back the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", _TS_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampFormat", _TS_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def round_trip(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as a CSV folder at ``path`` and returns the rows read back with ``df``'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
