"""Ordering, first/last rows and calendar gaps of each station's daily series.

Row order is carried by an explicit ``position`` column, never by output order.
Top-n per station uses a ranking window with a limit filter, which Spark
turns into a window group limit that drops rows before the full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.schema import KEY


def ordered_series(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Numbers each station's rows 1, 2, ... in ascending date order."""
    keys = keys or [KEY]
    return daily.withColumn("position", F.row_number().over(Window.partitionBy(*keys).orderBy("date")))


def first_n(daily: DataFrame, n: int, keys: list[str] | None = None) -> DataFrame:
    """Each station's ``n`` earliest rows, positions 1..n."""
    return ordered_series(daily, keys).filter(F.col("position") <= n)


def last_n(daily: DataFrame, n: int, keys: list[str] | None = None) -> DataFrame:
    """Each station's ``n`` latest rows, numbered 1..n in ascending date order among them."""
    keys = keys or [KEY]
    rank_desc = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("date").desc()))
    tail = daily.withColumn("_rd", rank_desc).filter(F.col("_rd") <= n)
    count = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return tail.withColumn("position", (count - F.col("_rd") + 1).cast("int")).drop("_rd")


def latest_row(df: DataFrame, keys: list[str] | None = None, order: str = "date") -> DataFrame:
    """Each station's row with the greatest ``order`` value (a hash aggregate, no sort)."""
    keys = keys or [KEY]
    others = [c for c in df.columns if c not in keys]
    newest = F.max_by(F.struct(*others), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(newest).select(*keys, "_row.*")


def missing_days(daily: DataFrame) -> DataFrame:
    """Calendar days strictly inside each station's first and last date with no row."""
    span = daily.groupBy(KEY).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    inside = span.filter(F.datediff("hi", "lo") > 1).select(
        KEY, F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("date")
    )
    return inside.join(daily.select(KEY, "date"), [KEY, "date"], "left_anti")
