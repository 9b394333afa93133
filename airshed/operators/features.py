"""Operators over the stored feature table and the station registry.

The stored table keeps every write; readers see the latest write of each
``(station_id, date)``. That view is a hash aggregate on the key, so a date
filter placed after it is pushed below it, to the Parquet scan.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.dates import parse_day
from airshed.schema import KEY


def current_features(stored: DataFrame) -> DataFrame:
    """Latest write of each (station_id, date); exact repeats count once.

    ``max`` over a struct led by ``written_at`` picks the latest write and
    breaks ties between differing rows deterministically by their values.
    """
    others = [c for c in stored.columns if c not in (KEY, "date", "written_at")]
    latest = F.max(F.struct("written_at", *others)).alias("_row")
    return stored.groupBy(KEY, "date").agg(latest).select(KEY, "date", "_row.*").select(*stored.columns)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null (and no NaN) in any column.

    One condition per column: a single condition over all of them, as ``na.drop`` builds it, makes the
    optimizer derive a variant for every combination of renamed columns as soon as another filter follows.
    """
    return df.filter(is_complete(df))


def is_complete(df: DataFrame):
    cond = F.lit(True)
    for name, dtype in df.dtypes:
        c = F.col(name)
        ok = c.isNotNull()
        if dtype in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return cond


def feature_key_violations(stored: DataFrame) -> DataFrame:
    return (
        stored.groupBy(KEY, "date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
        .filter(F.col("copies") > 1)
    )


def history_summary(current: DataFrame) -> DataFrame:
    return current.groupBy(KEY).agg(
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_complete(current), 1)).alias("complete_rows"),
    )


def recent_history(current: DataFrame, anchor_day, lookback_days: int = 10) -> DataFrame:
    """Rows dated strictly after ``anchor_day - lookback_days`` (later dates included)."""
    anchor = parse_day(anchor_day)
    return current.filter(F.col("date") > F.date_sub(F.lit(anchor), lookback_days))


def holdout_size(n: int, test_fraction: float = 0.2) -> int:
    """ceil(test_fraction * n) in exact arithmetic (10 -> 2, 11 -> 3, 357 -> 72)."""
    frac = Fraction(str(test_fraction))
    return -((-n * frac.numerator) // frac.denominator) if n > 0 else 0


def chronological_split(rows: DataFrame, test_fraction: float = 0.2, keys: list[str] | None = None) -> DataFrame:
    """Adds ``position`` (1..n by date) and ``is_test`` = the last ceil(0.2 n) rows of each station."""
    keys = keys or [KEY]
    frac = Fraction(str(test_fraction))
    num, den = frac.numerator, frac.denominator
    w = Window.partitionBy(*keys).orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    # ceil(n * num / den) with integers only.
    n_test = F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")
    return rows.withColumn("position", F.row_number().over(w)).withColumn(
        "is_test", F.col("position") > (n - n_test)
    )


def open_stations(stations: DataFrame, run_day) -> DataFrame:
    day = F.lit(parse_day(run_day))
    return stations.filter(
        (F.col("opened_on") <= day) & (F.col("closed_on").isNull() | (F.col("closed_on") >= day))
    )


def stale_stations(stations: DataFrame, stored: DataFrame, run_day) -> DataFrame:
    day = parse_day(run_day)
    last = stored.groupBy(KEY).agg(F.max("date").alias("last_date"))
    return (
        open_stations(stations, day)
        .select(KEY)
        .join(last, KEY, "left")
        .filter(F.col("last_date").isNull() | (F.col("last_date") < F.lit(day)))
        .select(KEY, "last_date", F.datediff(F.lit(day), F.col("last_date")).cast("int").alias("days_behind"))
    )

