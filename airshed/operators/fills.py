"""Gap filling and smoothing over each station's daily rows (rows, not days).

Every column is filled separately; no dates are added. All windows of an
operator share the station partitioning, so the plan shuffles once. Every frame
is either running (start to current row) or the whole partition, which Spark
evaluates in one pass; a "current row to end" frame would be recomputed for
every row, quadratic in the length of a station's series, so the next non-null
value is read from a running frame over the dates in descending order instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.schema import KEY


def _w(keys):
    return Window.partitionBy(*keys).orderBy("date")


def _w_desc(keys):
    return Window.partitionBy(*keys).orderBy(F.col("date").desc())


def fill_forward_backward(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """A null takes the latest earlier non-null value, else the earliest later one."""
    keys = keys or [KEY]
    before = _w(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only nulls before a station's first value reach the backward fill, and for them the
    # earliest later value is the series' first value.
    whole = _w(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {
            c: F.coalesce(F.col(c), F.last(F.col(c), ignorenulls=True).over(before),
                          F.first(F.col(c), ignorenulls=True).over(whole))
            for c in columns
        }
    )


def linear_interpolate(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Straight-line fill over row positions between the nearest non-null neighbours.

    Nulls after the last non-null value repeat it; nulls before the first stay null.
    """
    keys = keys or [KEY]
    w = _w(keys)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = _w_desc(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = F.col("_pos")
    staged = df.withColumn("_pos", F.row_number().over(w))
    prev_next = {}
    for c in columns:
        point = F.when(F.col(c).isNotNull(), F.struct(pos.alias("i"), F.col(c).alias("v")))
        prev_next[f"_prev_{c}"] = F.last(point, ignorenulls=True).over(before)
        prev_next[f"_next_{c}"] = F.last(point, ignorenulls=True).over(after)
    staged = staged.withColumns(prev_next)
    filled = {}
    for c in columns:
        a, b = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        va, ia, vb, ib = a["v"], a["i"], b["v"], b["i"]
        interp = va + (vb - va) * (pos - ia).cast("double") / (ib - ia).cast("double")
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(a.isNull(), F.lit(None).cast("double"))
            .when(b.isNull(), va)
            .otherwise(interp)
        )
    return staged.withColumns(filled).drop("_pos", *prev_next.keys())


def trailing_mean(df: DataFrame, columns: dict[str, str], window_rows: int = 7,
                  keys: list[str] | None = None) -> DataFrame:
    """Mean of non-null values over the previous ``window_rows`` rows, current row excluded.

    ``columns`` maps output name to source column.
    """
    keys = keys or [KEY]
    w = _w(keys).rowsBetween(-window_rows, -1)
    return df.withColumns({out: F.avg(F.col(src)).over(w) for out, src in columns.items()})
