"""Broadcasts behind a check of their size, and tables written once for several uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import work_path

#: Rows of a few numbers each: about 100 MB in a task's memory.
MOST_ROWS = 2_000_000


def broadcast_if_small(table: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Mark a narrow table for broadcast if it has at most ``most_rows`` rows; else joins shuffle it."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def written(table: DataFrame, name: str) -> DataFrame:
    """The table, computed once and read back from the shared checkpoint folder; each use reads its own columns only."""
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
