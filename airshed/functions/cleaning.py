"""Value cleaning: NaN is treated as missing everywhere, as SQL NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def nulls_for_nan(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by NULL in the given double columns (NaN would poison avg and greatest)."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in columns})
