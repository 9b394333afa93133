"""Feature rows as they were known at a past moment, labelled with what came after.

A model trained on today's table learns from corrections that no forecast had. Here each day's features are those that
a forecast made at noon would have read, while the labels are the corrected index of the following days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.cleaning import nan_to_null
from airshed.operators.features import current_features, is_complete
from airshed.schema import FEATURE_ROW_COLUMNS, KEY, LABEL


def _noon(day):
    return F.timestamp_seconds((F.unix_date(day).cast("long") * 24 + 12) * 3600)


def point_in_time_rows(stored: DataFrame, horizons: int = 3, lookback_days: int = 10) -> DataFrame:
    """Per station and day ``issued_on``, the newest complete row known at noon UTC and ``label_<h>_day``.

    ``stored`` holds every write of the feature table. A write is known from its ``written_at`` until the next write
    of its date, so an incomplete rewrite hides the complete row before it. Rows dated within ``lookback_days`` before
    ``issued_on`` count. A day needs a known row and one label at least.
    """
    others = [c for c in stored.columns if c not in (KEY, "date", "written_at")]
    writes = Window.partitionBy(KEY, "date").orderBy("written_at", *others)
    known = stored.withColumn("_until", F.lead("written_at").over(writes)).filter(
        is_complete(stored) & (F.col("_until").isNull() | (F.col("_until") > F.col("written_at")))
    )
    # Only keys and times are repeated for the days that can see a write; the wide rows join at the end.
    days = F.sequence(F.date_add("date", 1), F.date_add("date", lookback_days - 1))
    seen = known.select(KEY, "date", "written_at", "_until", F.explode(days).alias("issued_on")).filter(
        (F.col("written_at") <= _noon("issued_on")) & (F.col("_until").isNull() | (F.col("_until") > _noon("issued_on")))
    )
    newest = seen.groupBy(KEY, "issued_on").agg(F.max(F.struct("date", "written_at")).alias("_w")).select(
        KEY, "issued_on", "_w.*"
    )
    steps = range(1, horizons + 1)
    before = F.array(*[F.struct(F.date_sub("date", h).alias("issued_on"), F.lit(h).alias("h")) for h in steps])
    labels = (
        current_features(stored.select(*FEATURE_ROW_COLUMNS, "written_at"))
        .select(KEY, nan_to_null(F.col(LABEL)).alias("_label"), F.inline(before))
        .filter("_label IS NOT NULL")
        .groupBy(KEY, "issued_on")
        .agg(*[F.max(F.when(F.col("h") == h, F.col("_label"))).alias(f"label_{h}_day") for h in steps])
    )
    rows = newest.join(labels, [KEY, "issued_on"]).join(known, [KEY, "date", "written_at"])
    features = [c for c in FEATURE_ROW_COLUMNS if c != KEY]
    return rows.select(KEY, "issued_on", *features, *[f"label_{h}_day" for h in steps])
