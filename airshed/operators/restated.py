"""The daily index restated with concentrations in the units that the index bands are made for.

Stored concentrations are in µg/m³, but the gases' bands are in parts per billion or million, so most ozone and
carbon monoxide means lie above every band. Here bands and units come from a table that can be replaced, one row per
band:

``pollutant``, ``molar_mass`` (g/mol; null for bands in µg/m³), ``per`` (1 for parts per billion, 1000 for parts per
million), ``decimals`` (digits that a concentration keeps), ``low`` and ``high`` (both inclusive), ``index_low`` and
``index_high``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.aqi import BREAKPOINTS, RATED_POLLUTANTS, index_band
from airshed.schema import KEY

BANDS_SCHEMA = ("pollutant STRING, molar_mass DOUBLE, per DOUBLE, decimals INT, low DOUBLE, high DOUBLE, "
                "index_low DOUBLE, index_high DOUBLE")

# Litres that a mole of gas fills at 25 °C and one atmosphere.
MOLAR_VOLUME = 24.45

# Molar mass, parts per billion in the band's unit, decimals kept.
US_UNITS = {
    "pm2_5": (None, 1.0, 1),
    "pm10": (None, 1.0, 0),
    "o3": (48.00, 1000.0, 3),
    "no2": (46.01, 1.0, 0),
    "so2": (64.07, 1.0, 0),
    "co": (28.01, 1000.0, 1),
}

# A table of bands is sent to every executor, so its size is checked first.
MOST_BANDS = 10_000


def us_bands(spark: SparkSession) -> DataFrame:
    """The US index bands with their units."""
    rows = [(p, *US_UNITS[p], *map(float, band)) for p in RATED_POLLUTANTS for band in BREAKPOINTS[p]]
    return spark.createDataFrame(rows, BANDS_SCHEMA)


def restate_index(daily: DataFrame, bands: DataFrame) -> DataFrame:
    """Per daily row the index as stored and as restated, the band of each and the pollutants that set the latter.

    Decimals that the bands don't know are cut off, so no value falls between two bands; a value above the top band
    gets that band's highest index. Null and negative means have no sub-index. The pollutants rated are those that
    ``bands`` names and ``daily`` has.
    """
    if bands.count() > MOST_BANDS:
        raise ValueError(f"a table of index bands has at most {MOST_BANDS} rows")
    tops = bands.groupBy("pollutant").agg(F.max("high").alias("top"))
    limits = F.broadcast(bands.join(tops, "pollutant"))
    rated = [c for c in daily.columns if c not in (KEY, "date", "us_aqi")]
    means = daily.select(
        KEY, "date", "us_aqi",
        F.inline(F.array(*[F.struct(F.lit(c).alias("pollutant"), F.col(c).alias("mean")) for c in rated])),
    )
    volume = F.col("mean") * F.lit(MOLAR_VOLUME) / F.col("molar_mass") / F.col("per")
    scale = F.pow(F.lit(10.0), F.col("decimals"))
    # The small addend keeps a value that is a band's limit but for rounding.
    cut = F.floor(F.coalesce(volume, F.col("mean")) * scale + F.lit(1e-9)) / scale
    value = F.least(cut, F.col("top"))
    # Spark joins on the pollutant and tests the range on the few bands that it has.
    rises = (F.col("index_high") - F.col("index_low")) / (F.col("high") - F.col("low"))
    inside = F.when(F.col("high") > F.col("low"), rises * (value - F.col("low")) + F.col("index_low"))
    # Rounding must not lift a value at its band's end into the next index band. A band may be a single value.
    sub_index = F.when(F.col("index_high").isNotNull(), F.least(inside, F.col("index_high")))
    in_band = (F.col("mean") >= 0) & value.between(F.col("low"), F.col("high"))
    rated_rows = means.join(limits, (means["pollutant"] == limits["pollutant"]) & in_band, "left").select(
        KEY, "date", "us_aqi", means["pollutant"],
        sub_index.alias("sub_index"),
    )
    # The daily rows are already partitioned by these keys, so this needs no further shuffle.
    per_day = rated_rows.groupBy(KEY, "date").agg(
        F.first("us_aqi").alias("us_aqi"),
        F.max("sub_index").alias("restated_aqi"),
        F.collect_list(F.when(F.col("sub_index").isNotNull(), F.struct("pollutant", "sub_index"))).alias("_subs"),
    )
    top = F.filter("_subs", lambda s: s["sub_index"] >= F.col("restated_aqi") - F.lit(1e-6))
    return per_day.select(
        KEY, "date", "us_aqi", index_band(F.col("us_aqi")).alias("band"),
        "restated_aqi", index_band(F.col("restated_aqi")).alias("restated_band"),
        F.array_sort(F.array_distinct(F.transform(top, lambda s: s["pollutant"]))).alias("pollutants"),
    )
