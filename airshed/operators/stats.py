"""Per-station statistics of the daily series.

Correlations are pairwise complete: each pair uses the days where both
columns are present. The 78 distinct pairs come from one aggregate keyed by
station and pair (``regr_sxx``, ``regr_syy``, ``regr_sxy`` only see rows where
both arguments are non-null), which combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.aqi import index_band
from airshed.schema import DAILY_COLUMNS, KEY


def _pair_sums(daily: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Per station and pair: regr_sxx, regr_syy, regr_sxy over the rows where both are present.

    Each daily row is spread into one narrow row per pair and aggregated by
    (station, pair); the spread happens in the same stage as the partial
    aggregate, so only per-pair sums cross the shuffle.
    """
    parts = F.array(
        *[
            F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).cast("double").alias("vx"),
                     F.col(y).cast("double").alias("vy"))
            for x, y in pairs
        ]
    )
    return (
        daily.select(KEY, F.inline(parts))
        .groupBy(KEY, "x", "y")
        .agg(
            F.regr_sxx("vy", "vx").alias("sxx"),
            F.regr_syy("vy", "vx").alias("syy"),
            F.regr_sxy("vy", "vx").alias("sxy"),
        )
    )


def _pearson() -> Column:
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    defined = (sxx > 0) & (syy > 0)
    r = F.when(F.col("x") == F.col("y"), F.lit(1.0)).otherwise(sxy / F.sqrt(sxx * syy))
    # Clamp rounding overshoot so |r| <= 1.
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    return F.when(defined, r)


def correlation_matrix(daily: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair (x, y), both directions and the diagonal.

    r is null with fewer than 2 complete pairs or zero variance; the diagonal
    is exactly 1 where defined, and r(x, y) = r(y, x) exactly.
    """
    columns = columns or DAILY_COLUMNS
    pairs = [(x, y) for i, x in enumerate(columns) for j, y in enumerate(columns) if j >= i]
    sums = _pair_sums(daily, pairs).withColumn("r", _pearson())
    # One aggregate gives both directions of a pair.
    there, back = F.struct("x", "y", "r"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"), "r")
    return sums.select(KEY, F.inline(F.when(F.col("x") == F.col("y"), F.array(there)).otherwise(F.array(there, back))))


def target_correlations(daily: DataFrame, target: str = "us_aqi", columns: list[str] | None = None) -> DataFrame:
    """Each column's r with the target, ranked ascending, null last, ties by name."""
    columns = columns or DAILY_COLUMNS
    corr = _pair_sums(daily, [(c, target) for c in columns]).withColumn("r", _pearson())
    w = Window.partitionBy(KEY).orderBy(F.asc_nulls_last("r"), F.col("column_name"))
    return corr.select(KEY, F.col("x").alias("column_name"), "r").withColumn("rank", F.row_number().over(w))


def autocorrelation(daily: DataFrame, column: str = "us_aqi", max_lag: int = 14) -> DataFrame:
    """ACF at lags 0..max_lag over the non-null values in date order, with the 95% Bartlett band.

    acf_k = sum_{t>k} (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2 with one
    series mean m; band_k = 1.96 * sqrt((1 + 2 * sum_{j<k} acf_j^2) / n).
    """
    x = daily.filter(F.col(column).isNotNull()).select(KEY, "date", F.col(column).alias("x"))
    w = Window.partitionBy(KEY).orderBy("date")
    centred = x.withColumn("xc", F.col("x") - F.avg("x").over(Window.partitionBy(KEY)))
    centred = centred.withColumns({f"l{k}": F.lag("xc", k).over(w) for k in range(1, max_lag + 1)})
    sums = centred.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("xc") * F.col("xc")).alias("s0"),
        (F.max("x") > F.min("x")).alias("varies"),
        *[F.sum(F.col("xc") * F.col(f"l{k}")).alias(f"s{k}") for k in range(1, max_lag + 1)],
    )
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("s")) for k in range(0, max_lag + 1)])
    per_lag = sums.select(KEY, "n", "s0", "varies", F.inline(lags)).filter(F.col("lag") < F.col("n"))
    per_lag = per_lag.withColumn(
        "acf", F.when(F.col("varies"), F.coalesce(F.col("s"), F.lit(0.0)) / F.col("s0"))
    )
    earlier = Window.partitionBy(KEY).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq_before = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(earlier)
    band = F.when(
        F.col("lag") >= 1,
        F.lit(1.96) * F.sqrt((F.lit(1.0) + F.lit(2.0) * F.coalesce(sq_before, F.lit(0.0))) / F.col("n")),
    )
    return per_lag.withColumn("band", band).select(KEY, F.col("lag").cast("int").alias("lag"), "acf", "band")


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Days, index days, mean and max index per station and calendar month."""
    return (
        daily.groupBy(KEY, F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count("us_aqi").alias("index_days"),
            F.avg("us_aqi").alias("mean_us_aqi"),
            F.max("us_aqi").alias("max_us_aqi"),
        )
    )


def band_days(daily: DataFrame) -> DataFrame:
    """Days per index band (1 up to 50 ... 7 up to 500, 8 above) per station."""
    return (
        daily.filter(F.col("us_aqi").isNotNull())
        .groupBy(KEY, index_band(F.col("us_aqi")).alias("band"))
        .agg(F.count(F.lit(1)).alias("days"))
    )


def worst_stations(daily: DataFrame, first_day, last_day, k: int = 10) -> DataFrame:
    """Top-k stations by mean daily index over an inclusive date range (ties by station id)."""
    per_station = (
        daily.filter(F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
        .filter(F.col("us_aqi").isNotNull())
        .groupBy(KEY)
        .agg(F.avg("us_aqi").alias("mean_us_aqi"), F.count(F.lit(1)).alias("days"))
    )
    # orderBy + limit plans as a per-partition top-k merged once; only k rows remain for the rank.
    top = per_station.orderBy(F.col("mean_us_aqi").desc(), F.col(KEY)).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("mean_us_aqi").desc(), F.col(KEY)))
    return top.withColumn("rank", rank).select("rank", KEY, "mean_us_aqi", "days")
