"""How far three-day forecasts can be trusted, from replaying them over past days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.cleaning import nan_to_null
from airshed.functions.dates import epoch_to_date
from airshed.operators.features import complete_rows
from airshed.operators.fills import fill_forward_backward
from airshed.plans.forecast import recursive_forecast
from airshed.schema import DAILY_COLUMNS, KEY, LABEL, MEASURES
from airshed.session import materialise
from airshed.sources.payloads import POLLUTION, WEATHER, Feed, readings, usable_forecasts

# Below this many errors a horizon is ranked whole, above it only near the wanted rank.
RANKED_WHOLE = 2000


def _rank(n: Column, percent: int) -> Column:
    """The rank of the margin among ``n`` errors: ``percent`` of n + 1, rounded up."""
    return F.ceil(F.lit(percent) * (n + 1) / 100)


def network_margins(errors: DataFrame, percent: int = 90) -> DataFrame:
    """Per horizon the number of errors of all stations and the exact margin that ``percent`` of them keep within.

    The wanted rank is first bracketed by approximate percentiles. All errors below the bracket count as one value, so
    only the distinct values inside it, about 0.3% of all, are put in order.
    """
    share = percent / 100
    bracket = errors.groupBy("horizon").agg(
        F.count("err").alias("n"), F.percentile_approx("err", [share - 0.001, min(share + 0.002, 1.0)], 10_000).alias("_near")
    )
    large = F.col("n") >= RANKED_WHOLE
    # One row per horizon.
    near = F.broadcast(bracket.select("horizon", "n", F.when(large, F.col("_near")[0]).alias("_from"), F.when(large, F.col("_near")[1]).alias("_to")))
    values = (
        errors.join(near, "horizon")
        .filter(F.col("_to").isNull() | (F.col("err") <= F.col("_to")))
        .groupBy("horizon", "n", F.greatest("err", "_from").alias("err"))
        .count()
    )
    rank = F.sum("count").over(Window.partitionBy("horizon").orderBy("err"))
    reached = values.withColumn("_rank", rank).groupBy("horizon", "n")
    return reached.agg(F.min(F.when(F.col("_rank") >= _rank(F.col("n"), percent), F.col("err"))).alias("margin"))


def station_margins(errors: DataFrame, percent: int = 90) -> DataFrame:
    """Per station and horizon the number of its errors and the margin that ``percent`` of them keep within."""
    # A station has one error per horizon and day replayed.
    ordered = errors.groupBy(KEY, "horizon").agg(F.sort_array(F.collect_list("err")).alias("_errors"))
    n = F.size("_errors").cast("long")
    return ordered.select(KEY, "horizon", n.alias("n"), F.get("_errors", (_rank(n, percent) - 1).cast("int")).alias("margin"))


def forecast_intervals(forecast: DataFrame, errors: DataFrame, percent: int = 90, least_errors: int = 9) -> DataFrame:
    """The ``forecast`` with the range that would have held ``percent`` of the past ones.

    ``errors``: station_id, horizon and ``err`` of past forecasts. A station with fewer than ``least_errors`` at a
    horizon gets the margin of all stations (``basis`` 'network'). Too few errors for the rank give no margin.
    """
    sizes = materialise(errors.select(KEY, "horizon", F.abs("err").alias("err")))
    own = station_margins(sizes, percent).filter(F.col("n") >= least_errors).select(
        KEY, "horizon", F.struct("n", "margin", F.lit("station").alias("basis")).alias("_own")
    )
    network = network_margins(sizes, percent).select(
        "horizon", F.struct("n", "margin", F.lit("network").alias("basis")).alias("_all")
    )
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("margin"), F.lit("network").alias("basis"))
    rows = forecast.join(own, [KEY, "horizon"], "left").join(F.broadcast(network), "horizon", "left")
    rows = rows.select(KEY, "horizon", "date", "predicted_aqi", F.coalesce("_own", "_all", nothing).alias("_m"))
    rows = rows.select(KEY, "horizon", "date", "predicted_aqi", "_m.*")
    low = F.col("predicted_aqi") - F.col("margin")
    return rows.select(
        KEY, "horizon", "date", "predicted_aqi", F.when(low < 0, 0.0).otherwise(low).alias("low"),
        (F.col("predicted_aqi") + F.col("margin")).alias("high"), "margin", "n", "basis",
    )


def _forecast_means(responses: DataFrame, feed: Feed) -> DataFrame:
    """Daily means of the forecast that was the latest at noon UTC of each day ``anchor``, per station and date."""
    def first_noon(instant):
        # The first day whose noon is not before the instant.
        return F.ceil((F.unix_micros(instant) - F.lit(43_200_000_000)) / F.lit(86_400_000_000)).cast("int")

    fetched = Window.partitionBy(KEY).orderBy("fetched_at", "response_id")
    replaced = F.lead("fetched_at").over(fetched)
    last = F.array_max(F.transform("_entries", lambda x: x["e"]["dt"].try_cast("double")))
    served = usable_forecasts(responses, feed).select(
        KEY, "_entries", first_noon(F.col("fetched_at")).alias("_from"),
        # A forecast serves until the next one is there, or until it has no day ahead left.
        F.least(first_noon(replaced), F.floor(last / 86400).cast("int")).alias("_to"),
    ).filter(F.col("_from") < F.col("_to"))
    day = F.explode(F.sequence("_from", F.col("_to") - 1))
    rows = readings(served.select(KEY, "_entries", day.alias("_day")), feed, [KEY, "_day"])
    return rows.groupBy(KEY, F.date_from_unix_date("_day").alias("anchor"), epoch_to_date(F.col("dt")).alias("date")).agg(
        *[F.avg(c).alias(c) for c in feed.measures]
    )


def forecast_error_sources(current: DataFrame, weather_responses: DataFrame, pollution_responses: DataFrame, model,
                           features: list[str], horizons: int = 3, lookback_days: int = 10) -> DataFrame:
    """Error of past forecasts with the provider's measures of the time and with the measures that came true.

    From every day that a provider forecast covers, the recursion runs with both; all figures use the cases in which
    both predict and the index of the day itself and of the target day are stored. The difference between
    ``served_mae`` and ``perfect_mae`` is the provider's share.
    """
    anchor_keys = [KEY, "anchor"]
    served = _forecast_means(weather_responses, WEATHER).join(
        _forecast_means(pollution_responses, POLLUTION), [*anchor_keys, "date"]
    )
    served = materialise(fill_forward_backward(served, MEASURES, anchor_keys))
    anchors = served.select(*anchor_keys).distinct()
    targets = F.explode(F.sequence(F.date_sub("date", horizons), F.date_sub("date", 1))).alias("anchor")
    perfect = current.select(KEY, "date", *MEASURES, targets).join(anchors, anchor_keys, "left_semi")
    inputs = served.select(*anchor_keys, "date", *MEASURES, F.lit(True).alias("served")).unionByName(
        perfect.withColumn("served", F.lit(False))
    )
    # Both runs start from the same series and share every step of the recursion.
    both = F.explode(F.array(F.lit(True), F.lit(False))).alias("served")
    seen_by = F.explode(F.sequence(F.col("date"), F.date_add("date", lookback_days - 1))).alias("anchor")
    series = complete_rows(current).select(KEY, "date", *DAILY_COLUMNS, seen_by).join(anchors, anchor_keys, "left_semi")
    series = materialise(series.select("*", both))
    keys = [*anchor_keys, "served"]
    out = recursive_forecast(series, inputs, series.select(*keys).distinct(), model, features, keys, horizons)
    cases = out.groupBy(*anchor_keys, "horizon", "date").agg(
        F.max(F.when(F.col("served"), F.col("predicted_aqi"))).alias("served"),
        F.max(F.when(~F.col("served"), F.col("predicted_aqi"))).alias("perfect"),
    )
    index = current.select(KEY, "date", nan_to_null(F.col(LABEL)).alias("truth"))
    cases = (
        cases.join(index, [KEY, "date"])
        .join(index.select(KEY, F.col("date").alias("anchor"), F.col("truth").alias("unchanged")), anchor_keys)
        .dropna(subset=["served", "perfect", "truth", "unchanged"])
    )

    def mean_gap(a: str, b: str) -> Column:
        return F.avg(F.abs(F.col(a) - F.col(b)))

    return cases.groupBy(F.col("horizon").cast("int").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n"), mean_gap("served", "truth").alias("served_mae"),
        mean_gap("perfect", "truth").alias("perfect_mae"), mean_gap("unchanged", "truth").alias("persistence_mae"),
        mean_gap("served", "perfect").alias("mean_shift"),
    )
