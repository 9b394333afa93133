"""Asking a readings provider for ranges of history.

A provider is any function from a table of requests ``(feed, station_id, latitude, longitude, range_start,
range_end)`` to the response rows that they got, in the form in which responses land. ``live_provider`` makes one
from a function that performs a single request; ``RecordedProvider`` answers from responses that landed earlier.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import SECONDS_PER_DAY
from airshed.schema import KEY
from airshed.sources import payloads

Provider = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = (
    "feed STRING, response_id BIGINT, station_id BIGINT, kind STRING, range_start BIGINT, range_end BIGINT, "
    "fetched_at TIMESTAMP, http_status INT, body STRING"
)


def live_provider(fetch: Callable[[str, float, float, int, int], tuple[int, str | None]], requests_at_once: int = 8) -> Provider:
    """A provider that performs each request with ``fetch(feed, latitude, longitude, start, end) -> (status, body)``.

    Requests run in ``requests_at_once`` tasks, which is how a provider's rate limit is kept. A failed task is
    tried again by Spark, so ``fetch`` should raise only where asking again can help.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                status, body = fetch(r["feed"], r["latitude"], r["longitude"], r["range_start"], r["range_end"])
                fetched = _dt.datetime.now(_dt.timezone.utc)
                row = {**{k: r[k] for k in ("feed", "response_id", KEY, "range_start", "range_end")}, "kind": "history",
                       "fetched_at": fetched, "http_status": status, "body": body}
                yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([
        ("feed", pa.string()), ("response_id", pa.int64()), (KEY, pa.int64()), ("kind", pa.string()),
        ("range_start", pa.int64()), ("range_end", pa.int64()), ("fetched_at", pa.timestamp("us", "UTC")),
        ("http_status", pa.int32()), ("body", pa.string()),
    ])

    def provider(requests: DataFrame) -> DataFrame:
        spread = requests.repartition(requests_at_once)
        numbered = spread.withColumn("response_id", F.xxhash64("feed", KEY, "range_start"))
        # Kept in the shared checkpoint folder, so that no later step asks again.
        return numbered.mapInArrow(ask, RESPONSE_SCHEMA).checkpoint()

    return provider


class RecordedProvider:
    """Answers requests from landed history responses of the same feed and station, whatever range those were for."""

    def __init__(self, weather_responses: DataFrame, pollution_responses: DataFrame):
        self.responses = weather_responses.withColumn("feed", F.lit("weather")).unionByName(
            pollution_responses.withColumn("feed", F.lit("pollution"))
        )

    def __call__(self, requests: DataFrame) -> DataFrame:
        asked = requests.select("feed", KEY).distinct()
        return self.responses.filter("kind = 'history'").join(asked, ["feed", KEY], "left_semi")


def _days(start, end):
    return F.explode(F.sequence(F.floor(start / SECONDS_PER_DAY), F.floor(end / SECONDS_PER_DAY)))


def obtain(requests: DataFrame, provider: Provider) -> DataFrame:
    """The readings that the requests obtain, one per feed, station and second.

    Only usable responses count, and of those only entries inside a requested range. Of several entries for a second
    the one of the response fetched last wins, then the highest ``response_id``, then the later entry. Requests and
    readings meet by UTC day, so a long range is spread over its days.
    """
    responses = provider(requests)
    ranges = requests.select("feed", KEY, "range_start", "range_end", _days(F.col("range_start"), F.col("range_end")).alias("day"))
    found = None
    for feed in (payloads.WEATHER, payloads.POLLUTION):
        usable = payloads.validated(responses.filter(F.col("feed") == feed.name), feed).filter(F.col("reason").isNull())
        entries = payloads.readings(usable, feed, ["response_id", KEY, "fetched_at"], "position")
        inside = (
            entries.withColumn("day", F.floor(F.col("dt") / SECONDS_PER_DAY))
            .join(ranges.filter(F.col("feed") == feed.name).drop("feed"), [KEY, "day"])
            .filter(F.col("dt").between(F.col("range_start"), F.col("range_end")))
        )
        kept = F.struct(*feed.measures, "response_id", F.col("fetched_at").alias("ingested_at"))
        newest = inside.groupBy(KEY, "dt").agg(F.max_by(kept, F.struct("fetched_at", "response_id", "position")).alias("r"))
        rows = newest.select(F.lit(feed.name).alias("feed"), KEY, "dt", "r.*")
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found
