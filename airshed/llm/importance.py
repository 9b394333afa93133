"""Importance resampling: draws the documents that look most like texts of a target distribution.

Words are counted in ``BUCKETS`` hashed buckets, over all documents and over all target texts. A bucket's gain
is the logarithm, in thousandths, of how much more common its words are in the target. A document's weight is
the mean gain of its words, looked up in one array of all gains; Gumbel noise that depends on its id and ``SEED``
alone turns the highest scores into a random draw by weight.

The scores are written once. The score of the last drawn document is then found by bisection: jobs count how
many documents reach a threshold, each narrowing the range, and further ones settle ties by ``doc_id``. So nothing
is sorted but the drawn rows, which are ranked in ranges over all tasks.

Words are runs of letters and digits, without regard to ASCII case; all characters beyond ASCII belong to
words. Null and empty texts have no words and weight 0. Documents of fewer than ``least_words`` words or without
an id are not drawn. Repeated rows are documents of their own; those with the same id share one noise. Other columns
are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm import text_bytes
from airshed.llm.sizing import written

BUCKETS = 10_000
SEED = 2024
#: Thresholds that one job counts against: it narrows the range to a sixteenth.
THRESHOLDS = 15
#: Longer words are hashed one at a time.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_GAPS = np.ones(256, bool)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _GAPS[_first : _last + 1] = False

#: CRC-32 of every byte, without the inversions at both ends.
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1).astype(np.uint32)


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte range, computed for all ranges side by side."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, LONG_WORD + 1), kind="stable")
    starts, lengths = starts[order], lengths[order]
    long = int(np.searchsorted(-lengths, -LONG_WORD))
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for at in range(LONG_WORD):
        some = slice(long, int(np.searchsorted(-lengths[long:], -at)) + long)
        if some.start == some.stop:
            break
        state[some] = _CRC[(state[some] ^ data[starts[some] + at]) & 255] ^ state[some] >> 8
    state = ~state
    state[:long] = [zlib.crc32(data[a : a + n]) for a, n in zip(starts[:long], lengths[:long])]
    out = np.empty_like(state)
    out[order] = state
    return out


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and each text's first word."""
    data = _LOWER[data]
    starts, ends, first = text_bytes.words(data, offsets, _GAPS)
    return _crc32(data, starts, ends) % BUCKETS, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, data, offsets in text_bytes.blocks(batch.column(0)):
            counts += np.bincount(_buckets(data, offsets)[0], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Number of words of column ``text`` in each bucket."""
    counts = texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():  # one row a bucket at most
        found[bucket] = n
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from the counts of both; each bucket counts one word more than it has."""
    s, t = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((b + 1) * s / ((a + 1) * t) for a, b in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighed(text: Column | str, gains: np.ndarray) -> Column:
    """Struct column of a text's ``n_features`` and ``weight``."""

    @F.arrow_udf("n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        found = np.zeros((2, len(texts)), np.int64)
        for row, data, offsets in text_bytes.blocks(texts):
            buckets, first = _buckets(data, offsets)
            sums, n = np.concatenate([[0], np.cumsum(gains[buckets])]), np.diff(first)
            found[:, row : row + len(n)] = n, (sums[first[1:]] - sums[first[:-1]]) // np.maximum(n, 1)
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["n_features", "weight"])

    return weigh(text)


def noise(doc_id: Column | str, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, from the id and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id) if isinstance(doc_id, str) else doc_id), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def reached_by(rows: DataFrame, value: Column, k: int) -> int:
    """The largest whole number that at least ``k`` of the rows reach with ``value``; there must be that many rows."""
    rows = rows.select(value.alias("value"))
    low, high = rows.agg(F.min("value"), F.max("value")).first()
    while low < high:
        step = max(1, -(-(high - low) // (THRESHOLDS + 1)))
        thresholds = range(low + step, high + 1, step)
        counts = rows.agg(*[F.count_if(F.col("value") >= F.lit(x)) for x in thresholds]).first()
        enough = [x for x, n in zip(thresholds, counts) if n >= k]
        low, high = max(enough, default=low), min([x - 1 for x in thresholds if x not in enough], default=high)
    return low


def _ranked(drawn: DataFrame, best_first: list[Column]) -> DataFrame:
    """The rows numbered from 1 in column ``rank``: ranges of them are sorted on their own."""
    ranges = written(drawn.repartitionByRange(*best_first).withColumn("range", F.spark_partition_id()), "drawn")
    sizes = sorted(ranges.groupBy("range").count().collect())  # one row a partition
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    offsets = drawn.sparkSession.createDataFrame([(r, b) for (r, _), b in zip(sizes, before)], "range int, before long")
    within = F.row_number().over(Window.partitionBy("range").orderBy(*best_first))
    return ranges.withColumn("within", within).join(F.broadcast(offsets), "range").withColumn("rank", F.expr("before + within"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = SEED) -> DataFrame:
    """All documents as ``(doc_id, n_features, weight, score, rank)``.

    ``rank`` numbers the drawn ``percent`` of the documents that can be drawn, highest score first; null for the others.
    """
    columns = ["doc_id", "n_features", "weight", "score"]
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = docs.select("doc_id", weighed("text", gains).alias("w")).select("doc_id", "w.*")
    scored = written(scored.withColumn("score", F.col("weight") + noise("doc_id", seed)), "importance")
    able = scored.filter((F.col("n_features") >= least_words) & F.col("doc_id").isNotNull())
    k = able.count() * percent // 100
    if not k:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    last = reached_by(able, F.col("score"), k)
    tied, above = able.filter(F.col("score") == last), able.filter(F.col("score") > last).count()
    # The bits of an id turned over: smaller ids are larger, without overflow.
    last_id = ~reached_by(tied, F.bitwise_not("doc_id"), k - above)
    drawn = (F.col("n_features") >= least_words) & F.col("doc_id").isNotNull() & (
        (F.col("score") > last) | (F.col("score") == last) & (F.col("doc_id") <= last_id)
    )
    ranked = _ranked(scored.filter(drawn), [F.desc("score"), F.asc("doc_id")])
    # Repeated rows can share the last place.
    ranked = ranked.select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
    return scored.filter(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked)
