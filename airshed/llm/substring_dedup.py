"""Removal of passages that an earlier document already contains, by super-k-mers.

A window is ``WINDOW`` consecutive words. The smallest hash among a window's short word runs is its
minimiser; equal windows have equal minimisers, and consecutive windows mostly share one. Such a run of
windows travels as one packed string to the bucket of its minimiser, rather than each window on its own.

1. Minimisers that occur under one ``doc_id`` only are settled first: nothing in them repeats. A bitmap of fixed
   size marks the others, so texts need not be shuffled to learn which of their windows travel.
2. For the others, equal packed strings are merged, and where a bucket still holds different strings,
   their windows are sorted to find the smallest ``doc_id`` of each.
3. Every word under a window that a smaller ``doc_id`` has as well is removed.

Words are runs without ASCII white space, unchanged. Windows are judged on the input. Null texts have no
words. A row with a null id keeps its words and takes none from others. Rows that share an id are one
document's parts: they take nothing from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.llm import text_bytes
from airshed.llm.sizing import written

WINDOW = 50
#: Words of the runs among which the minimiser is sought.
RUN = 8
#: Bits of the bitmap of shared minimisers, a power of two: 16 MB for each task. Of two minimisers with the same bit,
#: one may travel for nothing; the result stays the same.
FILTER_BITS = 1 << 27
_BUCKET_BYTES = 4096


def _minimisers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int, run: int) -> np.ndarray:
    """Minimiser of the window that begins at each word; those across two texts have no meaning."""
    words = text_bytes.word_hashes(data, starts, ends)
    count = len(words) - run + 1
    runs = np.zeros(max(count, 0), np.uint64)
    for at in range(run if count > 0 else 0):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[at : at + count]
    least, reach, wanted = text_bytes.mixed(runs), 1, window - run + 1
    while reach < wanted and len(least):
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least.view(np.int64)


def _runs_of_windows(texts: pa.Array, window: int, run: int) -> Iterator[tuple]:
    """``(row, minimiser, first word, windows, packed words)`` columns of each block of texts."""
    for row, data, offsets in text_bytes.blocks(texts):
        starts, ends, first = text_bytes.words(data, offsets)
        least = _minimisers(data, starts, ends, window, run)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        at = np.arange(len(least))
        at = at[at + window <= first[text[at] + 1]] if len(at) else at
        new = np.ones(len(at), bool)
        new[1:] = (least[at[1:]] != least[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
        begin = np.flatnonzero(new)
        windows = np.diff(np.append(begin, len(at)))
        begin = at[begin]
        yield row + text[begin], least[begin], begin - first[text[begin]], windows, (data, starts, ends, begin)


def _packed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begin: int, count: int) -> bytes:
    return b" ".join(data[starts[begin] : ends[begin + count - 1]].tobytes().split())


def _list_minimisers(window: int, run: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, least, *_ in _runs_of_windows(batch.column("text"), window, run):
                pairs = np.unique(np.rec.fromarrays([ids[row], least], names="id,least"))
                yield pa.RecordBatch.from_arrays([pa.array(pairs.id.copy()), pa.array(pairs.least.copy())], ["id", "minimiser"])

    return listed


def _shared_minimisers(listed: DataFrame, bits: int) -> np.ndarray:
    """Bitmap, ``bits / 8`` bytes whatever the corpus, of the minimisers in ``listed`` that have more than one id."""
    shared = listed.groupBy("minimiser").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    cell = F.pmod("minimiser", F.lit(bits)) + 1
    buckets = shared.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")
    )
    found = np.zeros((max(bits // 8 // _BUCKET_BYTES, 1), _BUCKET_BYTES), np.uint8)
    for bucket in buckets.toLocalIterator():
        found[bucket["bucket"] - 1] = np.frombuffer(bucket["bits"], np.uint8)
    return found.ravel()


def _pack_shared(window: int, run: int, bits: int, shared: Broadcast):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "part", "minimiser", "start", "windows", "packed"]
        for batch in batches:
            ids, part = batch.column("id").to_numpy(), batch.column("part").to_numpy()
            for row, least, start, windows, (data, starts, ends, begin) in _runs_of_windows(batch.column("text"), window, run):
                cell = least & (bits - 1)
                wanted = (shared.value[cell >> 3] >> (cell & 7) & 1).astype(bool)
                row, least, start, windows, begin = (x[wanted] for x in (row, least, start, windows, begin))
                text = [_packed(data, starts, ends, a, n + window - 1) for a, n in zip(begin.tolist(), windows.tolist())]
                columns = ids[row], part[row], least, start.astype(np.int32), windows.astype(np.int32)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(text, pa.binary()).cast(pa.string())], names)

    return packed


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))
def _without(texts: pa.Array, starts: pa.Array, window: pa.Array) -> pa.Array:
    """Each text without the words under the windows that begin at ``starts``."""
    kept, total, removed = [], [], []
    for text, begins, width in zip(texts, starts, window):
        words = (text.as_py() or "").encode().split()
        total.append(len(words))
        if begins.is_valid and len(begins):
            change = np.zeros(len(words) + 1, np.int64)
            at = np.unique(begins.values.to_numpy())
            change[at] += 1
            change[at + width.as_py()] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
        removed.append(total[-1] - len(words))
        kept.append(b" ".join(words))
    columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def repeated_windows(texts: DataFrame, window: int = WINDOW, run: int = RUN, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(id, part, starts)``: windows of ``texts (id, part, text)``, by first word, that a smaller id has too."""
    known = texts.filter("id is not null")
    listed = known.select("id", "text").mapInArrow(_list_minimisers(window, run), "id long, minimiser long")
    shared = texts.sparkSession.sparkContext.broadcast(_shared_minimisers(listed, filter_bits))
    runs = written(known.select("id", "part", "text").mapInArrow(
        _pack_shared(window, run, filter_bits, shared), "id long, part long, minimiser long, start int, windows int, packed string"
    ).withColumn("digest", F.unhex(F.md5("packed"))), "windows")
    strings = runs.groupBy("minimiser", "digest").agg(
        F.min("id").alias("least"), F.first("windows").alias("windows"), F.first("packed").alias("packed")
    ).withColumn("strings", F.count("*").over(Window.partitionBy("minimiser")))
    # A bucket of one string needs no look at its windows: one row stands for all of them.
    content = F.expr(
        f"CASE WHEN strings > 1 THEN transform(sequence(0, windows - 1), i -> unhex(md5(array_join(slice(words, i + 1, {window}), ' ')))) "
        "ELSE array(digest) END"
    )
    each = strings.withColumn("words", F.split("packed", " ")).select(
        "minimiser", "digest", "least", "windows", "strings", F.posexplode_outer(content).alias("at", "content")
    )
    # Both groupings lie within a bucket, so the rows stay where they are.
    owner = F.min("least").over(Window.partitionBy("minimiser", "content"))
    owners = F.expr("transform(array_sort(collect_list(struct(at, owner))), x -> x.owner)")
    owned = each.withColumn("owner", owner).groupBy("minimiser", "digest").agg(
        owners.alias("owners"), F.first("windows").alias("n"), F.first("strings").alias("strings")
    ).select("minimiser", "digest", F.expr("CASE WHEN strings > 1 THEN owners ELSE array_repeat(owners[0], n) END").alias("owners"))
    found = runs.drop("packed").join(owned, ["minimiser", "digest"]).select(
        "id", "part", F.expr("transform(filter(sequence(0, windows - 1), i -> owners[i] < id), i -> start + i)").alias("starts")
    )
    return found.filter("size(starts) > 0").groupBy("id", "part").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """All rows as ``(row, deduplicated)``: the input row, and ``(text, n_words, n_removed)``.

    The new text holds the kept words joined by single spaces.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("part"), "text")
    repeated = repeated_windows(rows.select("id", "part", "text"), window, run)
    return rows.join(repeated, ["id", "part"], "left").select("row", _without("text", "starts", F.lit(window)).alias("deduplicated"))
