"""Exact deduplication that shuffles only rows which may have a copy.

Pass one hashes every text into cells of a Bloom filter and keeps the cells hit twice or more, as
bitmaps of fixed total size. Pass two looks every text up: unless all its cells were hit twice, it has
no copy and passes straight through. Only the others are grouped, by SHA-256 of the text.

Of equal texts, the row with the largest ``doc_id`` stays; among repeated rows of that id, one of them.
A null text equals an empty one, a null id is smaller than any other. Columns of the input keep their
names and values, whatever those are; the verdict comes as one struct column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the filter: 16 MB for each task, and few false alarms up to about 30 million texts. With more
#: texts more rows are grouped for nothing, but the result stays the same.
FILTER_BITS = 1 << 27
_HASHES = 2


def _cells(text: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(text, F.lit(k)), F.lit(bits)) + 1 for k in range(_HASHES)]


def _repeated_cells(texts: DataFrame, bits: int) -> DataFrame:
    """Bitmaps ``(bucket, bits)`` of the cells that two or more rows hit; at most ``bits / 8`` bytes in all."""
    cells = texts.select(F.explode(F.array_distinct(F.array(*_cells(F.col("text"), bits)))).alias("cell"))
    again = cells.groupBy("cell").count().filter("count > 1")
    return again.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )


def _hit(bitmap: Column, cell: Column) -> Column:
    place = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bitmap, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0, F.lit(False))


def mark_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """All rows as ``(row, copies)``: the input row, and ``(keep_id, group_size, kept, text_sha256)``."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bitmaps = _repeated_cells(rows, filter_bits)
    suspects = rows.withColumn("suspect", F.lit(True))
    for cell in _cells(F.col("text"), filter_bits):
        suspects = (
            suspects.withColumn("cell", cell)
            .join(F.broadcast(bitmaps), F.bitmap_bucket_number("cell") == F.col("bucket"), "left")
            .withColumn("suspect", F.col("suspect") & _hit(F.col("bits"), F.col("cell")))
            .drop("cell", "bucket", "bits")
        )
    suspects = suspects.select("row", "doc_id", F.sha2("text", 256).alias("digest"), "suspect")
    alone = suspects.filter(~F.col("suspect"))
    grouped = suspects.filter("suspect")
    repeats = Window.partitionBy("digest", "doc_id").orderBy(F.lit(0))
    groups = grouped.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = grouped.withColumn("turn", F.row_number().over(repeats)).join(groups, "digest")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("turn") == 1)

    def marked(of: DataFrame, keep_id: Column, size: Column, kept: Column) -> DataFrame:
        verdict = F.struct(keep_id.alias("keep_id"), size.alias("group_size"), kept.alias("kept"), F.col("digest").alias("text_sha256"))
        return of.select("row", verdict.alias("copies"))

    return marked(alone, F.col("doc_id"), F.lit(1).cast("long"), F.lit(True)).unionAll(
        marked(grouped, F.col("keep_id"), F.col("group_size"), kept)
    )


def drop_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The input without rows whose text another row keeps."""
    return mark_copies(docs, filter_bits).filter("copies.kept").select("row.*")
