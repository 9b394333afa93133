"""Shards of equal row counts that keep similar metadata together, along a Hilbert curve.

Several metadata dimensions are quantised to a few levels each. A Hilbert curve visits all combinations
so that neighbours on it differ in one dimension by one level. Rows are ordered by their place on the
curve and the order is cut into runs of equal length: each shard then spans narrow ranges of every
dimension, and a reader that filters on any of them can skip most files.

Row numbers come from counts of small groups, (place on the curve, hash of the row), so no task sorts
more than one such group and a place that holds a third of all rows is spread over ``SPREAD`` tasks.
Null metadata is the lowest level. Repeated rows take places of their own. An empty table gives none.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVEL_BITS = 4
SPREAD = 64
#: Tasks over which rows that are alike are spread.
SPLIT = 4
#: Places on the curve; with ``SPREAD`` it bounds the table of counts that every task gets.
MOST_PLACES = 1 << 12


def hilbert_index(levels: tuple[int, ...], bits: int) -> int:
    """Place of a cell on the Hilbert curve through ``2**bits`` levels of each dimension."""
    axes, last = list(levels), len(levels) - 1
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, _ in enumerate(axes):
            if axes[i] >> bit & 1:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ axes[i]) & low
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(last):
        axes[i + 1] ^= axes[i]
    turn = 0
    for bit in range(bits - 1, 0, -1):
        if axes[last] >> bit & 1:
            turn ^= (1 << bit) - 1
    place = 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turn) >> bit & 1
    return place


def category_level(value: Column, bits: int = LEVEL_BITS) -> Column:
    """Level of a category: equal values share it, and values spread over all levels."""
    return F.when(value.isNull(), 0).otherwise(F.pmod(F.xxhash64(value), F.lit(1 << bits))).cast("int")


def magnitude_level(value: Column, lowest: int = 4, bits: int = LEVEL_BITS) -> Column:
    """Level of a size: one for each doubling from ``2**lowest`` on, ends included in the first and last."""
    doublings = F.floor(F.log2(F.greatest(F.coalesce(value, F.lit(1)), F.lit(1)))) - lowest
    return F.greatest(F.lit(0), F.least(F.lit((1 << bits) - 1), doublings)).cast("int")


def assign_shards(
    rows: DataFrame, levels: list[Column], shards: int, bits: int = LEVEL_BITS, alike: Column | None = None
) -> DataFrame:
    """All rows as ``(row, shard, slot)``: shards 0 to ``shards - 1``, whose sizes differ by one at most.

    ``levels``: an integer column of 0 to ``2**bits - 1`` for each dimension. ``slot`` counts a shard's rows from 0.
    Rows of one place that are equal in ``alike`` stay together, but where the equal sizes of the shards part them.
    """
    if 1 << bits * len(levels) > MOST_PLACES:
        raise ValueError(f"{len(levels)} dimensions of {1 << bits} levels are more than {MOST_PLACES} places")
    curve = ",".join(str(hilbert_index(cell, bits)) for cell in product(range(1 << bits), repeat=len(levels)))
    cell = F.lit(0)
    for level in levels:
        cell = cell * (1 << bits) + level
    placed = rows.select(
        F.struct("*").alias("row"),
        F.get(F.split(F.lit(curve), ",").cast("array<int>"), cell).alias("place"),
        F.xxhash64(F.struct("*")).alias("mark"),
        F.lit(0).alias("group") if alike is None else F.xxhash64(alike).alias("group"),
    )
    # Rows that are alike share a run of parts, several so that no task gets all rows of one text.
    runs = 1 if alike is None else SPREAD // SPLIT
    placed = placed.withColumn("part", F.pmod("group", F.lit(runs)) * (SPREAD // runs) + F.pmod("mark", F.lit(SPREAD // runs)))
    counts = placed.groupBy("place", "part").agg(F.count("*").alias("n"))
    places = counts.groupBy("place").agg(F.sum("n").alias("n"))
    whole = Window.orderBy("place")  # at most MOST_PLACES rows
    places = places.select(
        "place", (F.sum("n").over(whole) - F.col("n")).alias("earlier"), F.sum("n").over(Window.partitionBy()).alias("total")
    )
    within = Window.partitionBy("place").orderBy("part")
    offsets = counts.withColumn("inside", F.sum("n").over(within) - F.col("n")).join(F.broadcast(places), "place").select(
        "place", "part", (F.col("earlier") + F.col("inside")).alias("offset"), "total"
    )
    order = Window.partitionBy("place", "part").orderBy("group", "mark")
    ranked = placed.withColumn("rank", F.row_number().over(order)).join(F.broadcast(offsets), ["place", "part"]).select(
        "row", (F.col("offset") + F.col("rank") - 1).alias("rank"), "total"
    )
    shard = F.expr(f"rank * {shards} div total")
    first = F.expr(f"((rank * {shards} div total) * total + {shards - 1}) div {shards}")
    return ranked.select("row", shard.cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of ``assign_shards`` as Parquet, a folder for each shard, in the order of the curve."""
    sharded.select("row.*", "shard", "slot").repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
