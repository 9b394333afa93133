"""Benchmark items found inside documents by MinHash containment search.

An item counts as leaked into a document that contains at least ``CONTAINMENT`` of its distinct word
shingles. A short item is a tiny part of a long document, so their similarity says nothing; what the
search compares is a MinHash sketch of the item, its smallest shingle hashes, with all hashes of the document in
the same range. Items are partitioned by size, doubling from one partition to the next, and each partition has a
sketch and a bound of its own. Up to twice ``SKETCH`` shingles, half of an item's hashes are its sketch, and a contained
item cannot miss; beyond, ``SKETCH`` hashes are, so the share of a document's hashes that can match a
partition halves with every doubling. A quarter of a sketch must match; an item contained by 80 % misses that
once in millions of cases. Document hashes that no partition can match are dropped before the search.

Every candidate is then verified by the exact share of its shingles in the whole document. Only documents with
candidates take part in that: their marks are sent to the texts as long as they fit, not the texts to the marks.

Words are runs of letters and digits without regard to case. An item of fewer words than a shingle is one
shingle, found in a document of just these words. Empty items are never found, null texts are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.sizing import broadcast_if_small, written

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
SKETCH = 16
#: Documents with candidates that are sent to all texts; more meet them in a shuffle.
MOST_MARKS = 500_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _hashes(texts: DataFrame, words: int) -> DataFrame:
    """Adds ``hashes``: a long for each shingle of the text, repeats included."""
    mixed = " ^ ".join(f"shiftleft(get(marks, i + {k}), {k})" for k in range(words))
    whole = " ^ ".join(f"shiftleft(coalesce(get(marks, {k}), 0L), {k})" for k in range(words))
    marked = texts.withColumn("marks", F.transform(_words(F.col("text")), lambda word: F.xxhash64(word)))
    return marked.withColumn("hashes", F.expr(
        f"CASE WHEN size(marks) >= {words} THEN transform(sequence(0, size(marks) - {words}), i -> {mixed}) "
        f"WHEN size(marks) > 0 THEN array(xxhash64({whole}, size(marks))) ELSE array() END"
    )).drop("marks")


def _shingles(text: str, words: int, to: str, table: DataFrame) -> DataFrame:
    """Adds column ``to``: the distinct shingles of column ``text`` as strings."""
    return table.withColumn("_words", _words(F.col(text))).withColumn(to, F.array_distinct(F.expr(
        f"CASE WHEN size(_words) >= {words} THEN transform(sequence(1, size(_words) - {words - 1}), i -> array_join(slice(_words, i, {words}), ' ')) "
        "WHEN size(_words) > 0 THEN array(array_join(_words, ' ')) ELSE array() END"
    ))).drop("_words")


def sketched(items: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(item_id, partition, need, sketch)`` of all items; partition ``p`` holds items of ``2**p`` shingles or more.

    Items without words have an empty sketch and no partition. They are not filtered out, here or before an
    ``explode``: the optimizer would move the filter below the hashes and compute them anew for each one.
    """
    sizes = _hashes(items.select("item_id", "text"), words).select("item_id", F.array_sort(F.array_distinct("hashes")).alias("hashes"))
    sizes = sizes.withColumn("partition", F.floor(F.log2(F.size("hashes"))).cast("int"))
    sketch = F.slice("hashes", F.lit(1), F.least(F.lit(SKETCH), F.ceil(F.size("hashes") / 2).cast("int")))
    return sizes.select("item_id", "partition", F.ceil(F.size(sketch) / 4).alias("need"), sketch.alias("sketch"))


def partition_bounds(sketches: DataFrame) -> dict[int, int]:
    """The largest hash in the sketches of each partition."""
    found = sketches.groupBy("partition").agg(F.max(F.array_max("sketch"))).collect()  # a few dozen at most
    return {partition: bound for partition, bound in found if partition is not None}


def leaks(docs: DataFrame, items: DataFrame, words: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, mark, item_id, containment)`` for every document and item found in it; ``mark`` is a hash of id and text."""
    sketches = sketched(items, words)
    bounds = partition_bounds(sketches)
    index = broadcast_if_small(sketches.select("item_id", "need", F.explode_outer("sketch").alias("hash")))

    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), "text")
    hashed = _hashes(texts, words).select("mark", F.expr(f"filter(hashes, x -> x <= {max(bounds.values(), default=0)})").alias("hashes"))
    found = hashed.select("mark", F.explode_outer("hashes").alias("hash")).join(index, "hash")
    candidates = found.groupBy("mark", "item_id").agg(F.count("*").alias("hits"), F.first("need").alias("need"))
    candidates = candidates.filter("hits >= need").groupBy("mark").agg(F.collect_set("item_id").alias("item_ids"))
    candidates = broadcast_if_small(written(candidates, "leak-candidates"), MOST_MARKS)

    exact = broadcast_if_small(_shingles("text", words, "wanted", items.select("item_id", "text")).select("item_id", "wanted"), 100_000)
    pairs = _shingles("text", words, "present", texts.join(candidates, "mark"))
    pairs = pairs.select("doc_id", "mark", "present", F.explode_outer("item_ids").alias("item_id"))
    share = F.size(F.array_intersect("wanted", "present")) / F.size("wanted")
    return pairs.join(exact, "item_id").select("doc_id", "mark", "item_id", share.alias("containment")).filter(
        F.col("containment") >= containment
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """The input without documents in which an item was found."""
    found = leaks(docs, items, words, containment).select("mark").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("mark"))
    return rows.join(found, "mark", "left_anti").select("row.*")
