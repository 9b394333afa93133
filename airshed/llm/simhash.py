"""Near-duplicate texts by SimHash fingerprints, found with Golay codes.

Each text gets a 64-bit fingerprint of its word shingles; texts whose fingerprints differ in at most
four bits are linked, and linked texts form groups.

Search: four wrong bits leave at least one of five blocks of the fingerprint untouched, and at least
one of two 23-bit segments of the rest with two errors at most. The binary Golay code covers every
23-bit word within three errors, so two words within two errors of each other share a codeword within
four errors of both. A word has one to six such codewords. Each (block, nearby codeword) is a key;
fingerprints that share a key are compared, and only pairs within four bits are linked.

A key that more than ``CROWD`` fingerprints share is not compared pair by pair. Its fingerprints are
spread to all words within two bits of them instead: two fingerprints within four bits meet in such
a word, all that meet there are within four bits, and a link of each with the smallest joins them. That
takes work in proportion to the fingerprints, and no link is lost.

Words are runs without ASCII white space, A-Z in lower case. A text of fewer words than a shingle has one
shingle of them all; without words its fingerprint is 0. Null texts are empty. Equal fingerprints are
searched once, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.llm import text_bytes
from airshed.llm.components import smallest_reachable

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
CROWD = 128

#: The generator polynomial of the binary Golay code of length 23.
_GENERATOR = 0b101011100011
_BLOCKS = (13, 13, 13, 13, 12)


def _fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    found = np.zeros(len(texts), np.uint64)
    for row, data, offsets in text_bytes.blocks(texts):
        for at, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()), row):
            # For bytes, lower() and split() know ASCII letters and white space only.
            split = data[a:b].tobytes().lower().split()
            if split:
                found[at] = _majority(_shingle_hashes(split, words))
    return found


def _shingle_hashes(split: list[bytes], words: int) -> np.ndarray:
    joined, hashed = b" ".join(split), xxhash.xxh64_intdigest
    ends = list(accumulate(map(len, split), lambda end, length: end + 1 + length))
    begins = [0, *[end + 1 for end in ends[:-words]]]
    return np.array([hashed(joined[i:j], SEED) for i, j in zip(begins, ends[min(words, len(ends)) - 1 :])], "<u8")


def _majority(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in over half of the values."""
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(0, dtype=np.uint32)
    return np.packbits(count * 2 > len(hashes), bitorder="little").view("<u8")[0]


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """The 64 bits of a text's fingerprint as a long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(_fingerprints(texts, words).view(np.int64))

    return simhash(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator; 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << (bit - 11), 0)
    return words


@cache
def _corrections() -> np.ndarray:
    """By syndrome, the error patterns of up to four bits that lead to a codeword: one, or six; -1 fills the row."""
    patterns = np.zeros(1, np.int64)
    for _ in range(4):
        patterns = np.unique(np.concatenate([patterns, (patterns[:, None] | 1 << np.arange(23)).ravel()]))
    weights = np.array([int(p).bit_count() for p in patterns])
    syndromes = _syndromes(patterns)
    order = np.lexsort([weights, syndromes])
    patterns, syndromes = patterns[order], syndromes[order]
    table = np.full((1 << 11, 6), -1, np.int64)
    table[syndromes, np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)] = patterns
    return table


def _keys(prints: np.ndarray) -> np.ndarray:
    """Search keys of each fingerprint, a row each; -1 where it has fewer."""
    prints = prints.astype(np.uint64)
    found, low = [], 0
    for number, size in enumerate(_BLOCKS):
        block = (prints >> np.uint64(low) & np.uint64((1 << size) - 1)).astype(np.int64)
        below = prints & np.uint64((1 << low) - 1)
        above = prints >> np.uint64(low + size) if low + size < 64 else np.zeros_like(prints)
        rest = above << np.uint64(low) | below
        for segment in (0, 1):
            word = (rest >> np.uint64(23 * segment) & np.uint64((1 << 23) - 1)).astype(np.int64)
            errors = _corrections()[_syndromes(word)]
            codeword = (word[:, None] ^ errors) >> 11
            key = ((number * 2 + segment) << 13 | block)[:, None] << 12 | codeword
            found.append(np.where(errors >= 0, key, -1))
        low += size
    return np.concatenate(found, 1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _search_keys(prints: pa.Array) -> pa.Array:
    keys = _keys(prints.to_numpy(zero_copy_only=False).view(np.uint64))
    real = keys >= 0
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(real.sum(1))).astype(np.int32), pa.array(keys[real]))


@cache
def _two_flips() -> np.ndarray:
    one = np.uint64(1) << np.arange(64, dtype=np.uint64)
    return np.unique(np.append(one[:, None] ^ one, one))


def _nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(fp, word)``: all words within two bits of each fingerprint."""
    for batch in batches:
        prints = batch.column("fp").to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 256):
            some = prints[at : at + 256]
            words = some.view(np.uint64)[:, None] ^ _two_flips()
            columns = np.repeat(some, words.shape[1]), words.ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["fp", "word"])


def links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``(fp)`` that connect all pairs within ``MOST_BITS`` bits."""
    keyed = prints.select("fp", F.explode(_search_keys("fp")).alias("key"))
    counted = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = keyed.join(counted, "key")
    members = shared.filter(F.col("n") <= crowd).groupBy("key").agg(F.collect_list("fp").alias("fps"))
    close = F.expr(
        f"flatten(transform(fps, a -> transform(filter(fps, b -> b > a and bit_count(a ^ b) <= {MOST_BITS}), b -> struct(a, b))))"
    )
    pairs = members.select(F.explode(close).alias("link")).select("link.a", "link.b")
    crowded = shared.filter(F.col("n") > crowd).select("fp").distinct()
    met = crowded.mapInArrow(_nearby, "fp long, word long").groupBy("word").agg(
        F.min("fp").alias("a"), F.collect_list("fp").alias("fps")  # at most as many as there are words within two bits
    )
    return pairs.unionAll(met.filter("size(fps) > 1").select("a", F.explode("fps").alias("b")).filter("a <> b")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, crowd: int = CROWD) -> DataFrame:
    """All rows as ``(row, fp, component_id)``: the smallest ``doc_id`` of the row's group.

    A null id is smaller than none: a group has a null ``component_id`` only if all its ids are null.
    """
    rows = docs.select(F.struct("*").alias("row"), fingerprint("text", words).alias("fp"))
    prints = rows.groupBy("fp").agg(F.min("row.doc_id").alias("least")).checkpoint()
    roots = smallest_reachable(links(prints.select("fp"), crowd))
    classes = prints.join(roots, prints.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    groups = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    known = classes.join(groups, "root").select("fp", "component_id")
    # Every row has a match. An inner join would first filter for non-null fingerprints and compute each a second time.
    return rows.join(known, "fp", "left").select("row", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group: that of the smallest id, or one of them where rows repeat."""
    found = near_duplicates(docs, words)
    first = found.filter(F.col("row.doc_id").eqNullSafe(F.col("component_id")))
    # Only rows of the same id and group are left to choose from.
    turn = F.row_number().over(Window.partitionBy("component_id", "fp").orderBy("fp"))
    return first.withColumn("turn", turn).filter("turn = 1").select("row.*")
