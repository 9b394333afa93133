"""Toxicity scores from class-conditional Kneser-Ney language models.

Two models, one of toxic and one of ordinary text, give every word a probability. Both subtract a
discount from their own counts and hand the freed mass to one backoff distribution that they share:
in how many texts of either class a word occurs. An expression that a class has hardly seen is thus
judged by the shared counts and tells the classes apart but little. A text's score compares its two
log-likelihoods, divided by its length; words about as likely in either class count as equally likely,
so that the small errors of thousands of ordinary words do not hide a few abusive ones.

Words are runs of letters without regard to ASCII case, counted in 2**22 hashed slots, so the tables
have a fixed size whatever the corpus. The counts cover every training row. Only the last step, which
turns the comparison into a probability, is fitted on at most ``calibration_rows`` training rows, each
measured by models that have not counted it.

Null and empty texts get the probability of a text about which nothing is known. Without training rows
of both classes every text scores 0. Other columns of the input are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm import logistic, text_bytes

SLOT_BITS = 22
#: A word of fewer training texts has no entry of its own.
LEAST_TEXTS = 3
#: A word tells the classes apart if it is e**3, about 20, times likelier as toxic text.
CLEAR = 3.0
CALIBRATION_ROWS = 50_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[ord("a") : ord("z") + 1] = False
_NO_LETTER[128:] = False


#: The models fitted at once, of all training rows and of either half: their two kinds of counts, and the texts behind them.
_MODELS = [((4, 5), "texts"), ((0, 1), "texts0 + texts1"), ((2, 3), "texts2 + texts3")]


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every word, and each text's first word."""
    data = _LOWER[data]
    starts, ends, first = text_bytes.words(data, offsets, _NO_LETTER)
    return (text_bytes.word_hashes(data, starts, ends) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(slot, kind, n, texts)`` of training rows ``(text, kind)``, summed within a block."""
    for batch in batches:
        kinds = batch.column("kind").to_numpy(zero_copy_only=False).astype(np.int64)
        for row, data, offsets in text_bytes.blocks(batch.column("text")):
            slots, first = _slots(data, offsets)
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            pairs, n = np.unique(slots * len(first) + text, return_counts=True)
            keys, at = np.unique(pairs // len(first) * 4 + kinds[row + pairs % len(first)], return_inverse=True)
            columns = keys // 4, keys % 4, np.bincount(at, n, len(keys)).astype(np.int64), np.bincount(at, minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["slot", "kind", "n", "texts"])


def comparison(kinds: tuple[int, int], totals: dict[int, np.ndarray], texts: str, all_texts: float) -> Column:
    """A slot's log-probability as toxic text less that as ordinary text, from its counts ``n<kind>``.

    ``totals``: by kind, all words, slots, slots counted once and twice. ``texts``: in how many texts the slot's words
    occur. Words that tell nothing clear compare as equal.
    """
    if not all(totals[kind][0] for kind in kinds):
        return F.lit(0.0)
    shared, logs = F.expr(texts) / all_texts, []
    for kind in kinds:
        words, slots, once, twice = map(float, totals[kind])
        discount = once / (once + 2 * twice) if once and twice else 0.5
        own = F.greatest(F.col(f"n{kind}") - discount, F.lit(0.0))
        logs.append(F.log((own + discount * slots * shared) / words))
    found = logs[1] - logs[0]
    return F.when((shared > 0) & (found >= CLEAR), found).otherwise(0.0)


def _measures(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """By text, on scales for a linear fit: the comparison divided by the text's length, and the whole."""
    out = np.zeros((len(texts), 2))
    for row, data, offsets in text_bytes.blocks(texts):
        slots, first = _slots(data, offsets)
        sums = np.zeros(len(slots) + 1)
        np.cumsum(table[slots], dtype=np.float64, out=sums[1:])
        total, length = sums[first[1:]] - sums[first[:-1]], np.maximum(np.diff(first), 1)
        out[row : row + len(length)] = np.column_stack([np.sqrt(total / length), np.log1p(total)])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """``table``: the comparison by slot; ``weights``: of the measures, for the probability."""

    table: np.ndarray
    weights: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Column of the probability that a text is toxic."""
        model = self

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(logistic.predict(model.weights, _measures(texts, model.table)))

        return score(text)


def fit(training: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> ToxicityModel:
    """Fit on rows ``(doc_id, text, toxic)``; rows whose label is null are left out."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    rows = training.filter("toxic is not null").select(
        "text", (F.col("toxic").cast("int") + 2 * part).alias("kind"), F.xxhash64("doc_id").alias("order")
    )
    counts = (
        rows.select("text", "kind").mapInArrow(_count, "slot long, kind long, n long, texts long")
        .groupBy("slot").agg(*[
            F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(name))), F.lit(0)).alias(f"{name}{kind}")
            for name in ("n", "texts") for kind in range(4)
        ])
        .withColumns({"n4": F.expr("n0 + n2"), "n5": F.expr("n1 + n3"), "texts": F.expr("texts0 + texts1 + texts2 + texts3")})
        .persist()
    )
    found = counts.agg(
        *[
            F.coalesce(F.sum(value.cast("long")), F.lit(0))
            for kind in range(6)
            for n in [F.col(f"n{kind}")]
            for value in (n, n > 0, n == 1, n == 2)
        ],
        *[F.coalesce(F.sum(F.expr(texts)), F.lit(0)) for _, texts in _MODELS],
    ).first()
    totals = dict(enumerate(np.array(found[:24]).reshape(6, 4)))
    # Slot numbers and values only, of slots that tell the classes apart.
    values = counts.filter(F.col("texts") >= LEAST_TEXTS).select("slot", *[
        comparison(kinds, totals, texts, all_texts).cast("float").alias(f"m{k}")
        for k, ((kinds, texts), all_texts) in enumerate(zip(_MODELS, found[24:]))
    ]).filter("m0 + m1 + m2 > 0").toArrow()
    counts.unpersist()
    tables = np.zeros((len(_MODELS), 1 << SLOT_BITS), np.float16)
    for k, table in enumerate(tables):
        table[values.column("slot").to_numpy()] = values.column(f"m{k}").to_numpy()
    whole, halves = tables[0], tables[1:]

    @F.arrow_udf("array<double>")
    def unseen(texts: pa.Array, kind: pa.Array) -> pa.Array:
        of = kind.to_numpy(zero_copy_only=False) // 2
        found = np.where((of == 0)[:, None], _measures(texts, halves[1]), _measures(texts, halves[0]))
        return pa.array(found.tolist(), pa.list_(pa.float64()))

    share = min(1.0, 1.2 * calibration_rows / max(rows.count(), 1))
    sample = rows.filter(F.pmod(F.xxhash64("order"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = sample.select("kind", unseen("text", "kind").alias("m")).limit(calibration_rows).toArrow()
    labels = sample.column("kind").to_numpy() % 2
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float16), np.array([0.0, 0.0, -1e9]))
    return ToxicityModel(whole, logistic.fit(np.array(sample.column("m").to_pylist()), labels))
