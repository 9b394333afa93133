"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. How likely it is bad depends on measures of the line (shares of
capitals, symbols, table bars and digits, repeated words, repeated lines, length), on those of the lines
before and after it, and on whether its neighbours are bad. Forward-backward gives each line's
probability; weighted by the lines' lengths they add up to the bad share of the document.

Only documents carry labels, so the field is trained on these: a good document has good lines only, a bad
one has at least one bad line. Training uses the whole texts of at most ``training_rows`` labelled rows, and takes
time by the longest of them; scoring takes every line of every text.

A null or empty text is one empty line. Without training rows of both labels every text scores 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm import logistic, text_bytes

TRAINING_ROWS = 6_000
STEPS = 200

_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "!?", "#$%&*+=~^@", "|\t", "0123456789"]
_CLASS = np.zeros((len(_KINDS), 256), bool)
for _row, _kind in zip(_CLASS, _KINDS):
    _row[list(_kind.encode())] = True
#: Measures of a line: shares of the kinds above, of words that repeat the word before; repeated line; short line.
MEASURES = len(_KINDS) + 3


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(measures, lengths, first)`` of all lines; every text has at least one. Measures cover both neighbours too."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A break that ends a text starts no line in the next one.
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    lengths = ends - starts
    share = np.maximum(lengths, 1)
    found = np.zeros((len(starts), MEASURES))
    for kind, row in enumerate(_CLASS):
        sums = np.append(0, np.cumsum(row[data], dtype=np.int64))
        found[:, kind] = (sums[ends] - sums[starts]) / share
    begins, stops, _ = text_bytes.words(data, offsets)
    words = text_bytes.word_hashes(data, begins, stops)
    same = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])[: len(words)]))
    a, b = np.searchsorted(begins, starts), np.searchsorted(begins, ends)
    found[:, -3] = (same[b] - same[a]) / np.maximum(b - a, 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.zeros(len(starts), np.uint64)
    some = lengths > 0
    whole[some] = text_bytes.word_hashes(data, starts[some], ends[some])
    order = np.lexsort([np.arange(len(whole)), whole, text])
    again = (whole[order][1:] == whole[order][:-1]) & (text[order][1:] == text[order][:-1]) & some[order][1:]
    found[order[1:][again], -2] = 1
    found[:, -1] = lengths < 30
    before, after = np.roll(found, 1, 0), np.roll(found, -1, 0)
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.concatenate([found, before, after], 1), lengths, first


def _marginals(emission: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bad, expected moves, log Z)``: each line's probability to be bad, and by text the moves between states.

    States are good 0 and bad 1; the path of good lines only has score 0. Texts run side by side, line by line.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    local = np.exp(np.column_stack([np.zeros(len(emission)), np.clip(emission, -30, 30)]))
    step = np.exp(moves)
    forward, scale, backward = np.zeros_like(local), np.ones(len(local)), np.ones_like(local)
    longest = int(count[0]) if len(count) else 0
    alive = np.searchsorted(-count, -np.arange(longest), "left")
    for t in range(longest):
        at = begin[: alive[t]] + t
        value = local[at] * (forward[at - 1] @ step if t else 1)
        scale[at] = value.sum(1)
        forward[at] = value / scale[at][:, None]
    pairs = np.zeros((len(first) - 1, 2, 2))
    for t in range(longest - 2, -1, -1):
        at = begin[: alive[t + 1]] + t
        coming = local[at + 1] * backward[at + 1] / scale[at + 1][:, None]
        pairs[order[: alive[t + 1]]] += forward[at][:, :, None] * step * coming[:, None, :]
        backward[at] = coming @ step.T
    return (forward * backward)[:, 1], pairs, np.add.reduceat(np.log(scale), first[:-1]) if len(count) else np.zeros(0)


def _train(measures: np.ndarray, first: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the measures (the constant last) and of the moves, by gradient ascent on the documents' labels."""
    x = np.column_stack([measures, np.ones(len(measures))])
    weights, moves = np.zeros(x.shape[1]), np.zeros((2, 2))
    weights[-1] = -3.0
    text = np.repeat(np.arange(len(good)), np.diff(first))
    size = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    mean, spread = 0.0, 0.0
    for turn in range(1, STEPS + 1):
        bad, pairs, total = _marginals(x @ weights, moves, first)
        # log P(all lines good) is -log Z for a good text; a bad one has log(1 - 1/Z).
        push = np.where(good, -1.0, 1 / np.maximum(np.expm1(np.minimum(total, 50)), 1e-3)) * size
        slope = np.concatenate([x.T @ (bad * push[text]), (pairs * push[:, None, None]).sum(0).ravel()])
        slope -= 1e-4 * np.concatenate([weights, moves.ravel()])
        slope[len(weights)] = 0
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        weights += move[: len(weights)]
        moves += move[len(weights) :].reshape(2, 2)
    return weights, moves


def _bad_share(measures: np.ndarray, lengths: np.ndarray, first: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """By text, on scales for a linear fit: the bad share of its length, and its bad length."""
    bad, _, _ = _marginals(measures @ weights[:-1] + weights[-1], moves, first)
    lengths = lengths + 1
    worse, whole = np.add.reduceat(bad * lengths, first[:-1]), np.add.reduceat(lengths, first[:-1])
    return np.column_stack([np.sqrt(worse / whole), np.log1p(worse)])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the field's measures and moves, and of its verdict for the probability."""

    weights: np.ndarray
    moves: np.ndarray
    verdict: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Column of the probability that a text is good."""
        model = self

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            parts = [
                logistic.predict(model.verdict, _bad_share(*_lines(data, offsets), model.weights, model.moves))
                for _, data, offsets in text_bytes.blocks(texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *parts]))

        return score(text)


def fit(training: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on rows ``(doc_id, text, quality)``: those of the smallest id hashes, up to ``training_rows``."""
    rows = training.filter("quality is not null")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    share = min(1.0, 1.2 * training_rows / max(rows.count(), 1))
    rows = rows.filter(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000)).select("text", "quality").limit(training_rows)

    @F.arrow_udf("struct<measures:array<float>,lengths:array<int>>")
    def measured(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in text_bytes.blocks(texts):
            measures, lengths, first = _lines(data, offsets)
            found += [
                {"measures": measures[a:b].ravel().astype(np.float32), "lengths": lengths[a:b].astype(np.int32)}
                for a, b in zip(first[:-1], first[1:])
            ]
        return pa.array(found, pa.struct([("measures", pa.list_(pa.float32())), ("lengths", pa.list_(pa.int32()))]))

    sample = rows.select("quality", measured("text").alias("m")).select("quality", "m.*").toArrow().combine_chunks()
    good = sample.column("quality").to_numpy() > 0
    if not 0 < good.sum() < len(good):
        return QualityModel(np.zeros(3 * MEASURES + 1), np.zeros((2, 2)), np.array([0.0, 0.0, -1e9]))
    lengths = sample.column("lengths").combine_chunks()
    first = np.append(0, np.cumsum(lengths.value_lengths().to_numpy()))
    measures = sample.column("measures").combine_chunks().flatten().to_numpy().reshape(-1, 3 * MEASURES).astype(float)
    weights, moves = _train(measures, first, good)
    verdict = logistic.fit(_bad_share(measures, lengths.flatten().to_numpy(), first, weights, moves), good)
    return QualityModel(weights, moves, verdict)
