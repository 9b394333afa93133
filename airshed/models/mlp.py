"""Fully connected ReLU network regressor trained with Adam on Spark.

The training rows are packed into few partitions as NumPy blocks. Up to
``ROWS_PER_TASK`` rows one task works through a pass faster than Spark starts
a job, so such a fit is a single job. More rows are spread and cached: each
pass is then a job in which every partition sums the squared-loss gradient of
its blocks, and the driver takes the Adam step. Weights travel to the tasks
with each job; their size is fixed by the layer sizes, not by the data.
Inputs are used unscaled.

Defaults mirror a common library regressor: hidden layers 128, 64, 32, Adam
with learning rate 0.001, L2 penalty 0.0001, Glorot-uniform initialisation
from seed 42, at most 500 passes, stopping after 10 passes without a training
loss improvement of 1e-4.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.models.regressors import ROWS_PER_TASK, packed
from airshed.schema import LABEL, MODEL_FEATURES

ROWS_AT_ONCE = 250
SUMS_AT_ONCE = 6


@dataclass
class MLPSpec:
    hidden: tuple[int, ...] = (128, 64, 32)
    learning_rate: float = 0.001
    alpha: float = 0.0001
    max_passes: int = 500
    tol: float = 1e-4
    patience: int = 10
    seed: int = 42
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8


def init_params(sizes: list[int], seed: int) -> list[np.ndarray]:
    rng = np.random.RandomState(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-bound, bound, (fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, fan_out))
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        z = h @ params[2 * i] + params[2 * i + 1]
        h = np.maximum(z, 0.0) if i < n_layers - 1 else z
        acts.append(h)
    return h[:, 0], acts


def gradient_sums(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Sum over rows of 0.5 * (p - y)^2 and its gradient."""
    pred, acts = forward(params, x)
    delta = (pred - y)[:, None]
    loss = 0.5 * float(np.sum((pred - y) ** 2))
    grads = [None] * len(params)
    n_layers = len(params) // 2
    for i in reversed(range(n_layers)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ params[2 * i].T) * (acts[i] > 0)
    return loss, grads


def _flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _unflatten(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, i = [], 0
    for a in like:
        out.append(flat[i:i + a.size].reshape(a.shape))
        i += a.size
    return out


class MLPModel:
    """A fitted network; ``transform`` scores a DataFrame on the executors."""

    def __init__(self, params: list[np.ndarray], features: list[str], passes: int):
        self.params = params
        self.features = list(features)
        self.passes = passes

    def transform(self, df: DataFrame) -> DataFrame:
        params = self.params
        feats = self.features
        out_schema = T.StructType(list(df.schema.fields) + [T.StructField("prediction", T.DoubleType(), True)])

        def score(batches):
            for pdf in batches:
                x = pdf[feats].to_numpy(dtype=np.float64)
                pred, _ = forward(params, x) if len(pdf) else (np.zeros(0), None)
                yield pdf.assign(prediction=pred)

        return df.mapInPandas(score, out_schema)

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "passes": self.passes,
                           "params": [p.tolist() for p in self.params]})


def _blocks(rows: DataFrame) -> RDD:
    """The all-double ``rows`` as matrices of a few thousand rows each."""
    width = len(rows.columns)

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"block": [pdf.to_numpy(dtype=np.float64).tobytes()]})

    return rows.mapInPandas(pack, "block binary").rdd.map(lambda r: np.frombuffer(r["block"]).reshape(-1, width))


def summed_gradient(params: list[np.ndarray], blocks: Iterable[np.ndarray]) -> tuple[float, np.ndarray]:
    """Loss and flat gradient summed over all rows, a few hundred at a time so that they stay in the processor's cache."""
    loss, total = 0.0, np.zeros(sum(p.size for p in params))
    for block in blocks:
        for start in range(0, len(block), ROWS_AT_ONCE):
            rows = block[start:start + ROWS_AT_ONCE]
            part, grads = gradient_sums(params, rows[:, :-1], rows[:, -1])
            loss += part
            total += _flatten(grads)
    return loss, total


def _adam(params: list[np.ndarray], n: int, spec: MLPSpec, sums: Callable) -> tuple[list[np.ndarray], int]:
    """The trained weights and the number of passes; ``sums(params)`` is one pass over the ``n`` rows."""
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    best, stall, t = np.inf, 0, 0
    for t in range(1, spec.max_passes + 1):
        loss, total = sums(params)
        total_loss = loss / n
        g = _unflatten(total / n, params)
        for i in range(0, len(params), 2):
            g[i] = g[i] + spec.alpha * params[i] / n
        total_loss += 0.5 * spec.alpha * sum(float(np.sum(params[i] ** 2)) for i in range(0, len(params), 2)) / n
        lr_t = spec.learning_rate * np.sqrt(1 - spec.beta2 ** t) / (1 - spec.beta1 ** t)
        new = []
        for p, gi, mi, vi in zip(params, g, m, v):
            mi *= spec.beta1
            mi += (1 - spec.beta1) * gi
            vi *= spec.beta2
            vi += (1 - spec.beta2) * gi * gi
            new.append(p - lr_t * mi / (np.sqrt(vi) + spec.eps))
        params = new
        if total_loss > best - spec.tol:
            stall += 1
        else:
            stall = 0
        best = min(best, total_loss)
        if stall >= spec.patience:
            break
    return params, t


def _train_in_task(blocks: RDD, params: list[np.ndarray], spec: MLPSpec) -> tuple[list[np.ndarray], int]:
    def train(part):
        rows = list(part)
        yield _adam(params, sum(map(len, rows)), spec, lambda current: summed_gradient(current, rows))

    return blocks.mapPartitions(train).first()


def _train_spread(blocks: RDD, params: list[np.ndarray], spec: MLPSpec) -> tuple[list[np.ndarray], int]:
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    # A few partitions' sums are added up sooner than a second stage starts.
    depth = 1 if blocks.getNumPartitions() <= SUMS_AT_ONCE else 2

    def sums(current: list[np.ndarray]) -> tuple[float, np.ndarray]:
        parts = blocks.mapPartitions(lambda part: [summed_gradient(current, part)])
        return parts.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]), depth)

    trained = _adam(params, blocks.map(len).sum(), spec, sums)
    blocks.unpersist()
    return trained


def fit_mlp(train: DataFrame, spec: MLPSpec | None = None, features: list[str] = MODEL_FEATURES,
            label: str = LABEL, rows_per_task: int = ROWS_PER_TASK) -> MLPModel:
    spec = spec or MLPSpec()
    feats = list(features)
    columns = [*[F.col(c).cast("double") for c in feats], F.col(label).cast("double").alias("_y")]
    blocks = _blocks(packed(train.select(*columns), rows_per_task))
    fit = _train_in_task if blocks.getNumPartitions() == 1 else _train_spread
    params, passes = fit(blocks, init_params([len(feats), *spec.hidden, 1], spec.seed), spec)
    return MLPModel(params, feats, passes)
