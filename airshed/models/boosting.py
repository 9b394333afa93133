"""Gradient boosted regression trees on binned features, for large ensembles.

Every tree is fitted to what the ones before it left of the label: each level
sums rows and residuals per node, feature and bin, and every node takes the
split that lowers its squared error most. A fit of some hundred trees takes
thousands of levels. Up to ``ROWS_PER_TASK`` rows one task works through a
level faster than Spark starts a stage, so such a fit is a single job. More
rows are spread over the cores: each level is then a job that adds up the
partitions' sums by node and picks the splits on the executors. Both follow
the same steps and find the same trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.models.regressors import BoostingSpec, MAX_BINS, packed
from airshed.schema import LABEL, MODEL_FEATURES

ROWS_PER_TASK = 100_000
# Spread rows keep the trees added since their last checkpoint in their lineage.
TREES_PER_CHECKPOINT = 50

# Binned features (one row per feature) and the residual of each training row.
Rows = tuple[np.ndarray, np.ndarray]


class Tree:
    """Nodes as in a heap: node i has the children 2i + 1 (bin at most ``cut``) and 2i + 2."""

    def __init__(self, max_depth: int):
        self.feature = np.full(2 ** (max_depth + 1) - 1, -1, dtype=np.int16)
        self.cut = np.zeros(len(self.feature), dtype=np.uint8)
        self.value = np.zeros(len(self.feature))
        self.size = np.zeros(len(self.feature))

    def split(self, node: int, feature: int, cut: int, sizes: np.ndarray, means: np.ndarray) -> list[int]:
        children = [2 * node + 1, 2 * node + 2]
        self.feature[node], self.cut[node] = feature, cut
        self.size[children], self.value[children] = sizes, means
        return children

    def nodes_of(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row ends in."""
        node = np.zeros(bins.shape[1], dtype=np.int64)
        column = np.arange(bins.shape[1])
        while True:
            feature = self.feature[node]
            inner = feature >= 0
            if not inner.any():
                return node
            right = bins[feature, column] > self.cut[node]
            node = np.where(inner, 2 * node + 1 + right, node)


def node_sums(rows: Rows, tree: Tree, nodes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``nodes``, the number of rows and the sum of their residuals per feature and bin."""
    bins, residual = rows
    slot = np.full(len(tree.feature), -1)
    slot[nodes] = np.arange(len(nodes))
    slot = slot[tree.nodes_of(bins)]
    inside = np.flatnonzero(slot >= 0)
    if len(inside) < len(slot):
        bins, residual, slot = bins.take(inside, axis=1), residual[inside], slot[inside]
    sums = np.empty((len(nodes), 2, len(bins), MAX_BINS))
    size = len(nodes) * MAX_BINS
    for i, column in enumerate(bins):
        cell = slot * MAX_BINS + column
        sums[:, 0, i] = np.bincount(cell, minlength=size).reshape(-1, MAX_BINS)
        sums[:, 1, i] = np.bincount(cell, residual, minlength=size).reshape(-1, MAX_BINS)
    return zip(nodes, sums)


def best_split(sums: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Feature, cut and both sides' rows and mean residuals of a node's best split; None if none lowers its error."""
    count, total = sums[:, 0].sum(axis=1)
    left_n, left = np.cumsum(sums, axis=2)[:, :, :-1]
    right_n, right = count - left_n, total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((left_n > 0) & (right_n > 0), left ** 2 / left_n + right ** 2 / right_n, -np.inf)
    at = np.unravel_index(np.argmax(gain), gain.shape)
    if not gain[at] > total ** 2 / count + 1e-9:
        return None
    sizes = np.array([left_n[at], right_n[at]])
    return int(at[0]), int(at[1]), sizes, np.array([left[at], right[at]]) / sizes


def add_tree(rows: Rows, tree: Tree, rate: float) -> Rows:
    bins, residual = rows
    return bins, residual - rate * tree.value[tree.nodes_of(bins)]


def boost(rows, spec: BoostingSpec, splits: Callable, add: Callable) -> list[Tree]:
    """Grows the trees one after another, level by level.

    ``splits(rows, tree, nodes)`` finds the best split of each node that has one, ``add(rows, tree, rate)`` gives the
    rows with the tree taken into account.
    """
    trees = []
    for _ in range(spec.trees):
        tree, nodes = Tree(spec.max_depth), [0]
        for _ in range(spec.max_depth):
            found = splits(rows, tree, nodes)
            nodes = [child for node in sorted(found) for child in tree.split(node, *found[node])]
            if not nodes:
                break
        trees.append(tree)
        rows = add(rows, tree, spec.learning_rate)
    return trees


def _boost_in_task(rows: Rows, spec: BoostingSpec) -> list[Tree]:
    above = {}

    def splits(rows: Rows, tree: Tree, nodes: list[int]) -> dict:
        # Of two siblings only the smaller is summed: the other one is the rest of their parent.
        smaller = [min(pair, key=lambda node: tree.size[node]) for pair in zip(nodes[::2], nodes[1::2])] or nodes
        sums = dict(node_sums(rows, tree, smaller))
        for node in set(nodes) - set(smaller):
            sibling = node + 1 if node % 2 else node - 1
            sums[node] = above[(node - 1) // 2] - sums[sibling]
        above.clear()
        above.update(sums)
        return {node: split for node in nodes if (split := best_split(sums[node]))}

    return boost(rows, spec, splits, add_tree)


def _boost_spread(rows: RDD, spec: BoostingSpec) -> list[Tree]:
    kept = [rows]

    def splits(rows: RDD, tree: Tree, nodes: list[int]) -> dict:
        sums = rows.flatMap(lambda part: node_sums(part, tree, nodes))
        merged = sums.reduceByKey(np.add, min(len(nodes), rows.getNumPartitions()))
        return dict(merged.mapValues(best_split).filter(lambda found: found[1] is not None).collect())

    def add(rows: RDD, tree: Tree, rate: float) -> RDD:
        after = rows.map(lambda part: add_tree(part, tree, rate)).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(after)
        if len(kept) % TREES_PER_CHECKPOINT == 0:
            after.checkpoint()
        # The latest rows are computed from the ones before them, which are in memory since their tree was grown.
        if len(kept) > 2:
            kept[-3].unpersist()
        return after

    trees = boost(rows, spec, splits, add)
    for left in kept[-2:]:
        left.unpersist()
    return trees


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column) for e, column in zip(edges, values.T)]).astype(np.uint8)


class BoostedTrees:
    """A fitted ensemble; ``transform`` scores a DataFrame on the executors."""

    def __init__(self, trees: list[Tree], base: float, rate: float, edges: list[np.ndarray], features: list[str]):
        self.trees = trees
        self.base = base
        self.rate = rate
        self.edges = edges
        self.features = features

    def predict(self, values: np.ndarray) -> np.ndarray:
        bins = _binned(values, self.edges)
        out = np.full(len(values), self.base)
        for tree in self.trees:
            out += self.rate * tree.value[tree.nodes_of(bins)]
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        schema = T.StructType([*df.schema.fields, T.StructField("prediction", T.DoubleType())])

        def score(batches):
            for pdf in batches:
                yield pdf.assign(prediction=self.predict(pdf[self.features].to_numpy(dtype=np.float64)))

        return df.mapInPandas(score, schema)


def _edges(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Per feature, the values that end a bin: about equally many rows lie between two of them."""
    shares = [i / MAX_BINS for i in range(1, MAX_BINS)]
    found = rows.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in features]).first()
    return [np.unique(np.array(found[c] or [], dtype=np.float64)) for c in features]


def fit_boosted_trees(train: DataFrame, spec: BoostingSpec, features: list[str] = MODEL_FEATURES, label: str = LABEL,
                      rows_per_task: int = ROWS_PER_TASK) -> BoostedTrees:
    """Boosted trees under squared loss: the mean label plus every tree times the learning rate."""
    features = list(features)
    columns = [F.col(c).cast("double").alias(c) for c in features]
    rows = packed(train.select(*columns, F.col(label).cast("double").alias("_y")), rows_per_task)
    base = float(rows.agg(F.avg("_y")).first()[0] or 0.0)
    edges = _edges(rows, features)

    def pack(batches):
        for pdf in batches:
            bins = _binned(pdf[features].to_numpy(dtype=np.float64), edges)
            yield pd.DataFrame({"bins": [bins.tobytes()], "residual": [(pdf["_y"].to_numpy() - base).tobytes()]})

    def joined(batches) -> Iterator[Rows]:
        parts = [(np.frombuffer(b["bins"], np.uint8).reshape(len(features), -1), np.frombuffer(b["residual"])) for b in batches]
        if parts:
            yield np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts])

    blocks = rows.mapInPandas(pack, "bins binary, residual binary").rdd.mapPartitions(joined)
    if blocks.getNumPartitions() == 1:
        trees = blocks.flatMap(lambda part: _boost_in_task(part, spec)).collect()
    else:
        trees = _boost_spread(blocks.persist(StorageLevel.MEMORY_AND_DISK), spec)
    return BoostedTrees(trees, base, spec.learning_rate, edges, features)
