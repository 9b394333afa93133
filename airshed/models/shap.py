"""Interventional Shapley values of a boosted-tree model against a background set.

For one tree, one explained row x and one background row z, a leaf is reached
by the coalitions S that take x's value for every feature in A and z's value
for every feature in B, where A holds the path features on which only x
follows the path and B those on which only z does (a feature that neither
follows makes the leaf unreachable). With a = |A| and b = |B| the leaf value v
gives feature i in A ``v (a-1)! b! / (a+b)!`` and feature j in B
``-v a! (b-1)! / (a+b)!``. Averaging over the background gives the
interventional Shapley values, whose sum plus the mean background output is
the model output (Lundberg et al., 2020).

The trees (a few hundred nodes) and the background (at most 100 rows) are
the only data sent to every task; the explained rows stay distributed and
are processed in Arrow batches with NumPy.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.models.regressors import boosting_offset
from airshed.schema import KEY


@dataclass
class Leaf:
    value: float
    path: list[tuple[int, float, bool]]  # (feature index, threshold, goes left)


@dataclass
class Ensemble:
    trees: list[list[Leaf]]
    weights: list[float]
    offset: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.full(x.shape[0], self.offset, dtype=np.float64)
        for leaves, w in zip(self.trees, self.weights):
            for leaf in leaves:
                hit = np.ones(x.shape[0], dtype=bool)
                for f, thr, left in leaf.path:
                    hit &= (x[:, f] <= thr) == left
                out[hit] += w * leaf.value
        return out


def _leaves(nodes: dict[int, dict]) -> list[Leaf]:
    out: list[Leaf] = []
    root = min(nodes)

    def walk(node_id: int, path: list[tuple[int, float, bool]]):
        node = nodes[node_id]
        if node["leftChild"] < 0:
            out.append(Leaf(float(node["prediction"]), path))
            return
        split = node["split"]
        f = int(split["featureIndex"])
        thr = float(split["leftCategoriesOrThreshold"][0])
        walk(node["leftChild"], path + [(f, thr, True)])
        walk(node["rightChild"], path + [(f, thr, False)])

    walk(root, [])
    return out


def read_ensemble(spark: SparkSession, model: PipelineModel, work_dir: str) -> Ensemble:
    """Tree structure of the pipeline's boosted-tree stage, read from its saved form."""
    gbt = model.stages[1]
    path = os.path.join(work_dir, "trees")
    gbt.write().overwrite().save(path)
    rows = spark.read.parquet(os.path.join(path, "data")).select("treeID", "nodeData").collect()
    by_tree: dict[int, dict[int, dict]] = {}
    for r in rows:
        nd = r["nodeData"].asDict(recursive=True)
        by_tree.setdefault(int(r["treeID"]), {})[int(nd["id"])] = nd
    trees = [_leaves(by_tree[t]) for t in sorted(by_tree)]
    return Ensemble(trees, [float(w) for w in gbt.treeWeights], boosting_offset(model))


def _weight_table(depth: int) -> np.ndarray:
    """W[a, b, 0] for members of A, W[a, b, 1] for members of B."""
    size = depth + 2
    w = np.zeros((size, size, 2))
    for a in range(size):
        for b in range(size):
            n = a + b
            if n == 0:
                continue
            if a >= 1:
                w[a, b, 0] = math.factorial(a - 1) * math.factorial(b) / math.factorial(n)
            if b >= 1:
                w[a, b, 1] = math.factorial(a) * math.factorial(b - 1) / math.factorial(n)
    return w


def shapley_values(ens: Ensemble, x: np.ndarray, z: np.ndarray) -> np.ndarray:
    """phi (n x p) of each row of x against background z (m x p)."""
    n, p = x.shape
    m = z.shape[0]
    depth = max((len(leaf.path) for leaves in ens.trees for leaf in leaves), default=0)
    table = _weight_table(depth)
    phi = np.zeros((n, p))
    for leaves, w in zip(ens.trees, ens.weights):
        for leaf in leaves:
            if not leaf.path:
                continue
            feats: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for f, thr, left in leaf.path:
                sx = (x[:, f] <= thr) == left
                sz = (z[:, f] <= thr) == left
                if f in feats:
                    ox, oz = feats[f]
                    feats[f] = (ox & sx, oz & sz)
                else:
                    feats[f] = (sx, sz)
            reach = np.ones((n, m), dtype=bool)
            in_a, in_b = {}, {}
            a = np.zeros((n, m), dtype=np.int64)
            b = np.zeros((n, m), dtype=np.int64)
            for f, (sx, sz) in feats.items():
                sxm, szm = sx[:, None], sz[None, :]
                reach &= sxm | szm
                in_a[f] = sxm & ~szm
                in_b[f] = ~sxm & szm
                a += in_a[f]
                b += in_b[f]
            value = w * leaf.value
            wa = table[a, b, 0]
            wb = table[a, b, 1]
            for f in feats:
                contrib = np.where(reach, in_a[f] * wa - in_b[f] * wb, 0.0)
                phi[:, f] += value * contrib.mean(axis=1)
    return phi


def base_value(ens: Ensemble, z: np.ndarray) -> float:
    return float(np.mean(ens.predict(z)))


def explain(rows: DataFrame, ens: Ensemble, background: np.ndarray, features: list[str]) -> DataFrame:
    """42 rows per explained row: feature, its value, phi and the shared base value."""
    base = base_value(ens, background)
    feats = list(features)
    schema = T.StructType(
        [
            T.StructField(KEY, T.LongType()),
            T.StructField("date", T.DateType()),
            T.StructField("feature", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("phi", T.DoubleType()),
            T.StructField("base_value", T.DoubleType()),
        ]
    )

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[feats].to_numpy(dtype=np.float64)
            phi = shapley_values(ens, x, background)
            k = len(feats)
            yield pd.DataFrame(
                {
                    KEY: np.repeat(pdf[KEY].to_numpy(), k),
                    "date": np.repeat(pdf["date"].to_numpy(), k),
                    "feature": np.tile(np.array(feats, dtype=object), len(pdf)),
                    "value": x.ravel(),
                    "phi": phi.ravel(),
                    "base_value": base,
                }
            )

    return rows.select(KEY, "date", *feats).mapInPandas(run, schema)


def importance(values: DataFrame) -> DataFrame:
    """Mean |phi| per feature, ranked descending (ties by name)."""
    from pyspark.sql import Window

    agg = values.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("mean_abs_phi").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w))
