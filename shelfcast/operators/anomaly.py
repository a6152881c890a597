"""Isolation forest over per-outlet features, trained and applied on Spark.

Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): each tree isolates a
random subsample of psi rows by random axis-parallel splits up to depth
ceil(log2 psi); rows that isolate early are anomalous. Here:

* each tree draws psi of all rows, those with the smallest seeded hash of
  tree and key, so the choice ignores partitioning; rows whose hash is too
  large to be among them are left out before the shuffle;
* trees grow in parallel, one ``applyInPandas`` group per tree, with node
  randomness seeded by (seed, tree, node);
* the forest (at most trees x (2 psi - 1) nodes) is broadcast and every row
  is scored with a vectorised ``mapInPandas`` traversal;
* the label threshold is the exact 95th percentile of all scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import materialize
from .quantiles import exact_quantiles

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("split", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary tree of m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def grow_tree(x: np.ndarray, tree: int, seed: int, depth_limit: int) -> list[tuple]:
    """Nodes of one isolation tree over the rows of ``x`` (breadth-first ids)."""
    nodes: list[list] = []
    stack = [(0, np.arange(len(x)), 0)]
    nodes.append(None)
    while stack:
        nid, idx, depth = stack.pop()
        sub = x[idx]
        lo, hi = (sub.min(axis=0), sub.max(axis=0)) if len(idx) else (None, None)
        varying = np.flatnonzero(hi > lo) if len(idx) > 1 else np.array([], dtype=int)
        if depth >= depth_limit or len(idx) <= 1 or len(varying) == 0:
            nodes[nid] = [tree, nid, -1, 0.0, -1, -1, len(idx), depth]
            continue
        rng = np.random.default_rng([seed, tree, nid])
        f = int(varying[rng.integers(len(varying))])
        split = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < split
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes += [None, None]
        nodes[nid] = [tree, nid, f, split, left_id, right_id, len(idx), depth]
        stack.append((left_id, idx[go_left], depth + 1))
        stack.append((right_id, idx[~go_left], depth + 1))
    return [tuple(n) for n in nodes]


def score_rows(x: np.ndarray, forest: dict[int, np.ndarray], psi: int) -> np.ndarray:
    """Anomaly score 2^(-mean path / c(psi)) of each row of ``x``."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for arr in forest.values():
        feature, split, left, right, size, depth = (arr[:, i] for i in range(6))
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(int(depth.max()) + 1):
            f = feature[node].astype(np.int64)
            inner = f >= 0
            if not inner.any():
                break
            val = x[rows, np.where(inner, f, 0)]
            nxt = np.where(val < split[node], left[node], right[node]).astype(np.int64)
            node = np.where(inner, nxt, node)
        total += depth[node] + average_path(size[node])
    mean_path = total / len(forest)
    return np.power(2.0, -mean_path / float(average_path(psi)))


def isolation_forest(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    n_trees: int = 100,
    max_samples: int = 256,
    contamination: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """``df`` plus ``anomaly_score`` and ``anomaly`` (-1 above the (1 - contamination)
    quantile of scores, else 1). Feature NULLs count as 0."""
    spark = df.sparkSession
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f{i}") for i, c in enumerate(features)]
    # Features are read by the count, the pool, scoring and labelling: write them once.
    x = materialize(df.select(key, *feats), "forest-features")
    n = x.count()
    if n == 0:
        return df.withColumn("anomaly_score", F.lit(None).cast("double")).withColumn("anomaly", F.lit(None).cast("int"))
    psi = min(max_samples, n)
    depth_limit = max(1, math.ceil(math.log2(psi))) if psi > 1 else 0
    fcols = [f"_f{i}" for i in range(len(features))]

    # A tree gets about 2 psi + 64 candidates, so fewer than psi are practically impossible.
    highest = min(2**63 - 1, int((2 * psi + 64) / n * 2**64) - 2**63)
    hashed = lambda tree: F.xxhash64(F.lit(seed), tree, F.col(key))
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: hashed(tree) <= highest)
    draws = x.withColumn("tree", F.explode(trees)).withColumn("_t", hashed(F.col("tree")))
    pick = Window.partitionBy("tree").orderBy("_t", key)
    samples = draws.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") <= psi).select("tree", *fcols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        nodes = grow_tree(pdf[fcols].to_numpy(dtype=float), t, seed, depth_limit)
        return pd.DataFrame(nodes, columns=[f.name for f in NODE_SCHEMA.fields])

    # The forest is bounded by n_trees x (2 psi - 1) nodes, so it is collected and broadcast.
    nodes = samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    forest = {
        int(t): g.sort_values("node")[["feature", "split", "left", "right", "size", "depth"]].to_numpy(dtype=float)
        for t, g in nodes.groupby("tree")
    }
    forest_b = spark.sparkContext.broadcast(forest)

    def score(batches):
        for pdf in batches:
            s = score_rows(pdf[fcols].to_numpy(dtype=float), forest_b.value, psi)
            yield pd.DataFrame({key: pdf[key], "anomaly_score": s})

    key_type = x.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField("anomaly_score", T.DoubleType())])
    scored = materialize(x.mapInPandas(score, out_schema), "forest-scores")
    threshold = exact_quantiles(scored, [], "anomaly_score", {"_thr": 1.0 - contamination})
    labelled = scored.crossJoin(F.broadcast(threshold)).select(
        key,
        "anomaly_score",
        F.when(F.col("anomaly_score") > F.col("_thr"), F.lit(-1)).otherwise(F.lit(1)).alias("anomaly"),
    )
    return df.join(labelled, key, "inner")
