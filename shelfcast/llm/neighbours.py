"""Nearest neighbours by cosine, with shifted space-filling curves.

Vectors are projected onto a few random directions, and each of ``CURVES``
random shifts of the projection gives every vector a position on a Hilbert
curve. Spark range-partitions the vectors by position, so a partition is a
window of neighbouring keys. A query is compared with its own window and the
two beside it on every curve, and the results are merged and reranked.

On data without clusters, neighbours are spread over the whole curve. So the
windows of the first curve that may still hold a nearer vector than those
found are searched as well: a window is passed over only if the triangle
inequality for angles, from its centre and radius, rules that out. The result
is exact; how much is passed over depends on how clustered the vectors are.

Queries and vectors meet in blocks of bounded size, which numpy multiplies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

CURVES = 3
DIRECTIONS, BITS = 7, 8
WINDOW_ROWS = 4096
QUERY_ROWS = 1024
_FOUND = "query_id long, vec_id long, score double"
_TIE = 1e-12  # scores this close are computed again in a fixed order of operations


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below 2**bits."""
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k, axis in enumerate(axes):
            flip = (axis & bit) != 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(flip, below, swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    position = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            position = (position << 1) | (((axis ^ turn) >> level) & 1)
    return position


def _position(vector: Column, size: int, curve: int) -> Column:
    random = np.random.default_rng(7)
    directions = np.linalg.qr(random.normal(size=(size, min(size, DIRECTIONS))))[0]
    shift = np.random.default_rng(100 + curve).uniform(size=directions.shape[1])

    @F.pandas_udf("long")
    def position(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="int64")
        found = np.stack(vectors.to_numpy()).astype(np.float64)
        unit = found / np.linalg.norm(found, axis=1, keepdims=True) @ directions
        # Half of the cells hold the data, so that the shift never wraps it around.
        spread = (np.tanh(unit * np.sqrt(size) / 2) + 1) / 4 + shift / 2
        return pd.Series(hilbert_positions((spread * (1 << BITS)).astype(np.int64), BITS))

    return position(vector)


def _matrix(rows: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and bounds of a block."""
    block = rows.values
    vectors = block.field("vector")
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return block.field("id").to_numpy(), flat.reshape(len(block), -1), block.field("bound").to_numpy()


def _nearest_in_block(ids, queries, bounds, vec_ids, vectors, k) -> tuple[list, list, list]:
    """Up to k (query, vector, score) of each query; nothing if the block can't beat the query's bound."""
    norms, own = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    unit, asked = vectors / norms[:, None], queries / own[:, None]
    centre = unit.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    radius = np.arccos(np.clip(unit @ centre, -1, 1).min())
    closest = np.cos(np.maximum(np.arccos(np.clip(asked @ centre, -1, 1)) - radius, 0))
    found: tuple[list, list, list] = ([], [], [])
    open_queries = np.flatnonzero(closest >= bounds - 1e-7)
    scores = asked[open_queries] @ unit.T
    near_enough = scores.max(axis=1, initial=-np.inf) >= bounds[open_queries] - _TIE
    open_queries, scores = open_queries[near_enough], scores[near_enough]
    for row, query in zip(scores, open_queries, strict=True):
        row[vec_ids == ids[query]] = -np.inf
        last = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row >= max(last, bounds[query]) - _TIE) & (row > -np.inf))
        exact = (vectors[near] * queries[query]).sum(axis=1) / (norms[near] * own[query])
        best = np.lexsort((vec_ids[near], -exact))[:k]
        found[0].extend([ids[query]] * len(best))
        found[1].extend(vec_ids[near][best])
        found[2].extend(exact[best])
    return found


def _compared(pairs: DataFrame, k: int) -> DataFrame:
    """The nearest vectors within each pair of blocks (queries, vectors)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, block in zip(batch.column("queries"), batch.column("vectors"), strict=True):
                columns = _nearest_in_block(*_matrix(asked), *_matrix(block)[:2], k)
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"]
                )

    return pairs.select("queries", "vectors").mapInArrow(run, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    table: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank (from 1), vec_id, score (cosine).

    Every row with ``is_query`` is a query; all rows but its own id are
    candidates, and equal scores go to the smaller id. Vectors that are NULL,
    zero, or hold NULL, NaN or infinite components take no part, nor do those
    whose length isn't the most common one. Ids should be unique; equal rows
    count once.
    """
    limit = F.lit(float("inf"))
    valid = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = table.where(valid & F.exists(embedding, lambda x: x != 0)).select(
        F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"), is_query.alias("asked"), F.lit(-2.0).alias("bound")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    windows = -(-sizes["count"] // WINDOW_ROWS)

    member = F.struct("id", "vector", "bound")
    found, first_curve = None, None
    for curve in range(CURVES):
        placed = rows.withColumn("position", _position(F.col("vector"), sizes["size"], curve))
        # Ties on the curve are split by id, so many equal vectors don't share a window.
        ranged = staged(placed.repartitionByRange(windows, "position", "id").withColumn("window", F.spark_partition_id()))
        blocks = staged(ranged.groupBy("window").agg(F.collect_list(member).alias("vectors")))
        first_curve = first_curve or blocks
        beside = F.explode(F.array(F.col("window") - 1, "window", F.col("window") + 1))
        queries = ranged.where("asked").select(beside.alias("window"), "id", "vector", "bound")
        asked = queries.groupBy("window").agg(F.collect_list(member).alias("queries"))
        near = _compared(asked.join(blocks, "window"), k)
        found = near if found is None else found.unionByName(near)
    found = staged(_best(found, k).drop("rank"))

    bounds = found.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    queries = rows.where("asked").join(bounds, "id", "left").withColumn("bound", F.coalesce("kth", F.lit(-2.0)))
    n_queries = queries.count()
    pack = F.pmod(F.xxhash64("id"), F.lit(-(-n_queries // QUERY_ROWS) or 1))
    packs = queries.groupBy(pack.alias("pack")).agg(F.collect_list(member).alias("queries"))
    n_windows = first_curve.agg(F.max("window")).first()[0]
    everywhere = packs.select("queries", F.explode(F.sequence(F.lit(0), F.lit(n_windows))).alias("window"))
    rest = _compared(everywhere.join(first_curve, "window"), k)
    return _best(found.unionByName(rest), k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
