"""Balanced shards by vector bin packing.

Every shard gets near-equal shares of bytes, tokens and rows at once. Rows
with the same text form a group and stay together, unless the group is too
large for that: it is then split into parts.

Groups are placed as lots. A group that holds over one part in ``LOTS`` of
the bytes, tokens or rows is a lot of its own; smaller groups share lots by
the hash of their text. So there are at most ``4 * LOTS`` lots and some parts
of split groups, however large the corpus, and the driver places them one by
one, largest first: each lot goes to the shard where the dot product of its
load and the shard's residual capacity is highest. Slots within a shard are
numbered lot by lot, so no task ever sorts a whole shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

LOTS = 4096
SPLIT_SHARE = 8  # a group over this part of a shard's fair share is split
_LOADS = ["__bytes", "__tokens", "__rows"]


def place(loads: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each lot; ``loads`` has a row for each lot and a column for each resource."""
    share = loads / np.maximum(loads.sum(axis=0), 1) * n_shards
    residual = np.ones((n_shards, loads.shape[1]))
    shards = np.zeros(len(loads), dtype=np.int64)
    for lot in np.argsort(-share.max(axis=1), kind="stable"):
        shards[lot] = (residual @ share[lot]).argmax()
        residual[shards[lot]] -= share[lot]
    return shards


def with_shards(
    docs: DataFrame,
    n_shards: int = 16,
    tokens: Column | None = None,
    n_bytes: Column | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to every row.

    ``tokens`` and ``n_bytes`` give a row's tokens and bytes; by default the words
    and bytes of its text are counted. The rows are read several times, so store
    costly counts first; ``text`` may then name a hash of the text. NULL texts
    form one group with no bytes. Repeated rows are placed each time.
    The result depends on the rows, not on how they are partitioned. Columns
    named ``shard`` and ``slot`` are replaced.
    """
    spark = docs.sparkSession
    if tokens is None:
        tokens = F.length(text) - F.length(F.translate(F.col(text), " ", "")) + 1
    if n_bytes is None:
        n_bytes = F.octet_length(text)
    loaded = docs.drop("shard", "slot").withColumns(
        {
            "__group": F.xxhash64(text),
            "__bytes": F.coalesce(n_bytes, F.lit(0)).cast("long") + 1,
            "__tokens": F.coalesce(tokens, F.lit(0)).cast("long"),
            "__rows": F.lit(1).cast("long"),
        }
    )
    sums = [F.sum(c).alias(c) for c in _LOADS]
    groups = staged(loaded.groupBy("__group").agg(*sums))
    totals = [x or 0 for x in groups.agg(*sums).first()]
    share = F.greatest(*(F.col(c) / max(total, 1) for c, total in zip(_LOADS, totals, strict=True)))

    # Large groups: at most LOTS of them can exceed 1 / LOTS of each total.
    parts = F.when(F.col("__rows") > 1, F.ceil(share * n_shards * SPLIT_SHARE)).otherwise(1)
    large = groups.where(share > 1 / LOTS).select("__group", parts.cast("int").alias("n"), *_LOADS).orderBy("__group").collect()
    first_lots = np.cumsum([LOTS, *(row.n for row in large)]).tolist()
    own_lots = spark.createDataFrame(
        [(row[0], lot, row.n) for row, lot in zip(large, first_lots, strict=False)], "__group long, __first int, __parts int"
    )
    part = F.pmod(F.xxhash64(doc_id), F.col("__parts"))
    lot = F.coalesce(F.col("__first") + part, F.pmod("__group", F.lit(LOTS))).cast("int").alias("__lot")

    whole = groups.join(F.broadcast(own_lots), "__group", "left").where("coalesce(__parts, 1) = 1")
    lots = whole.select(F.coalesce("__first", F.pmod("__group", F.lit(LOTS))).cast("int").alias("__lot"), *_LOADS)
    split = own_lots.where("__parts > 1")
    if any(row.n > 1 for row in large):
        lots = lots.unionByName(loaded.join(F.broadcast(split), "__group").select(lot, *_LOADS))
    found = np.array(lots.groupBy("__lot").agg(*sums).orderBy("__lot").collect(), dtype=np.int64).reshape(-1, 4)

    shards = place(found[:, 1:], n_shards)
    before = np.zeros(len(found), dtype=np.int64)
    for shard in range(n_shards):
        own = shards == shard
        before[own] = np.cumsum(found[own, 3]) - found[own, 3]
    plan = spark.createDataFrame(
        list(zip(found[:, 0].tolist(), shards.tolist(), before.tolist(), strict=True)), "__lot int, shard int, __before long"
    )
    in_lot = Window.partitionBy("__lot").orderBy(doc_id)
    return (
        loaded.join(F.broadcast(own_lots), "__group", "left")
        .withColumn("__lot", lot)
        .join(F.broadcast(plan), "__lot")
        .withColumn("slot", F.col("__before") + F.row_number().over(in_lot) - 1)
        .drop("__lot", "__before", "__group", "__first", "__parts", *_LOADS)
    )
