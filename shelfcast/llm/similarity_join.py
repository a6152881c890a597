"""Exact similarity join of word-shingle sets in their metric space.

The Jaccard distance (one less the shared part of two sets) obeys the triangle
inequality: sets whose distances to a pivot differ by more than ``r`` are more
than ``r`` apart. Nearly all sets of a corpus lie at distance 1 from each other,
where pivots tell nothing apart, so sets first meet by a test that loses no pair:

1. Sets within the limit differ in at most ``d`` shingles, a number that their
   sizes bound. Shingles are dealt by hash into more than ``d`` parts, so two
   such sets agree in a whole part. Sets that agree in a part share a key.
2. The smallest id of each key is a pivot. Its region are all sets that share a
   key with it, each with its exact distance. Those within the limit are linked.
3. A region that is one component now is done, such as a large group of copies.
   Others are cut into rings around the pivot. Sets outside its component are
   compared with those of other components in their ring and the two beside it.
4. A ring too large for one task is split again: several of its sets become
   pivots, every set goes to the nearest, and also to each other pivot that is at
   most ``2 r`` further away, since a set within the limit may be there. This
   goes on while it separates the sets; what it can't separate is compared
   block by block.

All comparisons use the full sets. Links inside a component are never looked
for, since they can't change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .components import connected_components
from .hash_filter import empty_filter, passes, with_hashes
from .near_duplicates import shingle_sets
from .text import mixed

MEMBERS_PER_PART = 512
BLOCK_SHINGLES = 1 << 16
PIVOTS = 16
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


@lru_cache(maxsize=8)
def _levels(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of set sizes such that a set's partners lie in its own range or the next one.

    For each range: its last size, the largest partner of its sets, the number of
    parts, and how many of these may be empty before empty parts count.
    """
    lasts, last = [], 0
    while last < largest:
        last = (last + 1) * 100 // percent
        lasts.append(last)
    last = np.array(lasts, dtype=np.int64)
    partner = last * 100 // percent
    differences = (last + partner) * (100 - percent) // (100 + percent)
    spare = 1 + differences // 256
    return last, partner, differences + 1 + spare, spare


def region_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all sets, and the number of the set that each belongs to.

    Sets with a Jaccard similarity of ``percent`` / 100 or more share a key. They
    agree in at least one part more than may be empty; so either that part has
    shingles, or both sets have so many empty parts that these have keys as well.
    """
    lengths = np.array([len(s) for s in sets], dtype=np.int64)
    last, partner, parts, spare = _levels(percent, max(1, int(lengths.max(initial=1))))
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    own = np.searchsorted(last, lengths)
    keys, owners = [], []
    for level in (own, own - 1):
        used = np.flatnonzero((lengths > 0) & (level >= 0) & (lengths <= partner[level]))
        n_parts = np.where(np.isin(np.arange(len(sets)), used), parts[level], 0)
        starts = np.cumsum(n_parts) - n_parts
        each = np.repeat(np.arange(len(sets)), lengths)
        inside = n_parts[each] > 0
        chosen, each = values[inside], each[inside]
        spread = mixed(chosen + _GOLDEN)
        place = starts[each] + (((spread >> _SHIFT) * n_parts[each].astype(np.uint64)) >> _SHIFT).astype(np.int64)
        content = np.zeros(n_parts.sum(), dtype=np.uint64)
        np.add.at(content, place, mixed(chosen ^ _GOLDEN))
        filled = np.bincount(place, minlength=len(content)) > 0
        owner = np.repeat(np.arange(len(sets)), n_parts)
        empty = np.bincount(owner[~filled], minlength=len(sets))
        counts = filled | (empty > spare[level])[owner]
        part = (np.arange(len(content)) - starts[owner]).astype(np.uint64)
        key = mixed(mixed(part * _GOLDEN + level[owner].astype(np.uint64)) + content)
        keys.append(key[counts])
        owners.append(owner[counts])
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Per document: size and 128-bit signature of its set, and its region keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = list(shingle_sets(part.column(1).to_pylist(), n_words))
                keys, owner = region_keys(sets, percent)
                order = np.argsort(owner, kind="stable")
                offsets = np.searchsorted(owner[order], np.arange(len(sets) + 1))
                sums = [np.array([mixed(s + salt).sum() for s in sets], dtype=np.uint64) for salt in (_GOLDEN, ~_GOLDEN)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[order].view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "sum1", "sum2", "keys"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, sum1 long, sum2 long, keys array<long>")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``docs`` with the given ids (id), written once, and a few others.

    They are picked while the documents are read, so the texts of all others are never shuffled.
    """
    known = with_hashes(empty_filter(), ids.select(F.xxhash64("id").alias("hash")))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("boolean")
    def asked(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(shared.value, hashes.to_numpy().view(np.uint64)))

    return materialize(docs.where(asked(F.xxhash64("doc_id"))), "texts")


def _distances(pivots: DataFrame, members: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The ``distance`` of each of the ``members`` (region, id) to each of its region's ``pivots`` (region, pivot).

    ``linked`` tells whether it is within the limit. A region's members come in
    parts of bounded size, each after the texts of the few pivots, so a task
    holds the pivots' sets of one region at a time.
    """
    sizes = members.groupBy("region").agg(F.ceil(F.count("*") / MEMBERS_PER_PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    own = members.join(sizes, "region").select(F.col("id").alias("doc_id"), "region", part.alias("part"), F.lit(1).alias("turn"))
    every_part = F.explode(F.expr("sequence(0, parts - 1)"))
    heads = pivots.join(sizes, "region").select(
        F.col("pivot").alias("doc_id"), "region", every_part.alias("part"), F.lit(0).alias("turn")
    )
    texts = docs.join(own.unionByName(heads), "doc_id").repartition("region", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known = None, {}
        for batch in batches:
            regions, parts, turns, ids = (batch.column(name).to_pylist() for name in ("region", "part", "turn", "doc_id"))
            found = []
            sets = shingle_sets(batch.column("text").to_pylist(), n_words)
            for region, part, turn, doc_id, other in zip(regions, parts, turns, ids, sets, strict=True):
                if (region, part) != current:
                    current, known = (region, part), {}
                if not turn:
                    known[doc_id] = other
                    continue
                for pivot, own in known.items():
                    common = len(np.intersect1d(own, other, assume_unique=True))
                    union = len(own) + len(other) - common
                    found.append((region, pivot, doc_id, 1 - common / max(union, 1), 100 * common >= percent * union))
            columns = zip(*found, strict=True) if found else ((), (), (), (), ())
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())
            names = ["region", "pivot", "id", "distance", "linked"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    ordered = texts.sortWithinPartitions("region", "part", "turn").select("region", "part", "turn", "doc_id", "text")
    measured = ordered.mapInArrow(run, "region long, pivot long, id long, distance double, linked boolean")
    return materialize(measured, "distances")


def _rings(near: DataFrame, found: DataFrame, classes: DataFrame, limit: float) -> DataFrame:
    """Regions that are not one component, cut into rings as wide as the ``limit``.

    Sets outside the pivot's component (``apart``) are in their own ring only,
    to be compared with all sets that lie there or in the rings beside it.
    """
    of_pivot = found.select(F.col("id").alias("pivot"), F.col("component").alias("main"))
    rows = near.join(found, "id", "left").join(of_pivot, "pivot", "left").select(
        "pivot",
        "id",
        F.coalesce("component", "id").alias("component"),
        (F.coalesce("component", "id") != F.coalesce("main", "pivot")).alias("apart"),
        F.floor(F.col("distance") / (limit + 1e-9)).alias("ring"),
    )
    rows = materialize(rows.join(classes.select("id", "n_shingles"), "id"), "regions")
    asking = rows.where("apart").select("pivot", "ring").distinct()
    beside = rows.withColumns({"home": F.col("ring"), "ring": F.explode(F.expr("sequence(ring - 1, ring + 1)"))})
    placed = beside.join(asking, ["pivot", "ring"], "left_semi")
    return placed.select(
        F.xxhash64("pivot", "ring").alias("region"),
        "id",
        "component",
        "n_shingles",
        (F.col("apart") & (F.col("home") == F.col("ring"))).alias("apart"),
    )


def _sized(rows: DataFrame) -> DataFrame:
    """``rows`` of regions that hold more than one component, with the region's shingles in all and apart."""
    size = F.col("n_shingles")
    sizes = rows.groupBy("region").agg(
        F.sum(size).alias("shingles"),
        F.sum(F.when(F.col("apart"), size)).alias("shingles_apart"),
        (F.min("component") < F.max("component")).alias("open"),
    )
    return materialize(rows.join(sizes.where("open and shingles_apart > 0").drop("open"), "region"), "regions")


def _split(rows: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Voronoi regions of several pivots in each region of ``rows``.

    A set also goes to the region of every pivot that is no more than twice the
    limit further away than its nearest one. It asks only in its nearest
    pivot's region, where all sets within the limit of it are then.
    """
    pivots = rows.groupBy("region", F.pmod(F.xxhash64("id"), F.lit(PIVOTS)).alias("turn")).agg(F.min("id").alias("pivot"))
    pivots = materialize(pivots.select("region", "pivot"), "pivots")
    known = _distances(pivots, rows.select("region", "id"), docs, n_words, percent)
    measured = rows.join(known.drop("linked"), ["region", "id"])
    nearest = measured.groupBy("region", "id").agg(F.min(F.struct("distance", "pivot")).alias("home"))
    window = F.col("distance") <= F.col("home.distance") + 2 * (1 - percent / 100) + 1e-9
    return measured.join(nearest, ["region", "id"]).where(window).select(
        F.xxhash64("region", "pivot").alias("region"),
        F.col("region").alias("parent"),
        "id",
        "component",
        "n_shingles",
        (F.col("apart") & (F.col("pivot") == F.col("home.pivot"))).alias("apart"),
    )


def _separated(rows: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """``rows`` with large regions split as long as that at least halves the comparisons."""
    done = []
    rows = _sized(rows)
    work = F.col("shingles") * F.col("shingles_apart")
    while True:
        large = F.col("shingles") > 4 * BLOCK_SHINGLES
        done.append(rows.where(~large))
        rows = rows.where(large)
        if rows.isEmpty():
            break
        parts = materialize(_split(rows, docs, n_words, percent), "regions")
        parents = parts.select("region", "parent").distinct()
        parts = _sized(parts.drop("parent"))
        after = parts.select("region", work.alias("after")).distinct().join(parents, "region")
        after = after.groupBy(F.col("parent").alias("region")).agg(F.sum("after").alias("after"))
        before = rows.select("region", work.alias("before")).distinct().join(after, "region", "left")
        worthwhile = before.where(F.coalesce("after", F.lit(0)) * 2 <= F.col("before")).select("region")
        worthwhile = materialize(worthwhile, "regions")
        done.append(rows.join(worthwhile, "region", "left_anti"))
        rows = parts.join(parents.join(worthwhile.withColumnRenamed("region", "parent"), "parent"), "region", "left_semi")
    whole = done[0]
    for other in done[1:]:
        whole = whole.unionByName(other)
    return whole


def _linked_components(rows: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Pairs of components (a, b) that a link within a region joins.

    Both sides of a region come in blocks of bounded size, and each pair of
    blocks is one group.
    """
    n_blocks = lambda size: F.ceil(F.col(size) / BLOCK_SHINGLES).cast("int")
    own_block = lambda size: F.pmod(F.xxhash64("id"), n_blocks(size)).cast("int")
    all_blocks = lambda size: F.explode(F.sequence(F.lit(0), n_blocks(size) - 1))
    asking = rows.where("apart").select(
        "region", "id", "component", own_block("shingles_apart").alias("own"), all_blocks("shingles").alias("other"), F.lit(True).alias("asks")
    )
    asked = rows.select(
        "region", "id", "component", all_blocks("shingles_apart").alias("own"), own_block("shingles").alias("other"), F.lit(False).alias("asks")
    )
    texts = docs.join(asking.union(asked).withColumnRenamed("id", "doc_id"), "doc_id")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asks, component = block["asks"].to_numpy(dtype=bool), block["component"].to_numpy()
        sets = list(shingle_sets(block["text"], n_words))
        others = np.flatnonzero(~asks)
        links = set()
        if len(others):
            lengths = np.array([len(sets[i]) for i in others])
            known, code = np.unique(np.concatenate([sets[i] for i in others]), return_inverse=True)
            starts = np.cumsum(lengths) - lengths
            for i in np.flatnonzero(asks):
                shared = np.isin(known, sets[i], assume_unique=True)
                common = np.add.reduceat(shared[code].astype(np.int64), starts)
                near = component[others[100 * common >= percent * (lengths + len(sets[i]) - common)]]
                links.update((component[i], other) for other in np.unique(near) if other != component[i])
        return pd.DataFrame(sorted(links), columns=["a", "b"], dtype="int64")

    columns = texts.select("region", "own", "other", "asks", "component", "text")
    return materialize(columns.groupBy("region", "own", "other").applyInPandas(compare, "a long, b long"), "links")


def similar_components(
    docs: DataFrame, n_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Join all documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns for every row ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that can be reached over such links. The
    result is exact. NULL, empty and blank texts have no shingles and are linked
    with nothing. Ids should be unique: of several texts with one id any may
    stand for it, and a row without an id can only be linked by an equal set.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    keyed = materialize(_keyed(source, n_words, percent), "keyed")
    same_set = ["n_shingles", "sum1", "sum2"]
    classes = materialize(keyed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id")), "classes")

    leaders = keyed.withColumnRenamed("doc_id", "id").join(classes, ["id", *same_set], "left_semi")
    entries = leaders.select("id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last")
    members = entries.join(materialize(shared.select("key", "pivot"), "keys"), "key").where("id <> pivot")
    stars = materialize(members.select(F.col("pivot").alias("region"), "id").distinct(), "stars")
    texts = _texts_of(source, stars.select("id").union(stars.select("region")))
    near = _distances(stars.select("region", F.col("region").alias("pivot")).distinct(), stars, texts, n_words, percent)
    found = connected_components(near.where("linked").select(F.col("pivot").alias("a"), F.col("id").alias("b")))

    pivots = near.select("pivot").distinct().select("pivot", F.col("pivot").alias("id"), F.lit(0.0).alias("distance"))
    regions = _rings(near.select("pivot", "id", "distance").union(pivots), found, classes, 1 - percent / 100)
    links = _linked_components(_separated(regions, texts, n_words, percent), texts, n_words, percent)
    joined = connected_components(links).select(F.col("id").alias("component"), F.col("component").alias("whole"))
    components = classes.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    components = components.join(joined, "component", "left").select(
        *same_set, F.coalesce("whole", "component").alias("component_id")
    )
    result = keyed.drop("keys").join(components, same_set, "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
