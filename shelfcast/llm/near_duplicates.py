"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its word shingles. Its sketch has ``COORDINATES``
bins, filled in rounds: each round hashes every shingle into one bin, where
the smallest value of the earliest round stays. From round ``COORDINATES`` on,
each round fills one fixed bin, so every bin is full in the end, after
``n + t log t`` steps rather than ``n * t``. Two sets agree in a bin with a
probability equal to their Jaccard similarity, and the share of agreeing bins
is as concentrated as with independent MinHash functions.

1. Documents with the same set form a class, which goes on as one document.
2. Classes that agree in all bins of a band share a bucket. Each member of a
   bucket is compared with the bucket's smallest id only, on the full sets.
3. Members that this leaves in another component than their bucket's leader
   are compared with all members of other components in their family of
   buckets, block by block. A large group of copies is one component by then,
   so this doesn't compare its members with each other.

At a similarity of 0.8, all bands miss a pair with a probability of 5e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .staging import staged
from .text import mixed, word_hashes

BANDS, BAND_ROWS = 40, 6
COORDINATES = BANDS * BAND_ROWS
MEMBERS_PER_PART = 512
BLOCK_SHINGLES = 1 << 17
_LOW = np.uint64(0xFFFFFFFF)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts, n_words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; all words are one shingle if there are fewer."""
    for words in word_hashes(texts):
        span = min(n_words, len(words))
        if not span:
            yield words
            continue
        value = np.zeros(len(words) - span + 1, dtype=np.uint64)
        for k in range(span):
            value = mixed(value * _GOLDEN + words[k : len(words) - span + 1 + k])
        yield np.unique(value)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set, a row each; an empty set's row is all ones."""
    t = COORDINATES
    table = np.full((len(sets), t), ~np.uint64(0), dtype=np.uint64)
    flat = table.reshape(-1)
    lengths = np.array([len(s) for s in sets], dtype=np.int64)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), lengths)
    offsets = np.arange(1, t + 1, dtype=np.uint64) * _GOLDEN
    for turn in range(t):
        if not len(values):
            return table
        hashed = mixed(values + offsets[turn])
        bins = ((hashed >> np.uint64(32)) * np.uint64(t)) >> np.uint64(32)
        np.minimum.at(flat, owner * t + bins.astype(np.int64), np.uint64(turn << 32) | (hashed & _LOW))
        if turn % 4 == 0 or turn < 8:
            still = (table == ~np.uint64(0)).any(axis=1)[owner]
            values, owner = values[still], owner[still]
    for row in np.unique(owner):
        empty = np.flatnonzero(table[row] == ~np.uint64(0))
        turns = (empty + t).astype(np.uint64)
        hashed = mixed(sets[row][None, :] + (turns[:, None] + np.uint64(1)) * _GOLDEN) & _LOW
        table[row, empty] = (turns << np.uint64(32)) | hashed.min(axis=1)
    return table


def _sketched(docs: DataFrame, n_words: int) -> DataFrame:
    """Per document: set size, a 128-bit signature of the set, band hashes, and one bit of each bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = list(shingle_sets(part.column(1).to_pylist(), n_words))
                table = sketches(sets)
                bands = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(sets), 1), dtype=np.uint64)
                for row in range(BAND_ROWS):
                    bands = mixed(bands * _GOLDEN + table[:, row::BAND_ROWS])
                bits = np.packbits((mixed(table) & np.uint64(1)).astype(np.uint8), axis=1)
                bits = np.pad(bits, ((0, 0), (0, 32 - bits.shape[1]))).view(np.int64)
                sums = np.array([[mixed(s + _GOLDEN).sum(), mixed(s ^ _GOLDEN).sum()] for s in sets], dtype=np.uint64)
                lists = lambda x: pa.ListArray.from_arrays(
                    np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.view(np.int64).reshape(-1))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), lists(sums), lists(bands), lists(bits)],
                    names=["doc_id", "n_shingles", "signature", "bands", "bits"],
                )

    return docs.mapInArrow(
        run, "doc_id long, n_shingles long, signature array<long>, bands array<long>, bits array<long>"
    )


def _linked(pairs: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full shingle sets are similar enough.

    The texts of all b with the same a come in the order of a, in parts of
    bounded size, each after the text of a; a task holds one set of a at a time.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_PART).cast("int").alias("parts"))
    members = pairs.join(sizes, "a").select(
        F.col("b").alias("doc_id"), "a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.lit(1).alias("turn")
    )
    heads = sizes.select(
        F.col("a").alias("doc_id"), "a", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(0).alias("turn")
    )
    texts = docs.join(staged(members.unionByName(heads)), "doc_id")
    ordered = texts.repartition("a", "part").sortWithinPartitions("a", "part", "turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            heads, ids, turns = (batch.column(name).to_pylist() for name in ("a", "doc_id", "turn"))
            found = []
            for a, b, turn, other in zip(heads, ids, turns, shingle_sets(batch.column("text").to_pylist(), n_words), strict=True):
                if not turn:
                    own = other
                    continue
                common = len(np.intersect1d(own, other, assume_unique=True))
                if 100 * common >= percent * (len(own) + len(other) - common):
                    found.append((a, b))
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return staged(ordered.select("a", "turn", "doc_id", "text").mapInArrow(run, "a long, b long"))


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes allow the similarity, and the sketches are within five standard errors of it."""
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    unlike = sum(F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(4))
    chance = (1 - percent / 100) / 2
    return sizes & (unlike <= COORDINATES * chance + 5 * (COORDINATES * chance * (1 - chance)) ** 0.5)


def _undecided(members: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Documents of buckets whose leader did not link all members, by family.

    A family is made of all such buckets whose leaders are in one component.
    ``apart`` marks its documents in other components. Families of two are
    left out: their only pair has been compared.
    """
    led = found.select(F.col("id").alias("leader"), F.col("component").alias("family"))
    placed = members.join(found, "id", "left").join(led, "leader", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"), F.coalesce("family", "leader").alias("family")
    )
    placed = staged(placed.withColumn("apart", F.col("component") != F.col("family")))
    own = placed.join(placed.where("apart").select("band").distinct(), "band", "left_semi")
    rows = own.groupBy("family", "id", "component").agg(F.max("apart").alias("apart"))
    rows = staged(rows.join(classes.select("id", "n_shingles"), "id"))
    sizes = rows.groupBy("family").agg(
        F.count("*").alias("n"),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"),
        F.ceil(F.sum(F.when(F.col("apart"), F.col("n_shingles"))) / BLOCK_SHINGLES).cast("int").alias("apart_parts"),
    )
    return staged(rows.join(sizes.where("n > 2").drop("n"), "family"))


def _linked_in_families(rows: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links between documents set apart and members of other components in their family.

    Both sides come in blocks of bounded size, and each pair of blocks is one
    group. The sizes of all intersections with a set are counted at once.
    Returned are the pairs of components (a, b) that a link joins.
    """
    part, apart_part = (F.pmod(F.xxhash64("id"), F.col(n)).cast("int") for n in ("parts", "apart_parts"))
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = rows.where("apart").select("family", "id", "component", apart_part.alias("own"), blocks("parts").alias("other"), F.lit(True).alias("asks"))
    among = rows.select("family", "id", "component", blocks("apart_parts").alias("own"), part.alias("other"), F.lit(False).alias("asks"))
    texts = docs.join(asked.union(among).withColumnRenamed("id", "doc_id"), "doc_id")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = np.empty(len(block), dtype=object)
        sets[:] = list(shingle_sets(block["text"], n_words))
        asks, component = block["asks"].to_numpy(), block["component"].to_numpy()
        others = np.flatnonzero(~asks & np.array([len(s) > 0 for s in sets], dtype=bool))
        found = []
        if len(others):
            lengths = np.array([len(sets[i]) for i in others])
            known, code = np.unique(np.concatenate(sets[others]), return_inverse=True)
            starts = np.cumsum(lengths) - lengths
            for i in np.flatnonzero(asks):
                inside = np.zeros(len(known), dtype=np.int32)
                at = np.minimum(np.searchsorted(known, sets[i]), len(known) - 1)
                inside[at[known[at] == sets[i]]] = 1
                common = np.add.reduceat(inside[code], starts)
                near = others[100 * common >= percent * (lengths + len(sets[i]) - common)]
                near = near[component[near] != component[i]]
                found += [(component[i], other) for other in np.unique(component[near])]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return staged(texts.groupBy("family", "own", "other").applyInPandas(compare, "a long, b long"))


def near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over similar documents) and ``kept`` (whether that
    is the document itself). NULL, empty and blank texts have no shingles and
    are linked with nothing. Ids should be unique; equal rows are equal in the
    result, and a row without an id can only be linked by an equal set.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = staged(_sketched(source, n_words))
    classes = staged(
        sketched.where("n_shingles > 0")
        .groupBy("signature", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    entries = classes.where("id is not null").select("id", F.explode("bands").alias("band"))
    buckets = staged(entries.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"))
    members = staged(entries.join(buckets, "band"))

    sketch = lambda side: classes.select(
        F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")
    )
    stars = members.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    likely = stars.join(sketch("b"), "b").join(sketch("a"), "a").where(_may_be_similar(percent)).select("a", "b")
    links = _linked(staged(likely), source, n_words, percent)

    found = connected_components(links)
    rest = _undecided(members, classes, found)
    if not rest.isEmpty():
        joined = connected_components(_linked_in_families(rest, source, n_words, percent))
        joined = joined.select(F.col("id").alias("component"), F.col("component").alias("whole"))
        all_ids = classes.select("id").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        found = all_ids.join(joined, "component", "left").select("id", F.coalesce("whole", "component").alias("component"))

    of_class = staged(
        classes.join(found, "id", "left").select("signature", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )
    result = sketched.join(of_class, ["signature", "n_shingles"], "left")
    component_id = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )
