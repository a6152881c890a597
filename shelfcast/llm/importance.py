"""Draw the documents that look most like a target corpus, by importance resampling.

A text is the bag of its runs of one to three words, hashed into buckets. A
bucket's gain tells how much more often it occurs in the target than in the
documents, as a smoothed log ratio in thousandths. A document's weight is the
sum of its gains; with a random draw added (Gumbel noise, fixed by the seed and
the document's id), the documents with the highest scores are a sample without
replacement, drawn in proportion to their importance.

Texts are read twice, once for the bucket counts and once for the weights:
keeping the buckets of all features would take more space than the texts.
Only the gains, whose number is fixed, pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.indexing import with_row_number
from ..sources.sinks import materialize
from .crc import crc32
from .phrases import WordReader, phrases

BUCKETS = 10_000
LONGEST = 3
NOT_LETTERS_OR_DIGITS = bytes(b for b in range(128) if not chr(b).isalnum())


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every feature, for one length of phrase in one block at a time."""
    reader = WordReader(NOT_LETTERS_OR_DIGITS, context=LONGEST - 1)
    for words in reader.blocks(texts.cast(pa.binary()).to_pylist()):
        for found in phrases(words, LONGEST):
            hashed = crc32(words.flat, words.starts[found.first], words.ends[found.first + found.n - 1])
            yield words.row[found.at], (hashed % np.uint32(BUCKETS)).astype(np.int64)[found.code]


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, bucket in _features(batch.column(0)):
                total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share of the target to its share of the documents, in thousandths."""
    all_own, all_target = float(own.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((float(t + 1) * all_own) / (float(s + 1) * all_target) for s, t in zip(own, target, strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def weight(text: Column, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` and ``weight`` of a text as one struct; all 0 for NULL and texts without words."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        names = ["n_words", "n_features", "weight"]
        found = np.zeros((3, len(texts)), dtype=np.int64)
        for turn, (row, bucket) in enumerate(_features(texts)):
            n = np.bincount(row, minlength=len(texts))
            found[0] += n if turn % LONGEST == 0 else 0
            found[1] += n
            np.add.at(found[2], row, gains[bucket])
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=names)

    return weigh(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id; a missing id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rank the ``percent`` of all documents with at least ``min_words`` words that score highest.

    Returns for every row ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1; NULL if not drawn). Ties go to the smaller
    id, missing ids last; rows with equal ids are ranked in any order. NULL
    texts have no features and weight 0. An empty target only counts what is
    common in the documents against them.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    found = docs.select(F.col(doc_id).alias("doc_id"), weight(F.col(text).cast("string"), gains).alias("found"))
    scored = materialize(
        found.select("doc_id", "found.*").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scored"
    )
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = with_row_number(scored.where(eligible), order, name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
