"""Phrases whose words occur together much more often than apart, for each language.

Every prefix keys a stripe: a counter of the words that follow it. Tasks build
the stripes of their texts, and Spark merges them entry by entry, so that a
prefix with very many following words is never one task's burden. The merged
stripes hold all that is needed: an entry counts a phrase, the stripe of the
empty prefix sums to all words, and the largest entries above a phrase tell
whether a longer one contains nearly all of its occurrences.

Most phrases of a corpus are rare, and only frequent ones matter. So the texts
are first read once for each length, to count hashes of phrases. A phrase can
only be frequent if both its phrases of one word less are, so each turn passes
over the rest. The frequent hashes go into a filter of fixed size, which may let
some rare phrases pass but never stops a frequent one; the stripes then hold
exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .hash_filter import empty_filter, passes, with_hashes
from .phrases import WordReader, Words
from .text import hashed_words, mixed

LONGEST = 4
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _language_hashes(langs: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs], dtype=np.uint64)


def _phrase_hashes(words: Words, langs: np.ndarray) -> Iterator[np.ndarray]:
    """For phrases of 1, 2, ... words: a hash of language and words for each place where one could begin."""
    of_word, _ = hashed_words(words.flat, b" ")
    value = langs[words.row]
    for k in range(min(LONGEST, len(of_word))):
        value = mixed(value[: len(of_word) - k] * _GOLDEN + of_word[k:])
        yield value


def frequent_phrases(texts: DataFrame, min_count: int) -> np.ndarray:
    """The filter of all phrases that occur in ``texts`` (lang, text) at least ``min_count`` times."""
    known = empty_filter()
    for n in range(1, LONGEST + 1):
        shared = texts.sparkSession.sparkContext.broadcast(known)

        def count(batches: Iterator[pa.RecordBatch], n: int = n, shared=shared) -> Iterator[pa.RecordBatch]:
            reader = WordReader(b" \t", PIECE_ENDS, context=n - 1)
            for batch in batches:
                langs = _language_hashes(batch.column(0).to_pylist())
                for words in reader.blocks(batch.column(1).cast(pa.binary()).to_pylist()):
                    hashes = list(_phrase_hashes(words, langs))
                    if len(hashes) < n:
                        continue
                    whole = (words.run[: len(hashes[n - 1])] == words.run[n - 1 :]) & words.fresh[n - 1 :]
                    if n > 1:
                        frequent = passes(shared.value, hashes[n - 2])
                        whole &= frequent[:-1] & frequent[1:]
                    code, found = pd.factorize(hashes[n - 1][whole])
                    columns = [pa.array(found.view(np.int64)), pa.array(np.bincount(code, minlength=len(found)))]
                    yield pa.RecordBatch.from_arrays(columns, names=["hash", "n"])

        counted = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        known = with_hashes(known, counted.where(F.col("n") >= min_count))
    return known


def _block_stripes(
    words: Words, single: np.ndarray, names: np.ndarray, langs: list[str], frequent: np.ndarray, n: int
) -> pa.RecordBatch:
    """The stripes of one block: for each language and prefix of ``n - 1`` words, what follows it and how often.

    ``single`` numbers the words by their ``names``. Words that aren't frequent
    share the NULL entry of the empty prefix.
    """
    at = np.flatnonzero((words.run[: len(frequent)] == words.run[n - 1 :]) & words.fresh[n - 1 :] & (frequent | (n == 1)))
    lang, lang_names = pd.factorize(np.array(langs, dtype=object))
    prefix = lang[words.row[at]].astype(np.int64)
    for k in range(n - 1):
        prefix = pd.factorize(prefix * len(names) + single[at + k])[0]
    following = np.where(frequent[at], single[at + n - 1], len(names))
    entry = pd.factorize(prefix * (len(names) + 1) + following)[0]
    first = np.zeros(entry.max(initial=-1) + 1, dtype=np.int64)
    first[entry[::-1]] = np.arange(len(at))[::-1]
    order = np.argsort(prefix[first], kind="stable")
    first, counts = first[order], np.bincount(entry)[order]
    begins = np.flatnonzero(np.diff(prefix[first], prepend=-1))
    offsets = pa.array(np.r_[begins, len(first)], pa.int32())
    heads = at[first[begins]]
    text = [words.flat[words.starts[a] : words.ends[a + n - 2]].tobytes() if n > 1 else b"" for a in heads]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(lang_names[lang[words.row[heads]]], pa.string()),
            pa.array(text, pa.binary()),
            pa.ListArray.from_arrays(offsets, pa.array(np.append(names, None)[following[first]], pa.binary())),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
        ],
        names=["lang", "prefix", "words", "counts"],
    )


def stripes(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """Merged stripes of ``texts`` (lang, text): how often each ``next`` word follows each ``prefix``.

    Only phrases that pass the filter ``known`` have entries of their own. The
    entries of the empty prefix count words; what is not in the filter is NULL there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(b" \t", PIECE_ENDS, context=LONGEST - 1)
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for words in reader.blocks(batch.column(1).cast(pa.binary()).to_pylist()):
                single, names = pd.factorize(np.array(words.split(), dtype=object))
                for n, hashes in enumerate(_phrase_hashes(words, _language_hashes(langs)), 1):
                    yield _block_stripes(words, single, names, langs, passes(shared.value, hashes), n)

    built = texts.mapInArrow(build, "lang string, prefix binary, words array<binary>, counts array<long>")
    entries = built.select("lang", "prefix", F.explode(F.arrays_zip("words", "counts")).alias("entry"))
    merged = entries.groupBy("lang", "prefix", F.col("entry.words").alias("next")).agg(F.sum("entry.counts").alias("a"))
    return merged.withColumns({"prefix": F.col("prefix").cast("string"), "next": F.col("next").cast("string")})


def _scored(counts: DataFrame) -> DataFrame:
    """Each phrase of several words with the cut that holds it together least: parts' counts ``l``, ``r``, and ``score``."""
    cuts = counts.where("n_words > 1").select("lang", "phrase", "n_words", "a", F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
    cuts = cuts.withColumns(
        {"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - n_words)")}
    )
    part = lambda text, count: counts.select("lang", F.col("phrase").alias(text), F.col("a").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)"))
    weakest = cuts.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "n_words", "a", "cut.l", "cut.r", "cut.score")


def _longest_shares(counts: DataFrame) -> DataFrame:
    """For each phrase inside longer ones the largest count of those, ``longer``."""
    words = F.split("phrase", " ")
    inner = [
        F.when(F.col("n_words") >= begin + size + (begin == 0), F.array_join(F.slice(words, begin + 1, size), " "))
        for size in range(2, LONGEST)
        for begin in range(LONGEST - size + 1)
    ]
    inside = counts.where("n_words > 2").select("lang", F.explode(F.array(*inner)).alias("phrase"), "a")
    return inside.where("phrase is not null").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(
    docs: DataFrame, min_count: int = 30, subsumed_percent: int = 80, first: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``first`` phrases of two to four words of each language, by how firmly their words belong together.

    Phrases lie within pieces of text between punctuation marks or line ends,
    and occur at least ``min_count`` times. A phrase is left out if a longer
    one has ``subsumed_percent`` of its occurrences or more. The score is twice
    the phrase's count ``a`` over the counts ``l`` and ``r`` of its two parts,
    in millionths, at the cut where that is lowest. ``n`` counts all words of
    the language. A NULL language is ``und``; NULL and empty texts have no words.
    """
    language = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(language.alias("lang"), F.col(text).cast("string").alias("text")).where("text is not null")
    merged = materialize(stripes(texts, frequent_phrases(texts, min_count)), "stripes")
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    counts = merged.where(F.col("next").isNotNull() & (F.col("a") >= min_count)).select("lang", phrase.alias("phrase"), "a")
    counts = counts.withColumn("n_words", F.size(F.split("phrase", " ")))

    covered = F.coalesce(F.col("longer") * 100 >= F.col("a") * subsumed_percent, F.lit(False))
    kept = _scored(counts).join(_longest_shares(counts), ["lang", "phrase"], "left").where(~covered)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    totals = merged.where("prefix = ''").groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
