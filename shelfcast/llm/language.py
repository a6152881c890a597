"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and every run of characters other than letters counts
as one space. Each n-gram of one to three characters is hashed into a fixed
number of buckets. Training sums the bucket counts per language in Spark; the
model is the matrix of log probabilities, whose size (languages x buckets)
does not grow with the corpus, and which is broadcast. A task scores whole
batches with numpy: it looks up the buckets of all n-grams of a batch and sums
them per text. Long texts are read in blocks, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
NGRAMS = (1, 2, 3)
BLOCK_CHARS = 1 << 21
UNDETERMINED = "und"
_MIX = np.uint32(0x9E3779B1)  # odd, so that multiplying permutes 32-bit values


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every bucket (columns) in every language (rows), and of the languages."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


@lru_cache(maxsize=1)
def _folded_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def _blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of (row numbers, where each text starts and ends, letters), each of bounded size.

    Behind each text lie a few spaces, so that its last n-grams don't reach into
    the next text; n-grams that begin there belong to no text.

    A text longer than a block comes in several parts, which overlap by the
    longest n-gram less one.
    """
    table, rows, parts, size = _folded_letters(), [], [], 0
    for row, text in enumerate(texts):
        if not isinstance(text, str) or not text:
            continue
        for start in range(0, len(text), BLOCK_CHARS):
            part = text[max(0, start - max(NGRAMS) + 1) : start + BLOCK_CHARS]
            points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            letters = table[points]
            letters = letters[(letters != 0) | np.r_[True, letters[:-1] != 0]]
            if not letters.any():
                continue
            rows.append(row)
            parts += [letters, np.zeros(max(NGRAMS) - 1, dtype=np.uint32)]
            size += len(letters) + max(NGRAMS) - 1
            if size >= BLOCK_CHARS:
                yield _joined(rows, parts)
                rows, parts, size = [], [], 0
    if rows:
        yield _joined(rows, parts)


def _joined(rows: list[int], parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    bounds = np.cumsum([0, *map(len, parts)])
    return np.array(rows), bounds[:-1:2], bounds[1::2], np.concatenate(parts)


def _buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """The bucket of the n-gram that begins at each position, for every length of n-gram."""
    shift = np.uint32(32 - (BUCKETS.bit_length() - 1))
    value = np.zeros(len(letters), dtype=np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        following = letters[n - 1 :]
        value = (value[: len(following)] + following + np.uint32(n)) * _MIX
        value ^= value >> np.uint32(15)
        if n in NGRAMS:
            yield np.pad((value * _MIX) >> shift, (0, n - 1))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row with a text and a language.

    The driver receives one row of counts per language. Rows without text,
    letters or language teach nothing; without any rows the model is empty.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        seen: dict[str, int] = {}
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                total = totals.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
                seen[language] = seen.get(language, 0) + len(texts)
                for _, starts, ends, letters in _blocks(texts):
                    own = np.repeat(np.arange(2 * len(starts)) % 2 == 0, np.diff(np.c_[starts, ends].ravel(), append=len(letters)))
                    for bucket in _buckets(letters):
                        total += np.bincount(bucket[own], minlength=BUCKETS)
        for language, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": language, "bucket": [-1, *used], "n": [seen[language], *total[used]]})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (
        labelled.mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("n"))
        .orderBy("lang")
        .toPandas()
    )
    table = np.full((len(counts), BUCKETS), smoothing)
    prior = np.ones(len(counts))
    for row, (buckets, n) in enumerate(zip(counts["buckets"], counts["n"], strict=True)):
        buckets, n = np.asarray(buckets), np.asarray(n)
        prior[row] = n[buckets < 0].sum()
        table[row, buckets[buckets >= 0]] += n[buckets >= 0]
    log_prob = np.log(table) - np.log(table.sum(axis=1, keepdims=True))
    return LanguageModel(tuple(counts["lang"]), np.log(prior / max(prior.sum(), 1)), log_prob.astype(np.float32))


def expected_fit(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of the log probability of an n-gram in texts of each language."""
    log_prob = model.log_prob.astype(np.float64)
    mean = (np.exp(log_prob) * log_prob).sum(axis=1)
    return mean, np.sqrt((np.exp(log_prob) * (log_prob - mean[:, None]) ** 2).sum(axis=1))


def classify(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    shortfall: str | None = None,
    lang_pred: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to every row, under these names or others.

    ``score`` only compares the languages of the model: a text in another one
    can score 1. ``shortfall`` names a column that tells such texts: by how much
    the mean log probability of the text's n-grams lies below that of the
    training texts, beyond what chance explains in a text of this length.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text under an empty model. Equal scores go to the first language by name.
    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    expected, deviation = expected_fit(model)

    @F.pandas_udf("lang_pred string, score double, shortfall double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        total = np.zeros((len(model.languages), len(texts)))
        n_grams = np.zeros(len(texts))
        for rows, starts, ends, letters in _blocks(texts) if model.languages else ():
            np.add.at(n_grams, rows, len(NGRAMS) * (ends - starts))
            bounds = np.c_[starts, ends].ravel()
            buckets = list(_buckets(letters))
            for language, weights in enumerate(model.log_prob):
                sums = sum(np.add.reduceat(weights[b], bounds, dtype=np.float64)[::2] for b in buckets)
                np.add.at(total[language], rows, sums)
        if not model.languages:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "shortfall": 0.0}, index=texts.index)
        has_letters = n_grams > 0
        mean = total / np.maximum(n_grams, 1)
        total += model.log_prior[:, None]
        best = total.argmax(axis=0)
        score = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        names = np.array(model.languages, dtype=object)[best]
        # The n-grams that begin at one character depend on each other, so they count as one.
        chance = 3 * deviation[best] / np.sqrt(np.maximum(n_grams / len(NGRAMS), 1))
        below = np.maximum(expected[best] - mean[best, np.arange(len(texts))] - chance, 0)
        return pd.DataFrame(
            {
                "lang_pred": np.where(has_letters, names, UNDETERMINED),
                "score": np.where(has_letters, score, 0.0),
                "shortfall": np.where(has_letters, below, 0.0),
            }
        )

    found = docs.withColumn("__language", predict(F.col(text)))
    added = {lang_pred: "lang_pred", score: "score"} | ({shortfall: "shortfall"} if shortfall else {})
    return found.withColumns({name: F.col(f"__language.{field}") for name, field in added.items()}).drop("__language")
