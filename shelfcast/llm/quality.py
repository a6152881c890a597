"""Quality classification by co-training two views of a document.

The text view sees which words occur. The metadata view sees the source, the
language, the length and the layout (shares of capitals, digits, symbols, line
breaks and repeated words). Both are logistic models over hashed features,
first trained on the same labelled documents. In each round, each view scores
all unlabelled documents and labels those it is most confident about, and the
other view learns from them too. At the end each view is calibrated on labelled
documents it did not learn from, and the calibrated views are combined.

Fewer than about ``2 * SAMPLE_ROWS`` labelled documents, chosen by a hash of the
id, are learnt from one by one; all others count as unlabelled. The labels that
the views exchange grow with the corpus. So they stay on the executors, and only
the number of good and of bad documents with each feature comes back. Every
document is scored, over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import staged
from .text import ASCII_NON_LETTERS, WHITE_SPACE, mixed, word_hashes

SAMPLE_ROWS = 20_000
BUCKETS = 1 << 20
MIN_LABELS = 20
ROUNDS = 4
EXCHANGED_SHARE = 0.02  # of all unlabelled documents, for each view; every round adds as much
# Weight of an exchanged label, and the limit for all of them together, against the given labels. It is small since
# each feature of a document counts by itself.
EXCHANGED_WEIGHT = 0.05
MIN_EVIDENCE = 4.0  # standard errors between the classes for a feature to count
_VIEWS = ("text", "metadata")

# Kinds of bytes: 0 other, 1 capital, 2 digit, 3 white space, 4 symbol that prose rarely has.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[list(WHITE_SPACE)] = 3
_KINDS[list(b"#$%&*+/<=>@[\\]^_`{|}~!")] = 4


@dataclass(frozen=True)
class View:
    """A logistic model over feature buckets, with the scale and shift that calibrate it."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def raw(self, features: list[np.ndarray]) -> np.ndarray:
        return _sums(self.weights, features) + self.bias

    def logit(self, features: list[np.ndarray]) -> np.ndarray:
        return self.raw(features) * self.scale + self.shift


@dataclass(frozen=True)
class QualityModel:
    views: tuple[View, View]
    prior: float  # logit of the share of good documents


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _sums(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Sum of the weights of each row's features, whatever the rows beside it."""
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    joint = np.concatenate([*features, np.zeros(0, np.uint32)])
    return np.bincount(owner, weights[joint], len(features))


def features(rows: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Feature buckets of the text view and of the metadata view of each row (text, source, lang)."""
    words = [np.unique((h >> np.uint64(44)).astype(np.uint32)) for h in word_hashes(rows["text"], ASCII_NON_LETTERS)]
    layout = []
    for text, source, lang, hashes in zip(
        rows["text"], rows["source"], rows["lang"], word_hashes(rows["text"]), strict=True
    ):
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        kinds = np.bincount(_KINDS[raw], minlength=5) / max(len(raw), 1)
        lines = np.count_nonzero(raw == 10) / max(len(hashes), 1)
        repeated = 1 - len(np.unique(hashes)) / max(len(hashes), 1)
        shares = np.array([*kinds[1:], lines, repeated])
        levels = np.append(np.floor(np.log2(shares * 1024 + 1)), len(raw).bit_length())
        values = [f"{i}:{int(level)}" for i, level in enumerate(levels)]
        layout.append([*values, f"source:{source}", f"lang:{lang}", f"repeated:{int(repeated * 20)}"])
    flat = next(word_hashes(["\n".join(v.replace(" ", "_").replace("\n", "_") for row in layout for v in row)]), None)
    buckets = (mixed(flat) >> np.uint64(44)).astype(np.uint32) if len(layout) else np.zeros(0, np.uint32)
    width = len(layout[0]) if layout else 1
    return words, list(buckets.reshape(-1, width))


def fit_view(rows: list[np.ndarray], good: np.ndarray, exchanged: np.ndarray, steps: int = 300) -> View:
    """Logistic regression on the features that differ between the classes by more than chance.

    ``exchanged`` counts the bad and the good documents that the other view has
    labelled: those with each feature, and all of them in the last place. They
    draw the weight of a feature towards its log odds among these documents.
    """
    told = exchanged * (EXCHANGED_WEIGHT * min(1.0, len(good) / max(exchanged[:, -1].sum(), 1)))
    size = np.array([good.sum(), (~good).sum()]) + told[::-1, -1]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    joint = np.concatenate([*rows, np.zeros(0, np.uint32)])
    in_good = np.bincount(joint, good[owner], BUCKETS) + told[1, :-1]
    in_all = np.bincount(joint, minlength=BUCKETS) + told[:, :-1].sum(axis=0)
    share = in_all / size.sum()
    error = np.sqrt(np.maximum(share * (1 - share), 0) * (1 / max(size[0], 1) + 1 / max(size[1], 1)))
    gap = np.abs(in_good / max(size[0], 1) - (in_all - in_good) / max(size[1], 1))
    used = np.flatnonzero((gap > MIN_EVIDENCE * error) & (in_all >= 5))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    known = place[joint] >= 0
    owner, column = owner[known], place[joint[known]]
    told_good, told_all = told[1, used], told[:, used].sum(axis=0)
    told_odds = np.log((told[1, -1] + 0.5) / (told[0, -1] + 0.5))
    coefficients, momentum = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    scale = np.sqrt(np.append(in_all[used], size.sum())) * np.sqrt(size.sum())
    for _ in range(steps):
        score = np.bincount(owner, coefficients[column], len(rows)) + coefficients[-1]
        wrong = _chance(score) - good
        gradient = np.append(np.bincount(column, wrong[owner], len(used)), wrong.sum())
        gradient[:-1] += 0.5 * coefficients[:-1] + told_all * _chance(coefficients[:-1] + told_odds) - told_good
        momentum = 0.9 * momentum - gradient / scale
        coefficients = coefficients + momentum
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[used] = coefficients[:-1]
    return View(weights, float(coefficients[-1]))


def _calibrated(view: View, rows: list[np.ndarray], good: np.ndarray) -> View:
    """Scale and shift the view's logits so that they fit documents it has not learnt from."""
    raw, a, b = view.raw(rows), 1.0, 0.0
    spread = max(raw.std(), 1e-6)
    for _ in range(500):
        wrong = _chance(a * raw + b) - good
        a -= 0.5 * ((wrong * raw).mean() + 0.01 * (a - 1)) / max(spread, 1) ** 2
        b -= 0.5 * wrong.mean()
    return View(view.weights, view.bias, max(a, 0.0), b)


def _rows(found: pd.DataFrame) -> list[list[np.ndarray]]:
    """Feature buckets of each view, from their stored form."""
    return [[np.frombuffer(row, np.uint32) for row in found[view]] for view in _VIEWS]


def _confident(unlabelled: DataFrame, views: list[View], share: float, good_share: float) -> list[list[float]] | None:
    """For each view, the scores below and above which its most confident ``share`` of all documents lies."""

    @F.pandas_udf("text double, metadata double")
    def scores(text: pd.Series, metadata: pd.Series) -> pd.DataFrame:
        rows = _rows(pd.DataFrame({"text": text, "metadata": metadata}))
        return pd.DataFrame({name: view.raw(r) for name, view, r in zip(_VIEWS, views, rows, strict=True)})

    ends = [share * (1 - good_share), 1 - share * good_share]
    scored = unlabelled.select(scores(*_VIEWS).alias("scores"))
    cuts = scored.agg(*[F.percentile_approx(f"scores.{view}", ends, 100_000) for view in _VIEWS]).first()
    return None if cuts[0] is None else [list(c) for c in cuts]


def exchanged_labels(unlabelled: DataFrame, views: list[View], share: float, good_share: float) -> np.ndarray:
    """What each view learns from the other: the number of bad and good documents with each feature.

    The result has the shape (view, class, feature), and the number of documents
    behind the last feature. A document counts as good only if neither view objects.
    """
    shape = (2, 2, BUCKETS + 1)
    total = np.zeros(shape)
    cuts = _confident(unlabelled, views, share, good_share)
    if cuts is None:
        return total

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            rows = _rows(batch)
            scores = [view.raw(r) for view, r in zip(views, rows, strict=True)]
            for teacher, pupil in ((0, 1), (1, 0)):
                low, high = cuts[teacher]
                bad = (scores[teacher] <= low) & (scores[teacher] < 0)
                good = (scores[teacher] >= high) & (scores[teacher] > 0) & (scores[pupil] > 0)
                for label, chosen in enumerate((bad, good)):
                    picked = [rows[pupil][i] for i in np.flatnonzero(chosen)]
                    np.add.at(counts[pupil, label], np.concatenate([*picked, np.zeros(0, np.uint32)]), 1)
                    counts[pupil, label, -1] += len(picked)
        places = np.flatnonzero(counts)
        yield pd.DataFrame({"place": places, "n": counts.ravel()[places]})

    # One row for each feature, view and class: bounded by the number of buckets.
    counted = unlabelled.select(*_VIEWS).mapInPandas(count, "place long, n long")
    found = counted.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total.ravel()[found["place"].to_numpy(dtype=np.int64)] = found["n"]
    return total


def co_train(labelled: list[list[np.ndarray]], good: np.ndarray, unlabelled: DataFrame) -> QualityModel:
    """Train both views on the features of ``labelled`` documents and on all ``unlabelled`` ones (text, metadata).

    With fewer than ``MIN_LABELS`` labels the model knows nothing: it rates every document 0.5.
    """
    if len(good) < MIN_LABELS:
        unknown = View(np.zeros(BUCKETS, dtype=np.float32), 0.0)
        return QualityModel((unknown, unknown), 0.0)
    held_out = np.arange(len(good)) % 4 == 0
    own = [[row for row, out in zip(view, held_out, strict=True) if not out] for view in labelled]
    out = [[row for row, out in zip(view, held_out, strict=True) if out] for view in labelled]
    share = float(np.clip(good.mean(), 0.01, 0.99))
    views = [fit_view(rows, good[~held_out], np.zeros((2, BUCKETS + 1))) for rows in own]
    for number in range(1, ROUNDS + 1):
        exchanged = exchanged_labels(unlabelled, views, number * EXCHANGED_SHARE, share)
        views = [fit_view(rows, good[~held_out], told) for rows, told in zip(own, exchanged, strict=True)]
    calibrated = [_calibrated(view, rows, good[held_out]) for view, rows in zip(views, out, strict=True)]
    return QualityModel(tuple(calibrated), float(np.log(share / (1 - share))))


def train(docs: DataFrame, labels: DataFrame, good: Column) -> QualityModel:
    """Learn from ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id and what ``good`` reads).

    ``good`` is true for labels of documents worth keeping; labels where it is
    NULL count as unlabelled. Of several labels of a document, one against it decides.
    """
    known = labels.select("doc_id", good.alias("good")).dropna().groupBy("doc_id").agg(F.bool_and("good").alias("good"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, metadata = features(batch)
            found = {"text": [r.tobytes() for r in text], "metadata": [r.tobytes() for r in metadata]}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **found})

    classes = max(1, known.count() // SAMPLE_ROWS)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(classes)) == 0)
    found = docs.select("doc_id", "text", "source", "lang").mapInPandas(extract, "doc_id long, text binary, metadata binary")
    # Broadcast: the sample of labels is bounded, so no document moves to meet its label.
    rows = staged(found.join(F.broadcast(chosen), "doc_id", "left"))
    sample = rows.where(F.col("good").isNotNull()).toPandas().sort_values("doc_id", kind="stable")
    return co_train(_rows(sample), sample["good"].to_numpy(dtype=bool), rows.where(F.col("good").isNull()))


def with_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (probability that a document is worth keeping), ``kept`` and the score of each view.

    Texts that are NULL or have no word get score 0. Columns of these names
    are replaced; ``docs`` needs text, source and lang.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("text_score double, metadata_score double, score double")
    def rate(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.DataFrame:
        model = shared.value
        found = features(pd.DataFrame({"text": text, "source": source, "lang": lang}))
        logits = [view.logit(rows) for view, rows in zip(model.views, found, strict=True)]
        chance = [_chance(x) for x in (*logits, logits[0] + logits[1] - model.prior)]
        empty = np.array([not isinstance(t, str) or not t.strip() for t in text], dtype=bool)
        names = ("text_score", "metadata_score", "score")
        return pd.DataFrame({name: np.where(empty, 0.0, x) for name, x in zip(names, chance, strict=True)})

    rated = docs.withColumn("__rate", rate("text", "source", "lang"))
    names = ("score", "text_score", "metadata_score")
    return rated.withColumns(
        {name: F.col(f"__rate.{name}") for name in names} | {"kept": F.col("__rate.score") >= threshold}
    ).drop("__rate")
