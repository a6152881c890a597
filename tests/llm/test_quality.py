"""Held-out accuracy of the co-trained quality classifier, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import quality


def made_up(n, seed):
    """Invented documents: a bad word marks toxic ones, symbols mark those of low quality."""
    r = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "ner", "su") for b in ("ta", "ri", "von", "pel", "dos", "qua")]
    rows = []
    for i in range(n):
        words, toxic, low = r.choices(vocabulary, k=r.randrange(20, 90)), r.random() < 0.15, r.random() < 0.15
        if toxic:
            words[r.randrange(len(words))] = "nastyword"
        text = " ".join(w + "$$$" if low and r.random() < 0.7 else w for w in words)
        rows.append((i + seed * 100_000, text, f"src{r.randrange(3)}", "en", int(not low), int(toxic)))
    return rows


SCHEMA = "doc_id long, text string, source string, lang string, quality int, toxic int"


def test_held_out_accuracy_and_odd_rows(spark):
    seen, unseen = (spark.createDataFrame(made_up(900, s), SCHEMA) for s in (1, 2))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = seen.where("doc_id % 3 > 0").select("doc_id", "quality", "toxic")
    model = quality.train(seen.drop("quality", "toxic"), labels, good)
    found = quality.with_quality(unseen.withColumn("score", F.lit("x")), model).withColumn("good", good).collect()
    assert len(found) == 900
    assert sum(r.kept == r.good for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, None, None), (2, "", "s", "en"), (3, " \n", None, "en"), (4, "lota", None, None)], "doc_id long, text string, source string, lang string")
    rated = {r.doc_id: (r.score, r.kept) for r in quality.with_quality(odd, model).collect()}
    assert rated[1] == rated[2] == rated[3] == (0.0, False) and rated[4][0] > 0
    assert quality.with_quality(odd.limit(0), model).count() == 0


def test_views_learn_from_all_unlabelled_documents(spark):
    """Labels exchanged over many partitions equal those counted in one place."""
    seen = spark.createDataFrame(made_up(600, 4), SCHEMA).toPandas()
    text, metadata = quality.features(seen)
    good = ((seen["quality"] == 1) & (seen["toxic"] == 0)).to_numpy()
    none = np.zeros((2, quality.BUCKETS + 1))
    views = [quality.fit_view(rows, good, none) for rows in (text, metadata)]
    stored = [(a.tobytes(), b.tobytes()) for a, b in zip(text, metadata)]
    table = spark.createDataFrame(stored, "text binary, metadata binary")
    found = quality.exchanged_labels(table.repartition(5), views, 0.2, 0.75)
    scores = [view.raw(rows) for view, rows in zip(views, (text, metadata))]
    for teacher, pupil, rows in ((0, 1, metadata), (1, 0, text)):
        ordered = np.sort(scores[teacher])
        low, high = ordered[int(np.ceil(600 * 0.05)) - 1], ordered[int(np.ceil(600 * 0.85)) - 1]
        bad = (scores[teacher] <= low) & (scores[teacher] < 0)
        fine = (scores[teacher] >= high) & (scores[teacher] > 0) & (scores[pupil] > 0)
        for label, chosen in enumerate((bad, fine)):
            assert found[pupil, label, -1] == chosen.sum()
            want = np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(chosen)]), minlength=quality.BUCKETS)
            assert (found[pupil, label, :-1] == want).all()
    assert not quality.exchanged_labels(table.limit(0), views, 0.2, 0.75).any()


def test_without_labels(spark):
    docs = spark.createDataFrame(made_up(20, 3), SCHEMA)
    model = quality.train(docs, docs.limit(0), F.col("quality") == 1)
    assert {r.score for r in quality.with_quality(docs, model).collect()} == {0.5}
