import collections
import hashlib
import math
import re
import zlib

from shelfcast.llm import importance, phrases, queries

ODD_TEXTS = [
    None,
    "",
    "   ",
    "one",
    "One ONE one, one!",
    "ünï cödé wörds 漢字仮名交じり文 and 12 numbers 3.5",
    "x" * 5000 + " tail " + "y" * 70,
    "the quick brown fox jumps over the lazy dog " * 8,
    "the quick brown fox jumps over the lazy dog " * 8,
    "a b\x00c\x7fd {e} [f] ~g~   h",
]


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def by_hand(docs, target, percent=5, min_words=20):
    """The definition, one document after another."""
    own, wanted = collections.Counter(), collections.Counter()
    for _, text in docs:
        own.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    all_own, all_wanted = sum(own.values()), sum(wanted.values())

    def gain(b):
        return math.floor(
            1000 * math.log(((wanted[b] + 1.0) * (all_own + 10000)) / ((own[b] + 1.0) * (all_wanted + 10000)))
        )

    rows = []
    for doc_id, text in docs:
        n_words, buckets = features(text)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, n_words, len(buckets), weight, score))
    eligible = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(eligible[: percent * len(eligible) // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


def test_equals_definition_on_odd_texts(spark):
    docs = list(enumerate(ODD_TEXTS))
    target = ["the lazy dog", None, "12 numbers"]
    # Columns named like the result's must not disturb it.
    table = spark.createDataFrame([(i, t, 7, 8) for i, t in docs], "doc_id long, text string, score int, weight int")
    found = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=50, min_words=4)
    assert {tuple(r) for r in found.collect()} == by_hand(docs, target, percent=50, min_words=4)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(empty, empty).count() == 0
    lone = spark.createDataFrame([(None, "some words")], "doc_id long, text string")
    (row,) = importance.resample(lone, empty, percent=100, min_words=1).collect()
    assert (row.doc_id, row.n_words, row.n_features, row["rank"]) == (None, 2, 3, 1)


def test_long_texts_are_cut_without_loss(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 40)
    reader = phrases.WordReader(b" ", b".", context=2)
    texts = [b"a bb ccc dddd. e ff " * 30, None, b"x" * 100 + b" y. z", b" . . ", b"one two three four five six seven eight nine ten. end"]
    found = collections.Counter()
    for words in reader.blocks(texts):
        for group in phrases.phrases(words, 3):
            for at in group.at:
                found[words.row[at], words.flat[words.starts[at] : words.ends[at + group.n - 1]].tobytes()] += 1
    wanted = collections.Counter()
    for row, text in enumerate(texts):
        for piece in (text or b"").split(b"."):
            words = piece.split()
            wanted.update((row, b" ".join(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert found == wanted


def test_query_equals_definition(spark, tiny_root):
    ranked = queries.documents_like_benchmark(spark, tiny_root).toPandas()
    docs = [tuple(r) for r in spark.read.parquet(f"{tiny_root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{tiny_root}/benchmark.parquet").select("text").collect()]
    wanted = {(r[0], *r[2:]) for r in by_hand(docs, target)}
    found = {tuple(None if x != x else int(x) for x in row) for row in ranked.itertuples(index=False)}
    assert list(ranked.columns) == ["doc_id", "n_features", "weight", "score", "rank"]
    assert found == wanted
