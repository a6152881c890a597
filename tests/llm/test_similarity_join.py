import random
import re

import numpy as np

from shelfcast.llm import queries, similarity_join


def shingle_set(text, n_words):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    n = min(n_words, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def by_hand(docs, n_words, percent):
    """Every pair compared, then the smallest id of each component."""
    sets = {doc_id: shingle_set(text, n_words) for doc_id, text in docs}
    component = {doc_id: doc_id for doc_id in sets}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {(doc_id, len(found), component[doc_id]) for doc_id, found in sets.items()}


def test_equals_all_pairs_on_odd_texts(spark):
    texts = [None, "", " \t\n", "one", "ONE", "one two", "two one", "a b c d", "A  b\tC d", "ä ö ü " * 40, "ä ö ü " * 41]
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, component_id int")
    found = similarity_join.similar_components(table, n_words=3, percent=90)
    assert {tuple(r) for r in found.collect()} == by_hand(list(enumerate(texts)), 3, 90)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join.similar_components(empty).count() == 0


def test_large_regions_are_split_without_loss(spark, monkeypatch):
    """Families of texts with a common frame: each family is one region, with chains of links inside."""
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 300)
    split = []
    original = similarity_join._split
    monkeypatch.setattr(similarity_join, "_split", lambda *a: split.append(1) or original(*a))
    rng = random.Random(5)
    frame = [f"w{i}" for i in range(60)]
    docs = []
    for kind in range(8):
        for step in range(12):
            own = [f"k{kind}x{i}" for i in range(25)]
            own[: step * 2] = [f"s{kind}y{i}" for i in range(step * 2)]
            docs.append((len(docs), " ".join(frame + own)))
    rng.shuffle(docs)
    found = similarity_join.similar_components(spark.createDataFrame(docs, "doc_id long, text string"), n_words=2, percent=90)
    assert {tuple(r) for r in found.collect()} == by_hand(docs, 2, 90)
    assert split


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    for size in [1, 2, 8, 9, 10, 11, 19, 20, 57, 100, 1000, 4000]:
        for percent in (80, 90):
            for _ in range(20):
                a = rng.integers(1, 1 << 63, size, dtype=np.uint64)
                lost = int(rng.integers(0, size * (100 - percent) // 100 + 1))
                grown = (100 * (size - lost) - percent * size) // percent
                b = np.r_[a[lost:], rng.integers(1, 1 << 63, int(rng.integers(0, grown + 1)), dtype=np.uint64)]
                assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
                keys, owner = similarity_join.region_keys([np.unique(a), np.unique(b)], percent)
                assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_query_equals_all_pairs(spark, tiny_root):
    docs = [tuple(r) for r in spark.read.parquet(f"{tiny_root}/documents.parquet").select("doc_id", "text").collect()]
    found = queries.similar_document_components(spark, tiny_root)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {tuple(r) for r in found.collect()} == by_hand(docs, 3, 90)
