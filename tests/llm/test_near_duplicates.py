"""Near-duplicate groups equal those of a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from shelfcast.llm import near_duplicates as nd

WORDS = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, n):
    words = WORDS.findall(text.lower()) if text else []
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = {i: shingles(text, n) for i, text in rows}
    component = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(component)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if component == before:
            return sets, component


@pytest.mark.parametrize("n_words", [2, 5])
def test_equals_brute_force(spark, n_words):
    r = random.Random(n_words)
    words = [f"w{i}" for i in range(3000)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "one two one two one two")]
    for family in range(12):
        base = r.choices(words, k=r.randrange(20, 150))
        for _ in range(12):
            text = list(base)
            for _ in range(r.randrange(max(2, len(base) // 8))):
                text[r.randrange(len(text))] = r.choice(words)
            rows.append((len(rows) + 10, " ".join(text)))
    sets, component = brute_force(rows, n_words, 80)
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = nd.near_duplicates(table, n_words=n_words).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), component[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "other text here")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in nd.near_duplicates(table).collect())
    assert found == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert nd.near_duplicates(table.limit(0)).count() == 0


def test_sketch_estimates_similarity_and_is_full():
    random = np.random.default_rng(1)
    for size in (1, 4, 60, 3000):
        values = np.unique(random.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.unique(np.r_[values[: size - size // 5], random.integers(0, 1 << 63, size // 5, dtype=np.uint64)])
        table = nd.sketches([values, other, values[:0]])
        assert (table[:2] != ~np.uint64(0)).all()
        similarity = len(np.intersect1d(values, other)) / len(np.union1d(values, other))
        assert abs((table[0] == table[1]).mean() - similarity) < 0.13
