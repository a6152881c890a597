"""Benchmark passages: every occurrence within the edit budget is found, and nothing else."""

import random

from pyspark.sql import functions as F

from shelfcast.llm import decontamination as dc

LETTERS = "abcdefghij"


def words(r, n):
    return " ".join("".join(r.choice(LETTERS) for _ in range(r.randrange(2, 9))) for _ in range(n))


def fewest_edits(item, text):
    """Plain edit distance between an item and the closest region of a text."""
    previous = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        current = [i]
        for j, other in enumerate(text, 1):
            current.append(min(previous[j - 1] + (char != other), previous[j] + 1, current[-1] + 1))
        previous = current
    return min(previous)


def edited(r, text, share):
    chars = list(text)
    for _ in range(int(share * len(text))):
        at = r.randrange(len(chars))
        chars[at : at + r.randrange(2)] = [] if r.random() < 0.3 else [r.choice(LETTERS)]
    return "".join(chars)


def test_equals_brute_force():
    r = random.Random(5)
    items = [words(r, r.randrange(8, 40)) for _ in range(12)]
    index = dc.QgramIndex.build(list(enumerate(items)))
    for trial in range(60):
        chosen = r.randrange(12)
        passage = edited(r, items[chosen], r.choice([0, 0.03, 0.06, 0.09, 0.2]))
        text = f"{words(r, r.randrange(30))}, {passage.upper()}\n{words(r, r.randrange(30))}"
        found = {m["item_id"]: m["edits"] for m in index.matches(text)}
        chars = dc.normalised(text)[0].tolist()
        for i, item in enumerate(index.items):
            edits = fewest_edits(item.tolist(), chars)
            assert found.get(i) == (edits if edits <= index.edits[i] else None), trial


def test_span_in_original_text_and_blocks(monkeypatch):
    r = random.Random(6)
    item = words(r, 20)
    index = dc.QgramIndex.build([(7, item)])
    monkeypatch.setattr(dc, "BLOCK_CHARS", 10)
    for before in (0, 150, 400, 550, 700):
        text = words(r, 200)[:before] + " -- " + item.replace(" ", " ... ").title() + " -- " + words(r, 100)
        (match,) = index.matches(text)
        assert match["edits"] == 0
        assert text[match["start"] : match["end"]].lower().replace(" ... ", " ").strip(" -") == item


def test_operator_on_odd_rows(spark):
    r = random.Random(7)
    item = words(r, 20)
    docs = spark.createDataFrame(
        [(1, f"x {item} y", "a"), (1, f"x {item} y", "a"), (2, None, "b"), (3, "", None), (None, item, "c"), (4, words(r, 50), "d")],
        "doc_id long, text string, item_id string",
    )
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "short"), (None, item)], "item_id long, text string")
    found = sorted(map(str, ((m.doc_id, m.item_id, m.edits) for m in dc.leaks(docs, benchmark).collect())))
    assert found == sorted(map(str, [(d, i, 0) for d in (1, 1, None) for i in (1, 1, None)]))
    kept = dc.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == {2, 3, 4}
    assert dc.leaks(docs, benchmark.limit(0)).count() == 0
    assert dc.leaks(docs.limit(0), benchmark).count() == 0


def test_large_benchmark_in_parts(spark, monkeypatch):
    monkeypatch.setattr(dc, "INDEX_CHARS", 300)
    r = random.Random(8)
    items = [(i, words(r, 20)) for i in range(12)]
    docs = spark.createDataFrame([(0, " and ".join(t for _, t in items))], "doc_id long, text string")
    found = dc.leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.agg(F.sort_array(F.collect_list("item_id"))).first()[0] == list(range(12))


def test_short_items_must_occur_exactly(spark):
    items = spark.createDataFrame([(1, "What is 6 times 7?"), (2, "Paris"), (3, "?!"), (4, "paris!")], "item_id long, text string")
    docs = ["Quiz: what is 6 TIMES 7", "what is 6 times 77", "comparison", "In Paris, yes. Paris", None, ""]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {tuple(r) for r in dc.leaks(table, items).collect()}
    assert found == {(0, 1, 6, 23, 0), (3, 2, 3, 8, 0), (3, 4, 3, 8, 0)}
    assert {r.doc_id for r in dc.without_leaks(table, items.where("item_id > 1")).collect()} == set(range(6))
