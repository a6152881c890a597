import collections
import re

from shelfcast.llm import collocations, phrases, queries
from shelfcast.llm.hash_filter import empty_filter


def by_hand(docs, min_count, percent=80, first=2000):
    """The definition, with every phrase of every text in one counter."""
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    longer = collections.Counter()
    for (lang, words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                longer[lang, words[i : i + n]] = max(longer[lang, words[i : i + n]], a)
    rows = collections.defaultdict(list)
    for (lang, words), a in candidates.items():
        if 100 * longer[lang, words] < percent * a:
            cuts = ((2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words)))
            score, k = min(cuts)
            parts = counts[lang, words[:k]], counts[lang, words[k:]]
            rows[lang].append((-score, -a, " ".join(words).encode(), *parts))
    return {
        (lang, rank, row[2].decode(), -row[1], row[3], row[4], totals[lang], -row[0])
        for lang, found in rows.items()
        for rank, row in enumerate(sorted(found)[:first], 1)
    }


def test_equals_definition_on_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 64)
    docs = [
        ("en", "New York is big. new york! NEW\tYORK,new york city; of the city of the city"),
        ("en", "of the city of the city of the city of the\ncity a a a a a a a"),
        (None, "of the city of the city"),
        ("und", "of the city, Of The City"),
        ("en", None),
        ("de", ""),
        ("fr", " .,;: \x0b\x0c "),
        ("fr", "ÉTÉ été Été été été x" * 3),
    ] * 2
    table = spark.createDataFrame([(a, b, 1, "x") for a, b in docs], "lang string, text string, n int, phrase string")
    for first in (2000, 3):
        found = {tuple(r) for r in collocations.collocations(table, min_count=3, first=first).collect()}
        assert found == by_hand(docs, 3, first=first)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_full_filter_loses_nothing(spark, monkeypatch):
    """A filter that lets everything pass only costs time."""
    docs = [("en", "a b c d e a b c d e. a b c")] * 3
    everything = ~empty_filter()
    monkeypatch.setattr(collocations, "frequent_phrases", lambda texts, min_count: everything)
    found = collocations.collocations(spark.createDataFrame(docs, "lang string, text string"), min_count=4)
    assert {tuple(r) for r in found.collect()} == by_hand(docs, 4)


def test_query_equals_definition(spark, tiny_root):
    docs = [tuple(r) for r in spark.read.parquet(f"{tiny_root}/documents.parquet").select("lang", "text").collect()]
    found = queries.document_collocations(spark, tiny_root)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == by_hand(docs, 30)
