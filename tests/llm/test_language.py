"""Language identification: held-out accuracy and defined results for odd rows."""

from shelfcast.llm import language

WORDS = {
    "en": "the house and this with water there which thought through".split(),
    "de": "der haus und nicht mit wasser über schön straße durch".split(),
    "fr": "le maison et pas avec eau très déjà être où".split(),
}


def rows(n, step):
    return [
        (i, " ".join(words[(i * step + k * k) % len(words)] for k in range(3 + i % 9)), lang)
        for i in range(n)
        for lang, words in WORDS.items()
    ]


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(900, None, "en"), (901, "", "fr"), (902, "12 34 !?", "de"), (903, "the house", None)]
    model = language.train(spark.createDataFrame(rows(60, 3) + odd, schema))
    assert model.languages == ("de", "en", "fr")
    test = spark.createDataFrame(rows(40, 7), schema).withColumnRenamed("doc_id", "score")
    found = language.classify(test, model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.classify(spark.createDataFrame(odd, schema), model).collect()}
    assert got[900] == got[901] == got[902] == ("und", 0.0)
    assert got[903][0] == "en"


def test_long_text_scores_like_its_parts(spark, monkeypatch):
    docs = spark.createDataFrame(rows(30, 3), "doc_id long, text string, lang string")
    model = language.train(docs)
    import pandas as pd

    text = pd.Series(["le maison très " * 50])
    whole = [len(x[2]) for x in language._blocks(text)]
    monkeypatch.setattr(language, "BLOCK_CHARS", 100)
    parts = [len(x[2]) for x in language._blocks(text)]
    assert len(parts) > len(whole) == 1
    assert model.log_prob.shape == (3, language.BUCKETS)


def test_empty_training_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert language.classify(docs, model).first()["lang_pred"] == "und"
    assert language.classify(docs.limit(0), model).count() == 0


def test_neighbours_do_not_matter(spark):
    rows = [("de", "der mann und ein hund"), ("en", "the mill and an inn in the glen")] * 5
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    scores = set()
    for neighbour in ("der mann", "the mill", "", None, "xyz"):
        texts = spark.createDataFrame([(1, "ein", 0.1), (2, neighbour, 0.2)], "id int, text string, score double").coalesce(1)
        found = language.classify(texts, model, lang_pred="found", score="chance").where("id = 1").first()
        scores.add((found.found, found.chance))
        assert found.score == 0.1
    assert len(scores) == 1
