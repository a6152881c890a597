"""The whole corpus pipeline on a small table with one case for each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PROSE = "the river ran past the old mill and the boats lay idle in the evening light while people walked home"


@pytest.fixture()
def folder(spark, scratch_dir):
    leak = "which of the following metals melts at the lowest temperature and why does it do so"
    rows = [
        (0, PROSE, "en"),
        (1, PROSE, "en"),
        (2, "12345 67890 !!!", "en"),
        (3, None, None),
        (4, f"a page that quotes: {leak}? indeed it does", "en"),
        (5, "write to anna.b7@mail.example.com about the boats", "en"),  # made up for this test
        (6, "der alte mann und das meer sind in der stadt bekannt für ihre ruhe", "de"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.withColumns({"source": F.lit("s"), "n_chars": F.length("text").cast("long")}).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{0, 1, 4, 5, 6}, {0, 4, 5, 6}, {0, 5, 6}, {0, 5, 6}]
    assert "anna" not in docs.where("doc_id = 5").first()["text"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {0, 5, 6}


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_language_stage_without_labels_and_with_foreign_texts(spark, scratch_dir):
    stage, schema = corpus_pipeline.identify_language, "doc_id long, text string, lang string"

    def kept(rows):
        return {r.doc_id for r in stage(spark, spark.createDataFrame(rows, schema), scratch_dir).collect()}

    polish = "pies biegnie przez las a kot śpi na dachu starego domu przy rzece w cieniu drzew"
    foreign = [(1, polish, None), (2, "это русский текст о море и лесе", None), (3, "这是一个关于大海和森林的中文句子", None)]
    others = [(4, PROSE, None), (5, "the old boats", None), (6, "12 34", None), (7, None, None)]
    assert kept(foreign + others) == {1, 2, 3, 4, 5}
    words = PROSE.split()
    english = [(i, " ".join(words[(i * k + k * k) % len(words)] for k in range(900)), "en") for i in range(100, 140)]
    assert kept(foreign + others + english) == {4, 5, *range(100, 140)}


def test_one_copy_stays_of_repeated_rows_and_missing_ids(spark, scratch_dir):
    other = "nothing in this text has anything in common with what the first one says"
    near = f"{PROSE} {PROSE} {other}"
    rows = [(7, PROSE), (3, PROSE), (None, PROSE), (3, PROSE), (None, other), (None, other), (9, near), (9, f"{near} indeed"), (1, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:7]) for r in found) == [(0, other[:7]), (1, ""), (1, ""), (3, PROSE[:7]), (9, PROSE[:7])]
