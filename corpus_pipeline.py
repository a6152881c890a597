"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that its predecessor kept. ``run`` writes the
result of every stage to the shared checkpoint folder and reads it again, so a
lost executor never sends the work back further than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, language, near_duplicates, packing, surrogates, tokens
from shelfcast.llm.staging import staged
from shelfcast.session import checkpoint_dir

MIN_LANGUAGE_SCORE = 0.5
MAX_LANGUAGE_SHORTFALL = 2.0  # texts of unknown languages lie further below the training texts
SURROGATE_KEY = "spark.shelfcast.surrogateKey"  # the setting that holds the secret behind surrogates


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those in none of the languages that the table names.

    If no document names its language, all that have letters are kept.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.classify(docs, model, shortfall="__shortfall", lang_pred="__lang", score="__score")
    likely = (F.col("__lang") != language.UNDETERMINED) & (F.col("__score") >= MIN_LANGUAGE_SCORE)
    return found.where(likely & (F.col("__shortfall") <= MAX_LANGUAGE_SHORTFALL)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles.

    Rows are told apart by a key of their own, so repeated and missing ids are
    no obstacle. It is written before use, since a second reading could deal
    the rows differently.
    """
    path = f"{checkpoint_dir(spark)}/keyed-{uuid.uuid4().hex}"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(rows, n_words=5, percent=80, doc_id="__row")
    members = staged(groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(members.select("__row").join(kept, "__row", "left_anti"), "__row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, also with a few edits."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates; ``n_chars`` follows the new text.

    Set a secret of your own under ``SURROGATE_KEY``: whoever knows it can test
    guesses of what was replaced.
    """
    replaced = surrogates.with_surrogates(docs, spark.conf.get(SURROGATE_KEY, "replace with a secret of your own"))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return packing.pack(docs, tokens.default_tokenizer(), capacity=2048, separator=0)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data surrogates", replace_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
