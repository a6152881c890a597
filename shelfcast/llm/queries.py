"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from . import (
    collocations,
    decontamination,
    importance,
    language,
    near_duplicates,
    neighbours,
    packing,
    quality,
    sharding,
    similarity_join,
    surrogates,
    tokens,
    warc,
)
from .staging import staged


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    found = language.classify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return tokens.with_token_counts(docs, tokens.default_tokenizer(), limit=1024).drop("text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, root, "documents"), tokens.default_tokenizer(), capacity=2048, separator=0)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that occurs in a document, also with a few edits: where, and with how many."""
    return decontamination.leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, tokens and rows that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    measured = staged(
        _table(spark, root, "documents").select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            tokens.token_count(F.col("text"), tokens.default_tokenizer()).alias("n_tokens"),
        )
    )
    placed = sharding.with_shards(measured, 16, tokens=F.col("n_tokens"), n_bytes=F.col("size"), text="text_hash")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into compressed WARC archives, then list the records read back from them."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}.warc.zst"
    warc.write_archives(_table(spark, root, "pages"), path, date="2024-01-01T00:00:00Z")
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), n_words=2, percent=80)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector, among all others."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality and not toxic, and whether to keep it."""
    docs = _table(spark, root, "documents")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    model = quality.train(docs, _table(spark, root, "labels"), good)
    return quality.with_quality(docs, model).select("doc_id", "score", "kept", "text_score", "metadata_score")


def documents_with_surrogates(spark: SparkSession, root: str, key: str = "replace with a secret of your own") -> DataFrame:
    """Every document with its personal data and secrets replaced, and how many there were."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key, count="n_replaced")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document for the benchmark's texts, and the twentieth of the documents drawn by it."""
    found = importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=5, min_words=20)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 firmest phrases of two to four words in each language of the documents."""
    return collocations.collocations(_table(spark, root, "documents"), min_count=30)


def similar_document_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents joined where their sets of three-word shingles have a Jaccard similarity of nine tenths."""
    return similarity_join.similar_components(_table(spark, root, "documents"), n_words=3, percent=90)
