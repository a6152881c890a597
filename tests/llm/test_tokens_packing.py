"""Token counts against the tokenizer library, and the laws of packing."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import packing, tokens

TEXTS = [
    None,
    "",
    " ",
    "one two  three\n\nfour",
    "Ça va? 你好世界 \U0001f600\U0001f600 1234567",
    "a<|endoftext|>b <|endoftext|>",
    "word " * 3000,
    "x" * 5000,
    "tail \t\n  of   spaces" + " " * 700,
]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.default_tokenizer()


def library_ids(path, text):
    return tokens.LibraryEncoder(path).ids(text) if text else np.empty(0, dtype=np.uint32)


def test_ids_equal_the_library(tokenizer):
    fast = tokens.load_encoder(tokenizer)
    assert isinstance(fast, tokens.ByteLevelEncoder)
    for text in TEXTS:
        assert tokens.encode(fast, text).tolist() == library_ids(tokenizer, text).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("chunk,overlap", [(40, 4), (100, 20), (1000, 64)])
def test_chunked_encoding_equals_whole(name, chunk, overlap):
    path = tokens.default_tokenizer(name)
    encoder = tokens.load_encoder(path)
    long = " ".join(t for t in TEXTS if t) + "y" * 300 + " é it's 'll  end"
    for text in [long, "z" * 900, " " * 900, "ab cd\n" * 200]:
        assert tokens.encode(encoder, text, chunk, overlap).tolist() == library_ids(path, text).tolist()


def test_counts(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    rows = tokens.with_token_counts(docs, tokenizer, limit=2).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(library_ids(tokenizer, t)) for t in TEXTS]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in TEXTS]
    assert [r.over_limit for r in rows] == [r.n_tokens > 2 for r in rows]
    assert tokens.with_token_counts(docs.limit(0), tokenizer).count() == 0


def test_packing_round_trip(spark, tokenizer):
    texts = [*TEXTS, *(f"copy of {i % 7} " * (i % 40) for i in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("offset", F.lit("x"))
    capacity = 64
    rows = packing.pack(docs.repartition(3), tokenizer, capacity=capacity).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.length * 4 == len(r.token_ids)
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.token_ids for r in parts), dtype="<u4")
        assert ids.tolist() == [*library_ids(tokenizer, text).tolist(), 0]
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert all(r.length == capacity for r in parts[1:])
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert sum(r.length for r in parts) <= capacity
    assert len(by_sequence) <= 1.03 * sum(r.length for r in rows) / capacity + 3
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(capacity=10, limit=2)
    assert [bins.place(6), bins.place(7), bins.place(8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(3) == (0, 6)  # sequence 1, the fullest, closed when the third opened
    assert bins.place(2) == (2, 8)


def test_checksum_is_that_of_the_ids(spark, tokenizer):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = packing.pack(docs, tokenizer).withColumn("crc", F.crc32("token_ids")).first()
    assert row.crc == zlib.crc32(np.append(library_ids(tokenizer, "some words"), 0).astype("<u4").tobytes())


def test_very_long_white_space_is_encoded():
    path = tokens.default_tokenizer()
    text = "a" + " " * 2_000_000 + "b c"
    assert len(tokens.encode(tokens.load_encoder(path), text)) == len(tokens.LibraryEncoder(path).ids(text))
