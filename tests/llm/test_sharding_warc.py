"""Balance and slots of shards; exact round trip of WARC archives."""

import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from shelfcast.llm import sharding, warc


def test_shards_are_balanced_and_gapless(spark):
    texts = [None, "", "a hot text that makes up a third of all rows"] + [f"w{i} " * (i % 37 + 1) for i in range(1500)]
    rows = [(i, texts[2] if i % 3 == 0 else texts[i % len(texts)], "x") for i in range(3000)] + [(5, "twice", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = sharding.with_shards(docs, n_shards=8)
    assert sorted(placed.columns) == ["doc_id", "shard", "slot", "text"]
    found = placed.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1).toPandas()
    assert len(found) == len(rows)
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    by = found.groupby("shard").agg(n=("slot", "size"), size=("size", "sum"))
    assert len(by) == 8 and by["size"].max() <= 1.03 * by["size"].mean() and by["n"].max() <= 1.05 * by["n"].mean()
    spread = found.fillna("null").groupby("text")["shard"].nunique()
    assert list(spread[spread > 1].index) == [texts[2]]
    assert sharding.with_shards(docs.limit(0)).count() == 0


@pytest.fixture()
def pages():
    body = "<html><body>" + "some shared page text " * 20
    rows = [(i, f"http://h.example/{i} x\n", f"{body}{i % 7}</body>") for i in range(200)]
    return rows + [(300, None, None), (301, "u", ""), (302, "u", "tiny"), (303, "u", "tiny"), (304, "", "é\r\n\r\nWARC/1.1\r\n" * 90)]


def test_archive_round_trip(spark, scratch_dir, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archives(table.repartition(3), f"{scratch_dir}/archives", "2024-01-31T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert len(found) == len(pages)
    first = {}
    for page, _, html in pages:
        payload, row = (html or "").encode(), found[page]
        original = first.setdefault(payload, page) if len(payload) >= warc.MIN_SHARED_BYTES else page
        assert row.payload_digest == hashlib.sha256(payload).hexdigest() and row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if original == page else ("revisit", original))
        assert row.payload == (payload if original == page else None)


def test_archive_begins_with_dictionary_and_holds_plain_warc(spark, scratch_dir, pages):
    import glob
    import struct

    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(table, f"{scratch_dir}/one", "2024-01-31T00:00:00Z")
    for path in glob.glob(f"{scratch_dir}/one/part-*"):
        with open(path, "rb") as file:
            raw = file.read()
        magic, length = struct.unpack("<II", raw[:8])
        assert magic == warc.DICTIONARY_FRAME
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw[8 : 8 + length]))
        plain = reader.stream_reader(raw, read_across_frames=True).read()
        assert not plain or plain.startswith(b"WARC/1.1\r\n")


def test_empty_pages(spark, scratch_dir, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").limit(0)
    warc.write_archives(table, f"{scratch_dir}/none", "2024-01-31T00:00:00Z")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0
