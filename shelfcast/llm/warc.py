"""WARC archives compressed record by record with a shared Zstandard dictionary.

``write_archives`` stores one record for each page. Of pages with the same
payload, that with the smallest id is stored as a response, and the others as
revisits that refer to it. An archive (``.warc.zst`` layout) begins with a
skippable frame that holds the dictionary, and each record is a Zstandard
frame of its own, so a reader can start at any record.

Archives are written by Spark's text writer, whose commit protocol keeps the
output whole when tasks are repeated, on any file system that Spark knows. It
ends each row with a separator, which here is an empty skippable frame.
"""

from __future__ import annotations

import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import staged

DICTIONARY_BYTES = 1 << 16
SAMPLE_RECORDS = 400
SAMPLE_RECORD_BYTES = 1 << 15
MIN_SHARED_BYTES = 100  # smaller payloads are always stored
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"  # skippable frame 0x184D2A50 of length 0
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_dictionary(pages: DataFrame, html: str = "html", page_id: str = "page_id") -> bytes:
    """Train a dictionary on a bounded sample of the records, the same for the same pages.

    The sample has at most ``SAMPLE_RECORDS`` records of at most
    ``SAMPLE_RECORD_BYTES`` bytes. Too few records to train on serve as the
    dictionary as they are; no records give an empty one.
    """
    small = pages.where(F.octet_length(html).between(1, SAMPLE_RECORD_BYTES))
    classes = max(1, small.count() // SAMPLE_RECORDS)
    sample = small.where(F.pmod(F.xxhash64(page_id), F.lit(classes)) == 0)
    rows = sample.select(html).orderBy(F.xxhash64(page_id), html).limit(SAMPLE_RECORDS).collect()
    samples = [row[0].encode() for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _record(page, digest: str, first, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"]:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    if first is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Write all pages below ``path`` (a new folder), one archive for each partition.

    ``date`` is the WARC-Date of the records, such as 2024-01-31T00:00:00Z. A
    NULL payload is stored as an empty one. Rows that repeat the smallest id
    of a payload are responses as well. Other columns are not stored.
    """
    stored = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    hashed = stored.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    shared = hashed.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest")
    # Staged, so that both sides of the join are shuffled and Spark can split a payload with very many copies.
    firsts = staged(shared.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = hashed.join(firsts, "digest", "left").withColumn("first", F.expr("nullif(first, page_id)"))

    dictionary = build_dictionary(stored)
    opening = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        yield pa.RecordBatch.from_arrays([pa.array([opening], pa.binary())], names=["frame"])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                frames = [compressor.compress(_record(row, row["digest"], row["first"], date)) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    frames = linked.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", EMPTY_FRAME).option("compression", "none").option("maxRecordsPerFile", 0).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``.

    Columns: ``page_id``, ``record_type``, ``refers_to``, ``payload_digest``
    (hex SHA-256) and ``payload_bytes`` of the full payload, and ``payload``
    (NULL for revisits). A stored payload that doesn't match its digest raises
    an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                records = []
                for record in iterate_records(content.as_buffer()):
                    records.append(record)
                    if len(records) == 256:
                        yield _batch(records)
                        records = []
                yield _batch(records)

    return files.mapInArrow(run, schema)


def _batch(records: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    columns = zip(*records, strict=True) if records else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def iterate_records(archive) -> Iterator[tuple]:
    """The records of one archive, given as bytes; memory holds one record at a time."""
    import hashlib

    view = memoryview(archive)
    options = {}
    if len(view) >= 8 and struct.unpack("<I", view[:4])[0] == DICTIONARY_FRAME:
        length = struct.unpack("<I", view[4:8])[0]
        options = {"dict_data": zstandard.ZstdCompressionDict(bytes(view[8 : 8 + length]))}
        view = view[8 + length :]
    stream = io.BufferedReader(zstandard.ZstdDecompressor(**options).stream_reader(view, read_across_frames=True))
    while stream.readline():
        fields = _fields(stream)
        block = stream.read(int(fields["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        of_http = _fields(io.BytesIO(http.partition(b"\r\n")[2]))
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        stored = fields["warc-type"] == "response"
        if stored and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
        yield (
            _page(fields["warc-record-id"]),
            fields["warc-type"],
            _page(fields.get("warc-refers-to")),
            digest,
            int(of_http["content-length"]),
            payload if stored else None,
        )


def _fields(stream) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(record_id: str | None) -> int | None:
    number = (record_id or "None").strip("<>").rpartition(":")[2]
    return None if number == "None" else int(number)
