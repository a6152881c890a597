"""Queries over whole tables against plain versions of what they return."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries, tokens


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, tiny_root, odd_root):
    return tiny_root if request.param == "sf0.001" else odd_root


@pytest.fixture(scope="module")
def documents(root):
    return pq.read_table(f"{root}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _components(sets, percent):
    """Smallest id that each document reaches by links, comparing all pairs."""
    leader = {i: i for i in sets}

    def top(i):
        while leader[i] != i:
            i = leader[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                leader[high] = low
    return {i: top(i) for i in sets}


def _shingles(text, n):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def test_languages(spark, root, documents):
    rows = {r.doc_id: r for r in queries.document_languages(spark, root).collect()}
    assert set(rows) == {d["doc_id"] for d in documents}
    known = {d["lang"] for d in documents if d["lang"]}
    hits = total = 0
    for d in documents:
        row = rows[d["doc_id"]]
        assert row.held_out == (zlib.crc32(str(d["doc_id"]).encode()) % 3 == 1) and 0 <= row.score <= 1
        if any(c.isalpha() for c in d["text"] or ""):
            assert row.lang_pred in known
            if row.held_out and d["lang"]:
                hits, total = hits + (row.lang_pred == d["lang"]), total + 1
        else:
            assert row.lang_pred == "und"
    assert hits >= 0.9 * total


@pytest.mark.parametrize("query, n, percent", [("near_duplicate_documents", 2, 80), ("similar_document_components", 3, 90)])
def test_linked_documents(spark, root, documents, query, n, percent):
    sets = {d["doc_id"]: _shingles(d["text"], n) for d in documents}
    want = _components(sets, percent)
    rows = getattr(queries, query)(spark, root).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), want[i]) for i, s in sets.items()}
    if "kept" in rows[0]:
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_packed_sequences(spark, root, documents, tokenizer):
    pieces, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, root).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == {d["doc_id"] for d in documents}
    total = 0
    for d in documents:
        ids = np.array([*_ids(tokenizer, d["text"]), 0], dtype="<u4")
        total += len(ids)
        own = sorted(pieces[d["doc_id"]], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert len(own) == math.ceil(len(ids) / 2048) and all(r.length == 2048 for r in own[1:])
        start = 0
        for r in own:
            assert r.start == start and r.ids_crc32 == zlib.crc32(ids[start : start + r.length].tobytes())
            start += r.length
        assert start == len(ids)
    for members in places.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) <= 1.1 * math.ceil(total / 2048) + 1


def test_shards(spark, root, documents, tokenizer):
    rows = {r.doc_id: r for r in queries.document_shards(spark, root).collect()}
    size, n_tokens, slots, shards = Counter(), Counter(), defaultdict(list), defaultdict(set)
    texts = Counter(d["text"] for d in documents)
    for d in documents:
        row, raw = rows[d["doc_id"]], (d["text"] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        size[row.shard] += row.size
        n_tokens[row.shard] += len(_ids(tokenizer, d["text"]))
        slots[row.shard].append(row.slot)
        shards[d["text"]].add(row.shard)
    assert len(rows) == len(documents) and set(slots) <= set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(row.size for row in rows.values())
    for load in (size, n_tokens):
        assert max(load.values()) - min(load[s] for s in range(16)) <= max(largest, 0.1 * sum(load.values()) / 16)
    for text, own in shards.items():  # Groups over an eighth of a shard's fair share may be split.
        n = texts[text]
        loads = ((n, len(documents)), (n * len((text or " ").encode()), size.total()), (n * len(_ids(tokenizer, text)), n_tokens.total()))
        assert len(own) == 1 or any(load * 16 * 8 > 0.9 * total for load, total in loads)


def test_nearest_vectors(spark, root):
    table = [r for r in pq.read_table(f"{root}/embeddings.parquet").to_pylist() if r["embedding"] is not None]
    table = [r for r in table if all(x is not None and math.isfinite(x) for x in r["embedding"]) and any(r["embedding"])]
    ids, vectors = np.array([r["vec_id"] for r in table]), np.array([r["embedding"] for r in table], dtype=np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    found = defaultdict(list)
    for r in queries.nearest_vectors(spark, root).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(found) == {i for i in ids.tolist() if i % 50 == 0}
    for query, rows in found.items():
        at = np.flatnonzero(ids == query)[0]
        scores = vectors @ vectors[at] / (norms * norms[at])
        scores[at] = -np.inf
        best = np.lexsort((ids, -scores))[:5]
        assert [r[:2] for r in sorted(rows)] == list(zip(range(1, 6), ids[best].tolist()))
        assert np.allclose([r[2] for r in sorted(rows)], scores[best], atol=1e-12)


def test_token_counts(spark, root, documents, tokenizer):
    rows = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, root).collect()}
    want = {d["doc_id"]: (len((d["text"] or "").encode()), len(_ids(tokenizer, d["text"]))) for d in documents}
    assert rows == {i: (size, n, n > 1024) for i, (size, n) in want.items()}


def test_archived_pages(spark, root):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in pq.read_table(f"{root}/pages.parquet").to_pylist()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    rows = queries.archived_pages(spark, root).collect()
    assert len(rows) == len(pages)
    for r in rows:
        payload = pages[r.page_id]
        revisit = len(payload) >= 100 and first[payload] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first[payload]) if revisit else ("response", None))
