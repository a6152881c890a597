"""Token counts and token ids of whole texts, however long.

Texts up to ``CHUNK_CHARS`` characters are encoded at once. A longer text is
encoded in overlapping chunks, so memory stays bounded by the chunk. Two
neighbouring chunks are spliced inside their overlap at a position where

* white space follows a character that is not white space, and
* both encodings have a token boundary.

Byte-level and word-level BPE never merge across such a position and look no
further back than it, so the spliced ids are those of the whole text. Where
an overlap has no such position (a long run without white space), the overlap
is widened until it has one, at worst to the whole chunk and beyond.

NULL counts as an empty text and has no tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 17
OVERLAP_CHARS = 512

# The word split of byte-level BPE vocabularies, as their public description gives it.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class LibraryEncoder:
    """Any ``tokenizers`` JSON file, encoded by that library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and, for each token, the character position where it ends."""
        found = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, dtype=np.uint32), np.array([end for _, end in found.offsets], dtype=np.int64)


class ByteLevelEncoder:
    """A byte-level BPE file through tiktoken: the same ids, several times faster.

    Its word split fails on some texts, such as very long runs of spaces. The
    ``tokenizers`` library encodes those.
    """

    def __init__(self, spec: dict, path: str):
        import tiktoken

        self._path = path
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = {char: byte for byte, char in enumerate(_byte_characters())}
        ranks = {
            bytes(to_byte[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        self._special = set(special)
        self._encoding = tiktoken.Encoding(
            "from-file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special
        )
        self._n_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, rank in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self._n_bytes[rank] = len(token)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special=self._special, disallowed_special=())
        except ValueError:
            return _library_encoder(self._path).ids(text)

    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and, for each token, the character position where it ends."""
        ids = self.ids(text)
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        chars_begun = np.cumsum((raw & 0xC0) != 0x80)
        return ids, chars_begun[np.cumsum(self._n_bytes[ids]) - 1]

    @staticmethod
    def reads(spec: dict) -> bool:
        """Whether the file is plain byte-level BPE whose merges follow the token ids."""
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        own_rules = model.get("dropout") or model.get("ignore_merges") or model.get("continuing_subword_prefix")
        tokens = spec.get("added_tokens") or []
        exact = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in tokens)
        if not plain or own_rules or not exact or model.get("type") != "BPE" or spec.get("normalizer"):
            return False
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ranks = [model["vocab"][m] for m in merged]
        return all(a < b for a, b in zip(ranks, ranks[1:], strict=False))


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=4)
def _library_encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> LibraryEncoder | ByteLevelEncoder:
    """The encoder of a ``tokenizers`` JSON file; loaded once in each Python process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return ByteLevelEncoder(spec, path) if ByteLevelEncoder.reads(spec) else _library_encoder(path)


def encode(encoder, text: str | None, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """Token ids of a whole text, through overlapping chunks if it is long."""
    if not text:
        return np.empty(0, dtype=np.uint32)
    if len(text) <= chunk:
        return encoder.ids(text)
    settled: list[np.ndarray] = []
    start, end = 0, chunk
    ids, ends = encoder.ids_and_ends(text[start:end])
    while end < len(text):
        back = overlap
        while True:
            next_start, next_end = max(start, end - back), min(len(text), end + chunk)
            next_ids, next_ends = encoder.ids_and_ends(text[next_start:next_end])
            splice = _common_boundary(text, next_start, end, ends + start, next_ends + next_start)
            if splice is not None or next_start == start:
                break
            back *= 4
        if splice is None:  # the next chunk has grown over this one, and takes its place
            start, end, ids, ends = next_start, next_end, next_ids, next_ends
            chunk *= 2
            continue
        settled.append(ids[: np.searchsorted(ends + start, splice, side="right")])
        keep = np.searchsorted(next_ends + next_start, splice, side="right")
        ids, ends = next_ids[keep:], next_ends[keep:] + next_start - splice
        start, end = splice, next_end
    return np.concatenate([*settled, ids])


def _common_boundary(text: str, low: int, high: int, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last position in (low, high) where both encodings end a token and white space follows a word."""
    common = np.intersect1d(left[(left > low) & (left < high)], right[(right > low) & (right < high)])
    for position in common[::-1]:
        if text[position] in " \n\t\r" and not text[position - 1].isspace():
            return int(position)
    return None


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column; 0 for NULL and empty texts."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = load_encoder(tokenizer)
        return pd.Series([len(encode(encoder, t)) for t in texts], dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``) to every row."""
    counted = docs.withColumns(
        {"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": token_count(F.col(text), tokenizer)}
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
