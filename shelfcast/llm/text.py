"""Hash words of many texts at once with numpy.

Works on UTF-8 bytes, so a batch costs a few array operations, not a Python
step for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 22
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
ASCII_NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=4)
def _byte_values(separators: bytes) -> np.ndarray:
    """A random 64-bit value for each byte; 0 for separators; A-Z as a-z."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
    factors = np.full((2, size), [[_PRIME], [inverse]], dtype=np.uint64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(raw: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of one run of bytes, and where it starts."""
    values = _byte_values(separators)[raw]
    inside = np.r_[False, values != 0, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(12, int(len(raw)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), starts


def word_hashes(texts: Iterable[str | None], separators: bytes = WHITE_SPACE) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its words in order; empty for NULL.

    Words are longest runs without a separator byte; A-Z count as a-z. Short
    texts are hashed together in blocks; a text longer than a block is alone.
    """
    block: list[bytes] = []
    size = 0
    for text in texts:
        encoded = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if block and size + len(encoded) > BLOCK_BYTES:
            yield from _block_hashes(block, separators)
            block, size = [], 0
        block.append(encoded)
        size += len(encoded) + 1
    if block:
        yield from _block_hashes(block, separators)


def _block_hashes(block: list[bytes], separators: bytes) -> list[np.ndarray]:
    joint = np.frombuffer(separators[:1].join(block), dtype=np.uint8)
    if not len(joint):
        return [np.empty(0, dtype=np.uint64) for _ in block]
    hashes, starts = hashed_words(joint, separators)
    text_ends = np.cumsum([len(b) + 1 for b in block])[:-1]
    return np.split(hashes, np.searchsorted(starts, text_ends))
