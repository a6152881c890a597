"""CRC-32 of many short byte strings at once.

Strings of equal length form one matrix of bytes. Its CRCs advance together,
one column at a time, and are then put back in the order of the strings.
"""

from __future__ import annotations

import zlib

import numpy as np

LONGEST_COLUMNS = 64
MATRIX_ROWS = 1 << 15
# What one byte adds to a CRC: the CRC is linear, so the constant part drops out.
_TABLE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)


def crc32(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of ``flat[start:end]`` for every pair of places.

    Strings over ``LONGEST_COLUMNS`` bytes are rare and seldom equally long, so
    each of them is a step of its own.
    """
    lengths = ends - starts
    found = np.zeros(len(starts), dtype=np.uint32)
    order = np.argsort(lengths.astype(np.uint32), kind="stable")
    bounds = np.searchsorted(lengths[order], np.arange(LONGEST_COLUMNS + 2))
    for length in range(1, LONGEST_COLUMNS + 1):
        for begin in range(bounds[length], bounds[length + 1], MATRIX_ROWS):
            rows = order[begin : min(begin + MATRIX_ROWS, bounds[length + 1])]
            matrix = np.lib.stride_tricks.sliding_window_view(flat, length)[starts[rows]]
            crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
            for column in matrix.T:
                crc = _TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
            found[rows] = ~crc
    for row in order[bounds[LONGEST_COLUMNS + 1] :]:
        found[row] = zlib.crc32(flat[starts[row] : ends[row]])
    return found
