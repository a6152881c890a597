"""A filter of fixed size that tells which values can't be among very many others.

It never stops a value that was put in, and lets a few others pass; the fuller
it is, the more. Its size does not depend on the data, so it can be broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26
_LAST_BIT = np.uint64(FILTER_BITS - 1)


def empty_filter() -> np.ndarray:
    return np.zeros(FILTER_BITS // 64, dtype=np.uint64)


def with_hashes(known: np.ndarray, hashes: DataFrame) -> np.ndarray:
    """The filter with the two bits of each of the ``hashes`` (hash long). The driver receives no more than a filter."""
    last = FILTER_BITS - 1
    at = F.explode(F.array(F.col("hash").bitwiseAND(last), F.shiftright("hash", 32).bitwiseAND(last))).alias("at")
    slots = hashes.select(at).groupBy(F.shiftright("at", 6).alias("slot"))
    merged = slots.agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow()
    known = known.copy()
    known[merged["slot"].to_numpy()] |= merged["bits"].to_numpy().view(np.uint64)
    return known


def passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both bits that stand for a hash are set."""
    low, high = hashes & _LAST_BIT, (hashes >> np.uint64(32)) & _LAST_BIT
    first, second = (known[at >> np.uint64(6)] >> (at & np.uint64(63)) for at in (low, high))
    return (first & second & np.uint64(1)).astype(bool)
