"""Find benchmark passages in documents, also with small edits.

Texts are compared as lower-case letters and digits, with one space for any
run of other characters. An item of ``m`` characters occurs in a document if
some region of it is within ``k = floor(ERROR_RATE * m)`` edits. Items under
``MIN_CHARS`` characters must occur exactly, as whole words.

By the q-gram lemma such a region shares at least ``m - Q + 1 - k * Q``
q-grams with the item, all on diagonals (position in the document less
position in the item) at most ``k`` apart. So the shared q-grams are counted
in overlapping diagonal bands, each wide enough to hold a whole occurrence;
only bands that reach the bound are kept, and each is verified by an alignment
restricted to its diagonals. Nothing within the edit budget is lost.

The documents stay where they are: the q-gram index of the benchmark is
broadcast. A benchmark over ``INDEX_CHARS`` characters is indexed in several
parts of bounded size, which the documents pass one after another.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 8
ERROR_RATE = 0.08
MIN_CHARS = 32
TELLING_CHARS = 16  # shorter items occur by chance
INDEX_CHARS = 1 << 24
BLOCK_CHARS = 1 << 20
_FILTER_BITS = 22
_GAP = 1 << 32  # more than the longest item
MATCH = "array<struct<item_id:bigint,start:bigint,end:bigint,edits:int>>"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For every code point its lower-case letter or digit, or 0."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalnum():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def normalised(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The characters that are compared, and the position of each in the text."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    chars = _folded()[points]
    keep = np.flatnonzero((chars != 0) | np.r_[False, chars[:-1] != 0])
    return chars[keep], keep


def _as_words(chars: np.ndarray) -> str:
    """Compared characters as text with one space around every word."""
    return " " + np.where(chars == 0, np.uint32(32), chars).tobytes().decode("utf-32-le", "surrogatepass") + " "


def _qgrams(chars: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each position on."""
    values, span = chars.astype(np.uint64), 1
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
        values = (values[: len(values) - span] * np.uint64(factor)) ^ (values[span:] + np.uint64(span))
        span *= 2
    return values * np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QgramIndex:
    """Where each q-gram occurs in the items, sorted by its hash."""

    ids: list
    items: list[np.ndarray]
    longest: int
    edits: np.ndarray
    needed: np.ndarray
    filter: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    item: np.ndarray
    position: np.ndarray
    short: ahocorasick.Automaton | None

    @staticmethod
    def build(rows: list[tuple]) -> QgramIndex:
        found = [(item_id, normalised(text)[0]) for item_id, text in rows]
        found = [(i, chars[:-1] if len(chars) and not chars[-1] else chars) for i, chars in found]
        short: dict[str, list] = {}
        for item_id, chars in found:
            if 0 < len(chars) < MIN_CHARS:
                short.setdefault(_as_words(chars), []).append(item_id)
        automaton = ahocorasick.Automaton() if short else None
        for words, ids in short.items():
            automaton.add_word(words, (len(words) - 2, ids))
        if short:
            automaton.make_automaton()
        found = [(i, chars) for i, chars in found if len(chars) >= MIN_CHARS]
        lengths = np.array([len(chars) for _, chars in found], dtype=np.int64)
        edits = np.floor(ERROR_RATE * lengths).astype(np.int64)
        grams = [_qgrams(chars) for _, chars in found] or [np.empty(0, np.uint64)]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        unique, first = np.unique(hashes[order], return_index=True)
        bits = np.zeros(1 << _FILTER_BITS, dtype=bool)
        bits[unique >> np.uint64(64 - _FILTER_BITS)] = True
        counts = [len(g) for g in grams]
        return QgramIndex(
            ids=[i for i, _ in found],
            items=[chars for _, chars in found],
            longest=int(lengths.max(initial=0)),
            edits=edits,
            needed=np.maximum(lengths - Q + 1 - edits * Q, 1),
            filter=bits,
            hashes=unique,
            first=np.append(first, len(hashes)),
            item=np.repeat(np.arange(len(grams)), counts)[order],
            position=np.concatenate([np.arange(c) for c in counts])[order],
            short=automaton,
        )

    def candidates(self, chars: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first diagonal, last diagonal) of every band with enough shared q-grams, fullest bands first."""
        if len(chars) < Q or not self.items:
            return []
        grams = _qgrams(chars)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        entry = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        known = self.hashes[entry] == grams[at]
        at, entry = at[known], entry[known]
        counts = self.first[entry + 1] - self.first[entry]
        posting = np.repeat(self.first[entry] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item = self.item[posting]
        diagonal = np.repeat(at, counts) - self.position[posting] + _GAP
        half = int(self.edits.max()) + 1
        # A band covers two halves, and bands overlap by one: any half + 1 diagonals lie within one of them.
        halves, shared = np.unique(item * (1 << 40) + diagonal // half, return_counts=True)
        beside = np.where(np.diff(halves, append=-1) == 1, np.append(shared[1:], 0), 0)
        item, band = halves >> 40, (halves & ((1 << 40) - 1)) * half - _GAP
        reached = np.flatnonzero(shared + beside >= self.needed[item])
        reached = reached[np.argsort(-(shared + beside)[reached], kind="stable")]
        return [(int(item[r]), int(band[r]), int(band[r]) + 2 * half - 1) for r in reached]

    def matches(self, text: str | None) -> list[dict]:
        """The best occurrence of each item in a text, in order of position."""
        chars, at = normalised(text)
        best: dict[int, tuple[int, int, int]] = {}
        step = max(BLOCK_CHARS, 4 * self.longest)
        for start in range(0, max(len(chars), 1), step):
            block = chars[start : start + step + 2 * self.longest]
            for item, low, high in self.candidates(block):
                if item in best and best[item][0] == 0:
                    continue
                found = align(self.items[item], block, low, high, int(self.edits[item]))
                if found and (item not in best or found[0] < best[item][0]):
                    best[item] = (found[0], start + found[1], start + found[2])
        rows = [
            {"item_id": self.ids[i], "start": int(at[a]), "end": int(at[b - 1]) + 1, "edits": e}
            for i, (e, a, b) in best.items()
        ]
        seen = set()
        for end, (length, ids) in self.short.iter(_as_words(chars)) if self.short and len(chars) else ():
            if (first := end - length - 1) >= 0 and ids[0] not in seen:
                seen.add(ids[0])
                place = {"start": int(at[first]), "end": int(at[first + length - 1]) + 1, "edits": 0}
                rows += [{"item_id": i, **place} for i in ids]
        return sorted(rows, key=lambda r: (r["start"], r["item_id"] is None, r["item_id"]))


def align(item: np.ndarray, chars: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits between an item and a region on the diagonals from low to high: (edits, start, end).

    None if that takes more than ``budget`` edits. Among regions with as few
    edits, the first to end is taken.
    """
    width = high - low + 1
    offsets = np.arange(width)
    padded = np.full(width + len(item), 0xFFFFFFFF, dtype=np.uint32)  # equals no character
    first, last = max(low, 0), min(high + len(item), len(chars))
    padded[first - low : last - low] = chars[first:last]
    # Cell j of row i: the item's first i characters against a region that ends before chars[low + i + j].
    cost, begin = np.zeros(width, dtype=np.int64), low + offsets
    for i, char in enumerate(item):
        diagonal = cost + (padded[i : i + width] != char)
        above = np.append(cost[1:] + 1, 1 << 30)
        cost = np.minimum(diagonal, above)
        begin = np.where(diagonal <= above, begin, np.append(begin[1:], 0))
        packed = (cost - offsets) * (1 << 20) + offsets
        source = np.minimum.accumulate(packed) & ((1 << 20) - 1)
        cost, begin = cost[source] + offsets - source, begin[source]
        if cost.min() > budget:
            return None
    ends = low + len(item) + offsets
    valid = (begin >= 0) & (ends <= len(chars)) & (begin < ends)
    if not valid.any():
        return None
    j = int(np.where(valid, cost, 1 << 30).argmin())
    return (int(cost[j]), int(begin[j]), int(ends[j])) if cost[j] <= budget else None


def benchmark_matches(benchmark: DataFrame, text: Column, item_id: str = "item_id", item_text: str = "text") -> Column:
    """A column with the benchmark items that occur in ``text``: their id, place in the text, and edits.

    Without items, for NULL and for empty texts the array is empty. Items
    without a letter or digit, or NULL, never occur. An item
    is listed once for a text, at its best occurrence; repeated items each.
    """
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).dropna(subset=["text"])
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // INDEX_CHARS) or 1
    found = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        shared = context.broadcast(QgramIndex.build(own.orderBy("item_id", "text").collect()))
        found.append(_search(shared)(text))
    return F.concat(*found) if len(found) > 1 else found[0]


def _search(shared):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))

    @F.arrow_udf(MATCH)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.matches(text.as_py()) for text in texts], kind)

    return search


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item that occurs in it."""
    found = docs.select(F.col(doc_id).alias("doc_id"), benchmark_matches(benchmark, F.col(text)).alias("match"))
    return found.select("doc_id", F.inline("match"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no benchmark item occurs, unchanged.

    Items with fewer than ``TELLING_CHARS`` letters and digits are left aside.
    """
    telling = F.length(F.regexp_replace("text", r"[^\p{L}\p{N}]", "")) >= TELLING_CHARS
    return docs.where(F.size(benchmark_matches(benchmark.where(telling), F.col(text))) == 0)
