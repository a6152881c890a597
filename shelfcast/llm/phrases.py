"""Words and phrases of many texts at once, told apart exactly.

Texts are read as UTF-8 bytes in blocks of bounded size. A block gives its
words as codes (equal codes mean equal bytes), so that phrases are compared as
pairs of numbers and only distinct ones are ever looked at as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class Words:
    """The words of a block, in order.

    ``flat`` holds their bytes, each word followed by one space; ``starts`` and
    ``ends`` are places in it. ``row`` is the text that a word belongs to.
    Phrases lie within one ``run``. Words that are not ``fresh`` were in the
    block before, and only begin phrases that end in fresh words.
    """

    flat: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    run: np.ndarray
    fresh: np.ndarray

    def split(self) -> list[bytes]:
        return self.flat.tobytes().split(b" ")[:-1]


@dataclass(frozen=True)
class Phrases:
    """The phrases of ``n`` words of a block: where each begins, its code, and where each code occurs first."""

    n: int
    at: np.ndarray
    code: np.ndarray
    first: np.ndarray


def _lookup(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


class WordReader:
    """Splits texts into lower-case words (A-Z only) at the bytes ``breaks``.

    Bytes among ``run_breaks``, which also end words, end a run of words as
    well. ``context`` is the number of words before a phrase's last one.
    """

    def __init__(self, breaks: bytes, run_breaks: bytes = b"", context: int = 0):
        self._is_break, self._ends_run = _lookup(breaks + run_breaks), _lookup(run_breaks)
        self._next_break = re.compile(b"[" + re.escape(breaks + run_breaks) + b"]")
        self._context = context

    def blocks(self, texts: Iterable[bytes | None]) -> Iterator[Words]:
        """Blocks that together hold every word of every text once as fresh; a NULL text has none.

        A text longer than a block is cut between words, and the last words
        before the cut are repeated.
        """
        rows, parts, repeated, size = [], [], [], 0
        for row, text in enumerate(texts):
            start, before, n_before = 0, b"", 0
            while text and start < len(text):
                cut = self._next_break.search(text, start + BLOCK_BYTES)
                end = cut.start() if cut else len(text)
                part = before + text[start:end]
                if end < len(text):
                    before, n_before_next = self._last_words(part)
                rows.append(row)
                parts.append(part)
                repeated.append(n_before)
                size += len(part)
                if end < len(text):
                    n_before = n_before_next
                start = end
                if size >= BLOCK_BYTES:
                    yield self._words(rows, parts, repeated)
                    rows, parts, repeated, size = [], [], [], 0
        if parts:
            yield self._words(rows, parts, repeated)

    def _last_words(self, part: bytes) -> tuple[bytes, int]:
        """The last words of the run that goes on after ``part``, and their number."""
        words = self._words([0], [part], [0])
        raw = np.frombuffer(part, dtype=np.uint8)
        inside = np.flatnonzero(~self._is_break[raw])
        if not self._context or not len(inside) or self._ends_run[raw[inside[-1] + 1 :]].any():
            return b"", 0
        n = min(self._context, int((words.run == words.run[-1]).sum()))
        return words.flat[words.starts[-n] : words.ends[-1]].tobytes(), n

    def _words(self, rows: list[int], parts: list[bytes], repeated: list[int]) -> Words:
        raw = np.frombuffer(b" ".join(parts).lower() + b" ", dtype=np.uint8)
        part_ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        inside = ~self._is_break[raw]
        ends_run = self._ends_run[raw]
        inside[part_ends], ends_run[part_ends] = False, True
        last = np.flatnonzero(inside[:-1] & ~inside[1:])
        begins = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        kept = inside.copy()
        kept[last + 1] = True
        flat = np.where(inside, raw, np.uint8(32))[kept]
        ends = np.cumsum(last - begins + 2) - 1
        part = np.searchsorted(part_ends, begins)
        number = np.arange(len(begins)) - np.searchsorted(part, part)
        return Words(
            flat=flat,
            starts=ends - (last - begins + 1),
            ends=ends,
            row=np.array(rows, dtype=np.int64)[part],
            run=np.cumsum(ends_run)[begins],
            fresh=number >= np.array(repeated, dtype=np.int64)[part],
        )


def phrases(words: Words, longest: int) -> Iterator[Phrases]:
    """All phrases of 1 to ``longest`` words that end in a fresh word, by length."""
    if not len(words.starts):
        return
    single, names = pd.factorize(np.array(words.split(), dtype=object))
    at, code = np.arange(len(single)), single.astype(np.int64)
    for n in range(1, longest + 1):
        if n > 1:
            goes_on = at + n - 1 < len(single)
            at, code = at[goes_on], code[goes_on]
            goes_on = words.run[at] == words.run[at + n - 1]
            at, code = at[goes_on], code[goes_on]
            code = pd.factorize(code * len(names) + single[at + n - 1])[0]
        fresh = words.fresh[at + n - 1]
        own_at, own_code = at[fresh], code[fresh]
        if not fresh.all():
            own_code = pd.factorize(own_code)[0]
        first = np.zeros(own_code.max(initial=-1) + 1, dtype=np.int64)
        first[own_code[::-1]] = own_at[::-1]
        yield Phrases(n, own_at, own_code, first)
