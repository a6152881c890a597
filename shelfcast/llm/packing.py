"""Pack token sequences of a fixed length from whole documents, by bounded-space best fit.

Every document becomes its token ids followed by one separator id. A document
longer than a sequence is cut into full-length pieces; only its first piece
may be shorter. A piece is never split, and goes to the open sequence that it
fills best. Open sequences are found through a bitset whose bit ``f`` is set
while a sequence with ``f`` free places is open, so a placement costs a shift
and a mask, whatever the number of open sequences. That number is bounded:
when a new sequence would exceed it, the fullest open one closes.

Each task packs its own rows as they stream by, the longest of a batch first;
nothing is shuffled. Memory holds one batch and the free places of the open
sequences. A lost task is repeated with the same result as long as its input
partition has the same rows in the same order, as files have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encode, load_encoder

OPEN_SEQUENCES = 4096


class OpenSequences:
    """At most ``limit`` sequences of ``capacity`` places that can still take pieces."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self._free_bits = 0  # bit f: some open sequence has f free places
        self._by_free: dict[int, list[int]] = {}
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the fullest open sequence with room for it; its sequence and offset there."""
        fitting = self._free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._open == self.limit:
                self._take((self._free_bits & -self._free_bits).bit_length() - 1)
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if free > length:
            self._by_free.setdefault(free - length, []).append(sequence)
            self._free_bits |= 1 << (free - length)
            self._open += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        same = self._by_free[free]
        sequence = same.pop()
        self._open -= 1
        if not same:
            self._free_bits &= ~(1 << free)
        return sequence


def piece_starts(n_ids: int, capacity: int) -> range | list[int]:
    """Where the pieces of a document begin: full length except for the first."""
    first = n_ids % capacity
    return range(0, n_ids, capacity) if not first else [0, *range(first, n_ids, capacity)]


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    separator: int = 0,
    open_sequences: int = OPEN_SEQUENCES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece, with its token ids and its place.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length``, ``token_ids`` (little-endian unsigned
    32-bit), ``sequence_id`` and ``offset`` (gapless within a sequence). A NULL
    or empty text gives one piece that holds the separator alone. Repeated
    rows are packed each time; a NULL id is kept as NULL. Other columns are
    not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        end = np.array([separator], dtype="<u4")
        bins = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 33)
        for batch in batches:
            owners, pieces, starts, lengths, ids = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                all_ids = np.concatenate([encode(encoder, value.as_py()), end]).astype("<u4", copy=False)
                cuts = piece_starts(len(all_ids), capacity)
                for piece, start in enumerate(cuts):
                    stop = cuts[piece + 1] if piece + 1 < len(cuts) else len(all_ids)
                    owners.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    ids.append(all_ids[start:stop].tobytes())
            places = np.empty((len(lengths), 2), dtype=np.int64)
            for k in np.argsort(-np.array(lengths, dtype=np.int64), kind="stable").tolist():
                places[k] = bins.place(lengths[k])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owners, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(places[:, 0]),
                    pa.array(places[:, 1]),
                ],
                names=["doc_id", "piece", "start", "length", "token_ids", "sequence_id", "offset"],
            )

    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(
        run,
        f"doc_id {id_type}, piece int, start long, length long, token_ids binary, sequence_id long, offset long",
    )
