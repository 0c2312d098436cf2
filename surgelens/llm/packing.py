"""Packing tokenised documents into training sequences of a fixed length.

Documents become pieces of at most ``capacity`` tokens.  Pieces are packed by
online best fit with a bounded number of open sequences: a bit set holds the
free spaces for which a sequence is open, so the tightest fit is the lowest
set bit at or above the piece's length.  When all places are taken, the
fullest sequence closes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgelens.llm.token_ids import encoder

CAPACITY = 1024
END_ID = 2
OPEN_SEQUENCES = 1024
PIECES_PER_TASK = 250_000


def cut(n: int, capacity: int) -> list[int]:
    """Piece bounds of a document of ``n`` tokens: whole if it fits, else
    full pieces after a first one that takes the remainder."""
    return [0, *range(n % capacity or min(n, capacity), n + 1, capacity)]


def token_pieces(docs: DataFrame, ranks: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every piece of every document.

    ``ids`` holds little-endian unsigned 32-bit token ids; each document ends
    with ``end_id``.  NULL and empty texts are one piece with that id alone.
    Repeated rows are packed as often as they occur; other columns are unused.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(ranks)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(tokens.encode_to_numpy(text.as_py() or "", disallowed_special=()), end_id).astype("<u4")
                bounds = cut(len(ids), capacity)
                rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                held += len(ids)
                if held > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names, kinds = ["doc_id", "piece", "start", "length", "ids"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """Best fit over at most ``places`` open sequences."""

    def __init__(self, capacity: int, places: int, first_id: int):
        self.capacity, self.places, self.next_id = capacity, places, first_id
        self.free = 0  # bit s is set if an open sequence has s tokens of space
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.free ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece somewhere; returns (sequence, offset)."""
        if fitting := self.free >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := space - length:
            if self.open == self.places:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES, pieces_per_task: int = PIECES_PER_TASK, spread: bool = True) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` needs a ``length`` column between 1 and ``capacity``.  Each task
    leaves at most ``open_sequences`` partly filled sequences; memory does not
    grow with the pieces.  With ``spread`` a task packs about
    ``pieces_per_task`` pieces, for which ``pieces`` is counted first and
    should be a stored table of short rows.  Otherwise pieces are packed where
    they are, without a second pass, at the price of more open ends.
    """
    pieces = pieces.drop("sequence_id", "offset")
    if spread:
        pieces = pieces.repartition(max(1, math.ceil(pieces.count() / pieces_per_task)))
    at = pieces.columns.index("length")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        space = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [space.place(n) for n in batch.column(at).to_pylist()]
            columns = [pa.array([p[i] for p in placed], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.mapInArrow(fill, schema)
