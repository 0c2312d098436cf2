"""Byte-level BPE with a bucket queue of merge ranks.

Each merge rank has a bucket of linked-list positions where that merge is
possible.  A two-level bitmap says which buckets hold something, so the next
rank is found by two find-first-set steps, whatever the text's length.  A
position whose pair has changed since it was queued is skipped when met.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgelens.llm.token_ids import SPLIT_PATTERN, read_ranks

CACHED_PIECES = 600_000


class Pieces(dict):
    """Token ids by pre-token, as the bytes of 32-bit integers, merged on first
    sight.  When full, the entries become the older generation, from which
    those still in use come back.

    The queue's state is kept between merges, as each one leaves it empty:
    ``buckets`` (positions by rank, a heap each) and ``words`` (which of 256
    neighbouring buckets hold something, under a top bitmap over the words).
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.older = ranks, {}
        size = max(ranks.values(), default=0) + 1
        self.buckets: list[list[int]] = [[] for _ in range(size)]
        self.words = [0] * (size // 256 + 1)
        self.bits = [1 << i for i in range(256)]
        self.pairs = [[ranks.get(bytes((a, b))) for b in range(256)] for a in range(256)]

    def __missing__(self, text: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        ids = self[text] = self.older.get(text) or array("i", self.merge(text.encode())).tobytes()
        return ids

    def merge(self, piece: bytes) -> list[int]:
        find, buckets, words, bit = self.ranks.get, self.buckets, self.words, self.bits
        if (whole := find(piece)) is not None:
            return [whole]
        n, top, pairs = len(piece), 0, self.pairs
        after, before = list(range(1, n + 2)), list(range(-1, n))  # token i is piece[i:after[i]]
        waiting = [pairs[a][b] for a, b in zip(piece, piece[1:])]
        waiting.append(None)
        for i, rank in enumerate(waiting):
            if rank is not None:
                if held := buckets[rank]:
                    held.append(i)  # ascending, hence a heap
                else:
                    held.append(i)
                    word = rank >> 8
                    words[word] |= bit[rank & 255]
                    top |= bit[word] if word < 256 else 1 << word
        while top:
            word = (top & -top).bit_length() - 1
            held = words[word]
            low = held & -held
            rank = (word << 8) + low.bit_length() - 1
            bucket = buckets[rank]
            i = bucket.pop() if len(bucket) == 1 else heappop(bucket)
            if not bucket:
                words[word] = held = held ^ low
                if not held:
                    top &= top - 1
            if waiting[i] != rank:
                continue  # the pair has changed since
            gone = after[i]
            end = after[i] = after[gone]
            waiting[gone] = None
            if end < n:
                before[end] = i
                new = waiting[i] = find(piece[i : after[end]])
                if new is not None:
                    if not (held := buckets[new]):
                        words[new >> 8] |= bit[new & 255]
                        top |= 1 << (new >> 8)
                    heappush(held, i)
            else:
                waiting[i] = None
            if i:
                left = before[i]
                new = waiting[left] = find(piece[left:end])
                if new is not None:
                    if not (held := buckets[new]):
                        words[new >> 8] |= bit[new & 255]
                        top |= 1 << (new >> 8)
                    heappush(held, left)
        ids, i = [], 0
        while i < n:
            ids.append(find(piece[i : after[i]]))
            i = after[i]
        return ids


@functools.lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    return Pieces(read_ranks(path))


@functools.lru_cache(maxsize=1)
def splitter() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


def encode_text(text: str, pieces: Pieces) -> np.ndarray:
    return np.frombuffer(b"".join(map(pieces.__getitem__, splitter().findall(text))), np.int32)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids) for every document; NULL and empty texts have no ids.

    ``ranks`` is the path of a rank file that every worker can read.  Repeated
    rows are encoded as often as they occur; other columns are unused.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [encode_text(t.as_py() or "", pieces) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), column], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the ids' bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = read_ranks(ranks)
        tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            tokens[rank] = token
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_pylist())) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
