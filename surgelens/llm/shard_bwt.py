"""Repeated strings from merged Burrows-Wheeler transforms.

A shard is a run of text pieces.  Its suffixes are sorted once; the symbol
before each sorted suffix makes the shard's transform.  Several transforms are
merged by refining an interleave: it starts with one shard after the other,
and each round deals the merged transform out by symbol, which sorts all
suffixes by one symbol more.  Suffixes are never sorted again, and the block
borders that appear on the way tell how long a prefix neighbours share.

A symbol here is a block of ``step`` bytes and the suffix at byte p continues
at p + step, so that ``rounds`` rounds compare ``step * rounds`` bytes.
"""

from __future__ import annotations

import numpy as np

from surgelens.llm.words import BYTE_VALUES, mixed, powers, running_hash


def dealt(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of hashed ``symbols``, and the symbols in that order.

    Symbols and places are sorted as one number, which drops a symbol's low
    bits; of 16 million symbols 40 bits remain.
    """
    bits = np.uint64(len(symbols).bit_length())
    keys = symbols >> bits << bits | np.arange(len(symbols), dtype=np.uint64)
    keys.sort()
    return (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), keys >> bits


class Shard:
    """Sorted suffixes of concatenated pieces and their transform."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, step: int, rounds: int, seed: int):
        n = len(data)
        sums = np.pad(running_hash(data, BYTE_VALUES), (0, step), mode="edge")
        symbol = mixed((sums[step : step + n] - sums[:n]) * powers(n)[1])
        starts = np.concatenate([[0], ends[:-1]])
        left = np.repeat(ends, ends - starts) - np.arange(n)
        # A block that runs past its piece's end equals no other.
        final = np.flatnonzero(left < step)
        symbol[final] = mixed(final.astype(np.uint64) + np.uint64((seed << 40) + 1))
        # The suffix before p starts at p - step; a chain's first suffix follows its last.
        before = np.arange(n) - step
        place = np.arange(n) - np.repeat(starts, ends - starts)
        opening = np.flatnonzero(place < step)
        length = (place + left)[opening]
        before[opening] = opening + (length - 1 - place[opening]) // step * step
        order = np.arange(n)
        for _ in range(rounds):
            order = before[order]
            order = order[dealt(symbol[order])[0]]
        self.suffixes, self.transform = order, symbol[before[order]]


def merged_blocks(shards: list[Shard], rounds: int) -> list[np.ndarray]:
    """For each shard, a number for every suffix in text order; two suffixes of
    any shards have the same one if their first ``rounds`` symbols agree."""
    source = np.repeat(np.arange(len(shards)), [len(s.suffixes) for s in shards]).astype(np.int16 if len(shards) < 1 << 15 else np.int64)
    block = np.zeros(len(source), np.int64)
    symbols = np.empty(len(source), np.uint64)
    for _ in range(rounds):
        for i, shard in enumerate(shards):
            symbols[source == i] = shard.transform
        order, symbol = dealt(symbols)
        source, old = source[order], block[order]
        border = np.append(False, (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1]))
        block = np.cumsum(border)
    found = []
    for i, shard in enumerate(shards):
        own = np.empty(len(shard.suffixes), np.int64)
        own[shard.suffixes] = block[source == i]
        found.append(own)
    return found


def repeated_starts(pieces: list[bytes], starts: np.ndarray, length: int, step: int, shard_bytes: int = 1 << 19) -> list[np.ndarray]:
    """For each piece, which of its first ``starts`` positions begin a string
    of ``length`` bytes that another such position, of any piece, begins too.

    ``length`` is a multiple of ``step``; strings do not run past a piece.
    """
    rounds = length // step
    sizes = np.array([len(p) for p in pieces])
    shard_of = np.cumsum(sizes) // shard_bytes
    shards, valid = [], []
    for s in np.unique(shard_of):
        chosen = np.flatnonzero(shard_of == s)
        ends = np.cumsum(sizes[chosen])
        shards.append(Shard(np.frombuffer(b"".join(pieces[i] for i in chosen), np.uint8), ends, step, rounds, int(s)))
        place = np.arange(ends[-1]) - np.repeat(ends - sizes[chosen], sizes[chosen])
        valid.append(place < np.repeat(starts[chosen], sizes[chosen]))
    blocks = merged_blocks(shards, rounds)
    times = sum(np.bincount(b[v], minlength=max(map(np.max, blocks)) + 1) for b, v in zip(blocks, valid))
    repeated = np.concatenate([v & (times[b] > 1) for b, v in zip(blocks, valid)])
    first = np.cumsum(sizes) - sizes
    return [repeated[a : a + n] for a, n in zip(first, starts)]
