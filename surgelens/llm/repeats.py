"""Removing long strings that occur more than once in a corpus.

Every window of ``length`` bytes is named by its anchor, the smallest hash of
its 64-byte strings, so equal windows have equal anchors wherever they lie.
Neighbouring windows with one anchor in one place form a run.  Only runs whose anchor
occurs again can hold a repeated window.  If their texts are equal, all their
windows repeat; of different texts one each is kept, and the merged
Burrows-Wheeler transforms of these (:mod:`surgelens.llm.shard_bwt`) tell
which windows repeat.

An anchor with more text than one task should hold, such as a common line with
other text around it each time, has its runs cut by their distance to the
anchor.  Equal windows have equal distances, so each part gets a new anchor, the
hash of the bytes that all windows at its distances share.  Ranges of distances
get narrower until the texts of every anchor are small; a range of one is the
window itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgelens.llm.shard_bwt import repeated_starts
from surgelens.llm.storage import small_side, stored
from surgelens.llm.words import BYTE_VALUES, byte_chunks, mixed, powers, running_hash

LENGTH = 400
GRAM = 64
STEP = 50
GROUP_BYTES = 1 << 20
SPANS = (64, 8, 1)


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor in one place: (row, anchor, content, start, windows).

    ``content`` is a hash of all bytes that the run's windows cover; ``start``
    counts from the row's first byte.
    """
    n, width = len(data), length - GRAM + 1
    if n < length:
        return (np.empty(0, np.int64),) * 5
    sums, inverse = running_hash(data, BYTE_VALUES), powers(n)[1]
    grams = (sums[GRAM:] - sums[:-GRAM]) * inverse[: n - GRAM + 1]
    blocks = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(grams)] = grams
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    anchors = np.minimum(ahead[: n - length + 1], behind[width - 1 : width + n - length])
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.flatnonzero(windows)
    first = np.zeros(len(anchors) + 1, bool)
    first[offsets[:-1][row]] = True
    first[(offsets[:-1] + windows)[row]] = True
    first[1:-1] |= anchors[1:] != anchors[:-1]
    first[1:] |= grams[: len(anchors)] == anchors  # the anchor's place is left behind
    begin = np.flatnonzero(first[:-1])
    end = np.append(begin[1:], len(anchors))
    row = np.searchsorted(offsets, begin, "right") - 1
    within = begin < offsets[row] + windows[row]
    row, begin, end = row[within], begin[within], end[within]
    content = mixed((sums[end - 1 + length] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
    return row, anchors[begin].view(np.int64), content.view(np.int64), begin - offsets[row], end - begin


def _runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            for at, data, offsets in byte_chunks(batch.column(2)):
                row, *columns = window_runs(data, offsets, length)
                rows = pa.array(row + at)
                yield pa.RecordBatch.from_arrays([ids.take(rows), keys.take(rows), *map(pa.array, columns)], ["doc_id", "text_key", "anchor", "content", "start", "windows"])

    return run


def run_parts(data: np.ndarray, offsets: np.ndarray, grams: np.ndarray, windows: np.ndarray, length: int, span: int) -> tuple[np.ndarray, ...]:
    """Runs, one per row, cut where the distance to the anchor passes a multiple
    of ``span``: (row, anchor, content, start, windows) as in ``window_runs``.

    ``grams`` has the hash of the 64-byte string that the distance is counted to.
    """
    sums, inverse = running_hash(data, BYTE_VALUES), powers(len(data))[1]
    hashes = (sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1]
    begin = offsets[:-1]
    found = np.flatnonzero(hashes == np.repeat(grams.view(np.uint64), np.diff(offsets))[: len(hashes)])
    place = found[np.searchsorted(found, begin)]
    far = place - begin
    ranges = far // span - (far - windows + 1) // span + 1
    row = np.repeat(np.arange(len(begin)), ranges)
    nth = (far // span)[row] - np.arange(len(row)) + np.repeat(np.cumsum(ranges) - ranges, ranges)
    begin, far, place = begin[row], far[row], place[row]
    first, last = np.maximum(0, far - (nth + 1) * span + 1), np.minimum(windows[row] - 1, far - nth * span)
    a, b = place - nth * span, place - (nth + 1) * span + 1 + length
    anchor = mixed((sums[b] - sums[a]) * inverse[a] + nth.astype(np.uint64))
    a, b = begin + first, begin + last + length
    content = mixed((sums[b] - sums[a]) * inverse[a] + (last - first + 1).astype(np.uint64))
    return row, anchor.view(np.int64), content.view(np.int64), first, last - first + 1


def _narrowed(length: int, span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, grams, starts, windows, pieces = batch.columns
            for at, data, offsets in byte_chunks(pieces):
                own = slice(at, at + len(offsets) - 1)
                row, anchor, content, first, n = run_parts(data, offsets, grams.to_numpy()[own], windows.to_numpy()[own], length, span)
                rows = pa.array(row + at)
                columns = [anchor, content, starts.to_numpy()[row + at] + first, n]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(rows), keys.take(rows), *map(pa.array, columns), grams.take(rows)], ["doc_id", "text_key", "anchor", "content", "start", "windows", "gram"]
                )

    return run


def _compare(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Ranges of repeated windows in runs of different text."""
        pieces, windows = group["piece"].to_list(), group["windows"].to_numpy()
        repeated = repeated_starts(pieces, windows, length, STEP)
        rows = []
        for anchor, content, starts in zip(group["anchor"], group["content"], repeated):
            borders = np.flatnonzero(np.diff(starts.astype(np.int8), prepend=0, append=0))
            rows += [(anchor, content, a, b) for a, b in borders.reshape(-1, 2).tolist()]
        return pd.DataFrame(rows, columns=["anchor", "content", "first", "last"])

    return run


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, text_key, ranges): for each text, ranges of window starts whose
    ``length`` bytes also start elsewhere in ``docs``."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")
    columns = "doc_id long, text_key long, anchor long, content long, start long, windows long"
    runs = stored(keyed.mapInArrow(_runs(length), columns), "runs").withColumn("gram", F.col("anchor"))
    size = (F.col("windows") + length - 1).cast("int")
    piece = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, size).alias("piece")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    example = F.struct("doc_id", "text_key", "start", "windows")
    whole, differ, texts = [], [], []
    spans = iter(SPANS)
    while True:
        anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        anchors = stored(anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")), "anchors")
        runs = stored(runs.join(small_side(anchors, 1_000_000), "anchor"), "candidates")
        whole.append(runs.where("NOT differ").select("doc_id", "text_key", "start", (F.col("start") + F.col("windows")).alias("stop")))
        runs = runs.where("differ").drop("differ")
        found = stored(runs.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(example).alias("at")).select("anchor", "content", "n", "at.*"), "texts")
        large = stored(found.groupBy("anchor").agg(F.sum(size).alias("size")).where(F.col("size") > GROUP_BYTES).select("anchor"), "large")
        if large.isEmpty():
            break
        large = small_side(large, 1_000_000)
        differ.append(runs.join(large, "anchor", "left_anti"))
        texts.append(found.join(large, "anchor", "left_anti"))
        places = runs.join(large, "anchor").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "gram", "start", "windows").distinct()
        pieces = keyed.join(small_side(stored(places, "places"), 1_000_000), same).select("doc_id", "text_key", "gram", "start", "windows", piece)
        runs = stored(pieces.mapInArrow(_narrowed(length, next(spans)), f"{columns}, gram long"), "parts")
    whole, differ, texts = (reduce(DataFrame.unionByName, parts) for parts in (whole, [*differ, runs], [*texts, found]))

    groups = max(1, math.ceil((texts.agg(F.sum(size)).first()[0] or 0) / GROUP_BYTES))
    places = small_side(texts.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}), 1_000_000)
    pieces = keyed.join(places, same).select("anchor", "content", "windows", piece)
    found = pieces.groupBy(F.pmod("anchor", F.lit(groups)).alias("group")).applyInPandas(_compare(length), "anchor long, content long, first long, last long")
    found = found.unionByName(texts.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("first"), F.col("windows").alias("last")))
    found = stored(found, "repeated")
    partly = differ.join(small_side(found, 1_000_000), ["anchor", "content"]).select(
        "doc_id", "text_key", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last")).alias("stop")
    )
    return whole.unionByName(partly).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))


def remove_repeats(docs: DataFrame, as_text: bool = False, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``removed``, the byte spans covered by repeated strings,
    and ``kept``, the remaining bytes.

    A string is repeated if ``length`` bytes or more of it occur again;
    ``length`` is a multiple of ``STEP`` and at least 100.
    Every copy of a repeated string goes, also within one text.  Texts are
    judged as given, not after removals.  NULL and empty texts have no spans
    and an empty ``kept``; of repeated rows nothing is kept if they are long
    enough.  With ``as_text`` ``kept`` is a string, without characters that
    were cut in two.  Columns named ``removed`` and ``kept`` are replaced.
    """
    if length < 2 * STEP or length % STEP:
        raise ValueError(f"length must be a multiple of {STEP} from {2 * STEP}: {length}")
    docs = docs.drop("removed", "kept")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = stored(repeated_windows(plain, length), "ranges").withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                data, merged = (text.as_py() or "").encode(), []
                for span in sorted((r["start"], r["stop"] + length - 1) for r in found.as_py() or ()):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1] = (merged[-1][0], max(span[1], merged[-1][1]))
                    else:
                        merged.append(span)
                edges = [0, *(e for span in merged for e in span), len(data)]
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            if as_text:
                kept = [k.decode("utf-8", "ignore") for k in kept]
            found = [pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string() if as_text else pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "removed", "kept"])

    joined = docs.join(small_side(ranges), (F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))) & (F.xxhash64("text") == F.col("_key")), "left")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return joined.select(*docs.columns, "ranges").mapInArrow(cut, f"{fields}, removed array<struct<start:long,end:long>>, kept {'string' if as_text else 'binary'}")
