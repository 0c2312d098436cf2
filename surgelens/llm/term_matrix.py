"""Word counts of texts as a sparse document-term matrix in shards.

Each shard holds the rows of some megabytes of text in compressed sparse row
form.  Its words are numbered within the shard first; one dictionary of all
words then gives every column its number in the whole matrix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgelens.llm.storage import small_side, stored

SHARD_BYTES = 16 << 20
ROW_GROUP_BYTES = 32 << 20
_SPACE = re.compile(r"[\x20\x09-\x0D]")


def cut_long(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(row, piece, text), with texts of over ``size`` bytes cut between words.

    Their pieces are numbered from 1; whole texts have number 0.
    """
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= size:
        return np.arange(len(texts)), np.zeros(len(texts), np.int64), texts
    found = []
    for row, text in enumerate(texts.to_pylist()):
        start, piece = 0, 0
        while len(text) - start > size and (space := _SPACE.search(text, start + size)):
            piece += 1
            found.append((row, piece, text[start : space.start()]))
            start = space.start()
        found.append((row, piece and piece + 1, text[start:]))
    rows, pieces, parts = zip(*found)
    return np.array(rows), np.array(pieces), pa.array(parts, pa.string())


def _one(values: pa.Array | np.ndarray) -> pa.ListArray:
    """``values`` as the list in a column of one row."""
    values = values if isinstance(values, pa.Array) else pa.array(values, pa.int64())
    return pa.ListArray.from_arrays([0, len(values)], values)


def _coded(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shards whose columns are numbered by their own list of words."""
        for batch in batches:
            rows, pieces, texts = cut_long(batch.column(1).fill_null(""), size)
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(texts):
                done = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
                split = pc.ascii_split_whitespace(texts.slice(start, end - start))
                words, row = pc.list_flatten(split), pc.list_parent_indices(split)
                real = pc.greater(pc.binary_length(words), 0)
                coded = words.filter(real).dictionary_encode()
                cells = row.filter(real).to_numpy() * np.int64(len(coded.dictionary)) + coded.indices.to_numpy()
                cells, counts = np.unique(cells, return_counts=True)
                of_row, column = np.divmod(cells, max(1, len(coded.dictionary)))
                starts = np.searchsorted(of_row, np.arange(end - start + 1))
                # Most counts are small: one byte each unless some need more.
                cell_values = [pa.array([v.tobytes()]) for v in (column.astype(np.int32), counts.astype(np.min_scalar_type(counts.max(initial=0))))]
                keys = batch.column(0).take(pa.array(rows[start:end]))
                yield pa.RecordBatch.from_arrays(
                    [_one(keys), _one(pieces[start:end]), _one(starts), *cell_values, _one(coded.dictionary)],
                    ["keys", "pieces", "starts", "columns", "counts", "words"],
                )
                start = end

    return run


def _row_sums(shard: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
    """Number a shard's columns by the dictionary; sum and count its rows' cells.

    Cells of a text that is cut over several rows are passed on as well.
    """
    shard = shard.iloc[0]
    terms = np.zeros(len(words), np.int64)
    terms[words["place"]] = words["term"]
    starts = np.asarray(shard["starts"])
    columns = terms[np.frombuffer(shard["columns"], np.int32)]
    counts = np.frombuffer(shard["counts"], f"u{max(1, len(shard['counts']) // max(1, len(columns)))}")
    sums = np.append(0, np.cumsum(counts, dtype=np.int64))[starts]
    pieces = np.asarray(shard["pieces"])
    cells = [columns[a:b] if piece else None for a, b, piece in zip(starts, starts[1:], pieces)]
    return pd.DataFrame({"key": shard["keys"], "piece": pieces, "n_words": np.diff(sums), "n_distinct": np.diff(starts), "terms": cells})


def word_totals(texts: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(key, n_words, n_distinct) for every distinct text of ``texts`` (key, text).

    ``key`` is binary and names the text, so that equal texts share a row.
    Words are runs of characters other than space and 0x09-0x0D, told apart by
    case.  NULL reads as empty and has none.
    """
    types = "keys array<binary>, pieces array<long>, starts array<long>, columns binary, counts binary, words array<string>"
    coded = texts.select("key", "text").mapInArrow(_coded(shard_bytes), types).withColumn("shard", F.monotonically_increasing_id())
    coded = stored(coded, "shards", **{"parquet.block.size": ROW_GROUP_BYTES, "compression": "zstd"})
    # The dictionary: words are dealt into as many buckets as there are shards
    # and numbered in order within theirs, where they stand once per shard.
    places = coded.select(F.col("shard").alias("of"), F.posexplode("words").alias("place", "word"))
    places = places.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(max(1, coded.count()))))
    number = F.dense_rank().over(Window.partitionBy("bucket").orderBy("word"))
    numbered = places.select("of", "place", (F.shiftleft("bucket", 32) + number).alias("term"))
    rows = coded.drop("words").groupBy("shard").cogroup(numbered.groupBy("of")).applyInPandas(
        _row_sums, "key binary, piece long, n_words long, n_distinct long, terms array<long>"
    )
    rows = stored(rows, "rows")
    # A text cut into pieces repeats words across them; the dictionary's
    # numbers tell which.
    parts = rows.groupBy("key", "piece").agg(F.max("n_words").alias("n_words"), F.max("n_distinct").alias("n_distinct"))
    whole = parts.groupBy("key").agg(F.sum("n_words").alias("n_words"), F.max("n_distinct").alias("n_distinct"), F.count("*").alias("pieces"))
    cut = rows.where("terms IS NOT NULL").select("key", F.explode("terms").alias("term")).distinct().groupBy("key").agg(F.count("*").alias("n"))
    return whole.join(small_side(cut), "key", "left").select("key", "n_words", F.coalesce("n", "n_distinct").alias("n_distinct"))
