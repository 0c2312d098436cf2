"""Exact nearest vectors by integer inner product, with MaxScore pruning.

A vector's components are a query's terms.  In each shard the terms are
ordered by the most they can add to a score.  The weak ones whose bounds
together stay below the score already reached by the k best are
non-essential: candidates are found by traversing the essential terms'
postings, and the others are probed only for candidates that can still enter
the k best.  The shards' results are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 4_096
QUERY_ROWS = 512
SCALE = 64


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, terms): each component x as floor(scale * x), x as double.

    Rows without id or vector, and vectors with a NULL or non-finite
    component, are left out.  If an id occurs on several rows, its smallest
    vector stands for it.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))) & ~F.isnan(v))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & usable)
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("terms"))
    return rows.groupBy("vec_id").agg(F.min("terms").alias("terms"))


def _packed(rows: DataFrame, block_rows: int, name: str) -> tuple[DataFrame, int]:
    """Blocks of about ``block_rows`` vectors, (name, width, ids, terms) with
    ids and terms as bytes, and the number of blocks."""
    blocks = max(1, math.ceil(rows.count() / block_rows))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                name: [int(group["block"].iloc[0])],
                "width": [len(group["terms"].iloc[0])],
                "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                "terms": [np.array(group["terms"].to_list(), np.int64).tobytes()],
            }
        )

    # Vectors of different length never meet.
    keys = [F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.size("terms").alias("width")]
    return rows.select("vec_id", "terms", *keys).groupBy("block", "width").applyInPandas(pack, f"{name} long, width int, ids binary, terms binary"), blocks


def shard_best(queries: np.ndarray, own_ids: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query's place, vec_id, score) of each query's k best in one shard."""
    order = np.argsort(ids)
    ids, postings = ids[order], vectors[order].T.astype(float)  # one row of postings for each term
    queries = queries.astype(float)
    # The k-th best of a first block is a score that the shard is sure to reach.
    first = queries @ postings[:, : max(256, 4 * k)]
    first[own_ids[:, None] == ids[None, : first.shape[1]]] = -np.inf
    reached = np.sort(first, axis=1)[:, -k] if first.shape[1] > k else np.full(len(queries), -np.inf)
    # The most that a term can add, for any vector of the shard.
    bounds = np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1)).clip(0)
    by_bound = np.argsort(bounds, axis=1)
    weak = np.zeros(queries.shape, bool)
    np.put_along_axis(weak, by_bound, np.cumsum(np.take_along_axis(bounds, by_bound, axis=1), axis=1) < reached[:, None], axis=1)
    scores = np.where(weak, 0, queries) @ postings
    rest = np.where(weak, bounds, 0).sum(axis=1)
    found = []
    for q in range(len(queries)):
        candidates = np.flatnonzero(scores[q] + rest[q] >= reached[q])
        candidates = candidates[ids[candidates] != own_ids[q]]
        terms = np.flatnonzero(weak[q])
        total = scores[q, candidates] + queries[q, terms] @ postings[np.ix_(terms, candidates)]
        best = np.argsort(-total, kind="stable")[:k]  # ids ascend, so ties go to the smaller
        found += [(q, int(ids[c]), int(s)) for c, s in zip(candidates[best], total[best])]
    return found


def best_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest scores.

    Both inputs are (vec_id, terms) from :func:`integer_vectors`, stored
    tables preferably.  A query never matches its own id; ties go to the
    smaller vec_id; with fewer than k candidates all are returned.  Only
    vectors of equal length are compared.  Query blocks meet shard blocks, so
    no task holds more than one of each.
    """
    right, shards = _packed(vectors, SHARD_ROWS, "shard")
    left, _ = _packed(queries, QUERY_ROWS, "query_block")
    left = left.select("width", F.col("ids").alias("query_ids"), F.col("terms").alias("query_terms"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                width = row["width"]
                q, v = np.frombuffer(row["query_terms"], np.int64).reshape(-1, width), np.frombuffer(row["terms"], np.int64).reshape(-1, width)
                found = np.array(shard_best(q, own, ids, v, k), np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(own[found[:, 0]]), pa.array(found[:, 1].copy()), pa.array(found[:, 2].copy())], ["query_id", "vec_id", "score"])

    pairs = left.join(right, ["shard", "width"])
    found = pairs.select("query_ids", "query_terms", "ids", "terms", "width").mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "m")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "m.vec_id", (-F.col("m.down")).alias("score")
    )
