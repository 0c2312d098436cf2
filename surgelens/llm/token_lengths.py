"""Exact token totals for every context limit from a histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgelens.llm.storage import stored
from surgelens.llm.token_ids import encoder

BLOCK = 4096


def token_lengths(docs: DataFrame, ranks: str) -> DataFrame:
    """(n_tokens) for each document; NULL and empty texts have 0 tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(ranks)
        for batch in batches:
            sizes = [len(tokens.encode_to_numpy(t.as_py() or "", disallowed_special=())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length with suffix sums over the longer ones.

    * ``n_docs``: documents of exactly this length
    * ``docs_at_least``, ``tokens_at_least``: documents this long or longer,
      and their tokens
    * ``share_within``: share of documents no longer than this, so the first
      length whose share reaches q is the q-quantile
    * ``truncated_total``: tokens left if every document is cut to this length

    An empty input gives no rows.  Lengths are summed in blocks of 4,096, and
    only block totals meet in one task: one row per 4,096 tokens of the
    longest document, however many documents there are.
    """
    # Stored, as it is read twice and each reading would encode all texts.
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths").withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    tokens = F.col("n_tokens") * F.col("n_docs")
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("tokens").over(longer), F.lit(0)).alias("later_tokens"),
        F.sum("docs").over(whole).alias("all_docs"),
        F.sum("tokens").over(whole).alias("all_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (
        counts.join(blocks, "block")
        .withColumn("docs_at_least", F.sum("n_docs").over(within) + F.col("later_docs"))
        .withColumn("tokens_at_least", F.sum(tokens).over(within) + F.col("later_tokens"))
        .select(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("share_within"),
            (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_total"),
        )
    )
