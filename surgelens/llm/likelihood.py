"""Scoring whole documents by a language model learned from the corpus.

Every training text is counted and read once by the model.  The most frequent words get an id in a gated
recurrent model; any other word is read as unknown and then told apart by its
share of the corpus counts, so every text has a proper probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgelens.llm.gated_lm import END, UNKNOWN, GatedModel
from surgelens.llm.storage import stored
from surgelens.llm.words import byte_chunks, word_hashes

MODEL_WORDS = 4_096
FREQUENT_WORDS = 200_000
END_HASH = 0  # stands for a document's end among the word hashes
TRAINER_TOKENS = 2_000_000
ROUNDS = 2


def _all_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each ending in ``END_HASH``, and their ends."""
    parts, sizes = [], []
    for _, data, offsets in byte_chunks(texts):
        hashes, first = word_hashes(data, offsets)
        parts.append(np.insert(hashes, first[1:], END_HASH))
        sizes.append(np.diff(first) + 1)
    return (np.concatenate(parts), np.cumsum(np.concatenate(sizes))) if parts else (np.empty(0, np.uint64), np.empty(0, np.int64))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``text``: hashes and how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(_all_hashes(batch.column(0))[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts of frequent words, sorted by hash; the top ones have model ids."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        """Both by falling count, the document's end first."""
        order = np.argsort(words.view(np.uint64))
        self.words, self.counts = words.view(np.uint64)[order], counts[order]
        ids = np.arange(len(words)) + END
        self.ids = np.where(ids < MODEL_WORDS, ids, UNKNOWN)[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(model id, count) of each word; count -1 if it is not frequent."""
        at = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.ids[at], UNKNOWN), np.where(known, self.counts[at], -1)


def train(texts: DataFrame, vocabulary: Vocabulary, word_share: np.ndarray, tokens: int) -> GatedModel:
    """A model fitted in parallel: in each round, trainers start from the same
    weights, read their own texts, and are averaged by tokens read.

    Every text is read once, in the round that its hash names.  Trainers grow in
    number with the corpus.
    """
    trainers = max(1, math.ceil(tokens / ROUNDS / TRAINER_TOKENS))
    model = GatedModel(word_share)
    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS))
    for i in range(ROUNDS):
        part = texts.where(turn == i).repartition(trainers)
        weights = model.weights

        def fit(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            own, read = GatedModel(word_share, weights), 0
            for batch in batches:
                ids = vocabulary.find(_all_hashes(batch.column(0))[0])[0]
                own.train(ids)
                read += len(ids)
            if read:
                yield pa.RecordBatch.from_arrays([pa.array([own.weights.tobytes()]), pa.array([read])], ["weights", "tokens"])

        fitted = part.select("text").mapInArrow(fit, "weights binary, tokens long").rdd.map(lambda r: (np.frombuffer(r.weights, np.float32) * np.float64(r.tokens), r.tokens))
        nothing = (np.zeros(len(weights)), 0)
        total, read = fitted.treeAggregate(nothing, _added, _added)
        if read:
            model = GatedModel(word_share, (total / read).astype(np.float32))
    return model


def _added(a: tuple[np.ndarray, int], b: tuple[np.ndarray, int]) -> tuple[np.ndarray, int]:
    return a[0] + b[0], a[1] + b[1]


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Each document's log10-likelihood under counts and under the model.

    ``held_out`` says which rows of ``docs`` (doc_id, text) are not learned
    from; NULL counts as not held out.  Letters A-Z are lower-cased; a text's
    tokens are its words and one end, so NULL and empty texts have one token.
    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), one row per input row.  ``base_score`` gives a token that occurs c
    times among N training tokens of V kinds the probability
    (c + 1) / (N + V + 1).  Without training rows there is nothing to learn
    and every token has probability 1 under the counts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = docs.where("NOT held_out")
    counts = stored(word_counts(learned), "counts")
    tokens, kinds = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    top = counts.orderBy(F.col("word") != END_HASH, F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    words, n = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    if not len(words):
        words, n = np.array([END_HASH]), np.array([0])
    vocabulary = Vocabulary(words, n)
    in_model = n[: MODEL_WORDS - END]
    other_tokens, other_kinds = tokens - int(in_model.sum()), max(0, kinds - len(in_model))
    model = train(learned, vocabulary, np.concatenate([[other_tokens], in_model]).astype(float), tokens)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ends = _all_hashes(batch.column(2))
            if not len(ends):
                continue
            starts = np.append(0, ends[:-1])
            ids, seen = vocabulary.find(hashes)
            rare = np.flatnonzero(seen < 0)
            logs = np.log10(np.maximum(seen, 0) + 1.0)
            sums = [np.add.reduceat(x, starts) for x in (seen > 0, logs, np.where(ids == UNKNOWN, logs, 0), ids == UNKNOWN)]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, np.append(0, ends)).astype(np.int32)), pa.array(hashes[rare].view(np.int64)))
            found = model.score(ids, starts, ends) / math.log(10)
            columns = [ends - starts, sums[0].astype(np.int64), sums[1], sums[2], sums[3].astype(np.int64), found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), *map(pa.array, columns), lists], names)

    names = ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "other_logs", "n_other", "model", "rare"]
    kinds_of = "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, other_logs double, n_other long, model double, rare array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "held_out").mapInArrow(score, kinds_of)
    rows = stored(rows, "scores")
    # Words outside the frequent ones meet their counts in a join.
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
    rare = rare.agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    more = F.coalesce("more_logs", F.lit(0.0))
    size, other = math.log10(max(1, tokens + kinds + 1)), math.log10(max(1, other_tokens + other_kinds + 1))
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * size).alias("base_score"),
        (F.col("model") + F.col("other_logs") + more - F.col("n_other") * other).alias("score"),
    )
