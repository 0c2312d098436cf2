"""Quality rules: an isolation forest over rule statistics.

Random splits isolate unusual documents after few steps, so a short mean path
marks an anomaly.  The score above which a document is rejected is calibrated
on labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgelens.llm.storage import small_side, stored
from surgelens.llm.words import free_memory

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_lines"]
FIT_ROWS = 20_000
TREES = 128
ROWS_PER_TREE = 256
GOOD_LOST = 0.005


def rule_counts(text: str | None) -> tuple[int, ...]:
    """The figures of ``COUNTS``; all 0 for NULL and for texts without words.

    Words are runs of characters other than space and 0x09-0x0D.
    ``n_repeat_words`` counts words inside five-word windows that occur twice
    or more, ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 5 - max(i, end)
                end = i + 5
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - len(data) + len(data.translate(None, SPACES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(set(words)),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        len(lines),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Rates from rows of ``COUNTS``: symbols, repeated passages, missing
    variety of words, and capitals.

    A constant in each denominator keeps short texts from looking unusual.
    Repeated lines are reported but not used, as good pages repeat them too.
    """
    words, chars, symbols, _, repeated, distinct, upper, _ = counts.astype(float).T
    variety = np.log(np.maximum(distinct, 1)) / np.log(words + 1.001)
    return np.stack([symbols / (words + 10), repeated / (words + 50), np.maximum(0, 0.9 - variety), upper / (chars + 50)], axis=1)


def mean_path(n: int) -> float:
    """Mean depth at which a random tree over ``n`` rows isolates one."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


class IsolationForest:
    """Random trees over small samples; ``score`` is near 1 for anomalies."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = ROWS_PER_TREE, seed: int = 7):
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        self.usual = max(mean_path(sample), 1e-9)
        self.depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        self.trees = [self._grow(rows[random.choice(len(rows), sample, replace=False)], random) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        nodes: list[list[float]] = []  # feature, split value, left child, right child, path length

        def grow(part: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([0, np.inf, at, at, depth + mean_path(len(part))])
            low, high = part.min(axis=0), part.max(axis=0)
            usable = np.flatnonzero(high > low)
            if depth < self.depth and len(usable):
                feature = random.choice(usable)
                value = random.uniform(low[feature], high[feature])
                left = part[:, feature] <= value
                nodes[at][:2] = feature, value
                nodes[at][2] = grow(part[left], depth + 1)
                nodes[at][3] = grow(part[~left], depth + 1)
            return at

        grow(rows, 0)
        table = np.array(nodes)
        return table[:, 0].astype(int), table[:, 1], table[:, 2:4].astype(int), table[:, 4]

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, child, path in self.trees:
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                node = child[node, (rows[every, feature[node]] > value[node]).astype(int)]
            total += path[node]
        return 2.0 ** (-total / len(self.trees) / self.usual)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, good_lost: float = GOOD_LOST) -> tuple[IsolationForest | None, float]:
    """A forest and the score above which documents are rejected.

    The trees' small samples are drawn from ``fit_rows`` labelled documents,
    chosen by a hash of doc_id.  The threshold comes from all labelled ones: the
    lowest score that at most the share ``good_lost`` of the good ones exceeds.
    A document with several labels counts as good only if all say so.  Without
    labelled documents there is no forest and nothing is rejected by score.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = docs.select("doc_id", "text").join(small_side(known, 1_000_000), "doc_id")
    rows = stored(texts.select("doc_id", "text", "quality").mapInArrow(_labelled, "doc_id long, quality int, counts array<long>"), "labelled")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).select("doc_id")
    drawn = rows.join(F.broadcast(chosen), "doc_id").collect()
    if not drawn:
        return None, np.inf
    forest = IsolationForest(features(np.array(sorted((r.quality, *r.counts) for r in drawn))[:, 1:]))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array(batch.column(0).to_pylist(), np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([pa.array(forest.score(features(counts[~base_failed(counts)])))], ["score"])

    good = stored(rows.where("quality > 0").select("counts").mapInArrow(scores, "score double"), "scores")
    n = good.count()
    if not n:
        return forest, np.inf
    above = n - int(np.ceil((1 - good_lost) * (n - 1)))
    return forest, good.orderBy(F.desc("score")).limit(above).agg(F.min("score")).first()[0]


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [rule_counts(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(2).cast(pa.int32()), pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "quality", "counts"])


def judge(docs: DataFrame, labels: DataFrame, keep_text: bool = False) -> DataFrame:
    """Each document's rule counts, ``base_failed``, ``anomaly`` and ``kept``.

    With ``keep_text`` the input's own columns come first instead of doc_id
    alone.  One row per input row; NULL texts have no words and fail.
    """
    forest, threshold = fit(docs, labels)
    rows = docs if keep_text else docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    own = [c for c in rows.columns if c not in {*COUNTS, "base_failed", "anomaly", "kept"}]
    at = own.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([rule_counts(t.as_py()) for t in batch.column(at)], np.int64).reshape(-1, len(COUNTS))
            failed = base_failed(counts)
            scores = forest.score(features(counts)) if forest else np.zeros(len(counts))
            columns = [c for name, c in zip(own, batch.columns) if keep_text or name != "text"]
            found = [*map(pa.array, counts.T.copy()), pa.array(failed), pa.array(scores), pa.array(~failed & (scores <= threshold))]
            yield pa.RecordBatch.from_arrays([*columns, *found], names)
        batch = columns = None
        free_memory()

    kept = [f for f in rows.select(own).schema.fields if keep_text or f.name != "text"]
    names = [*(f.name for f in kept), *COUNTS, "base_failed", "anomaly", "kept"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{c} long" for c in COUNTS), "base_failed boolean", "anomaly double", "kept boolean"])
    return rows.select(own).mapInArrow(run, schema)
