"""How quality filters interact: what each removes in every order of use.

A document fails any subset of five filters.  Documents are counted by that
subset, and the figures of all 120 orders follow from these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgelens.llm.storage import stored
from surgelens.llm.term_matrix import SHARD_BYTES, word_totals

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
LEAST_WORDS = 100
LEAST_VARIETY = 80
MOST_CAPITALS = 10
SYMBOLS = "[#$%&*|]"


def failures(docs: DataFrame, labels: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(part, fails, docs, good, toxic): documents by language and by the
    letters of the filters that they fail.

    A: few words.  B: few distinct words.  C: many capitals.  D: a symbol.
    E: the text of a document with a smaller doc_id.  ``docs`` has doc_id,
    text and lang; ``labels`` doc_id, quality and toxic.  NULL texts read as
    empty, and a NULL lang as ''.  A document without doc_id never fails E and
    has no labels; rows with one doc_id and text all count as its first.  A
    document with several labels is good or toxic if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.unhex(F.sha2(text, 256)).alias("key"), text.alias("text"))
    totals = word_totals(keyed, shard_bytes)

    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    rows = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("key"),
        (100 * capitals > MOST_CAPITALS * F.length(text)).alias("c"),
        text.rlike(SYMBOLS).alias("d"),
    ).join(marks, "doc_id", "left")
    # Copies of a text are counted before they meet: one row per text,
    # language and labels, with its smallest doc_id and the rows that have it.
    alike = ["key", "part", "c", "d", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")]
    rows = rows.groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
    has_id = F.col("doc_id").isNotNull()
    texts = rows.groupBy("key", "part", "c", "d", "good", "toxic").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(has_id, F.col("n"))).alias("n_with_id"),
        F.min(F.when(has_id, F.struct("doc_id", "n"))).alias("first"),
    )
    texts = stored(texts, "texts")
    facts = texts.groupBy("key").agg(F.min("first.doc_id").alias("smallest")).join(totals, "key")
    few = F.col("n_words") < LEAST_WORDS
    plain = F.col("n_distinct") * 100 < LEAST_VARIETY * F.col("n_words")
    letter = lambda condition, name: F.when(condition, F.lit(name)).otherwise("")
    others = F.concat(letter(few, "A"), letter(plain, "B"), letter(F.col("c"), "C"), letter(F.col("d"), "D"))
    first = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    copies = F.coalesce(F.col("n_with_id") - first, F.lit(0))
    counted = texts.join(facts, "key").select(
        "part", "good", "toxic", F.explode(F.array(F.struct(others.alias("fails"), (F.col("n") - copies).alias("n")), F.struct(F.concat(others, F.lit("E")).alias("fails"), copies.alias("n")))).alias("at")
    )
    count = lambda condition: F.sum(F.when(condition, F.col("at.n")).otherwise(0))
    return counted.where("at.n > 0").groupBy("part", "at.fails").agg(F.sum("at.n").alias("docs"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per language (``part``), order of the filters and step.

    * ``kept``: documents left after this step; ``removed``: removed by it
    * ``redundant``: fail this filter but were removed before
    * ``unique_fails``: fail this filter only
    * ``good_lost``, ``toxic_lost``: labelled documents among the removed
    * ``shapley``: what the filter removes, summed over all orders

    See :func:`failures` for the filters and for odd rows.
    """
    counts = stored(failures(docs, labels, shard_bytes), "failures")
    steps = counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, ORDERS)))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    before = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")
    fails = F.expr("contains(fails, filter)")
    removed = fails & ~before
    count = lambda condition, of="docs": F.sum(F.when(condition, F.col(of)).otherwise(0))
    # Of the filters that a document fails, each comes first equally often.
    share = F.when(fails, F.expr(f"docs * ({len(ORDERS)} div length(fails))")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~before).alias("kept"),
        count(removed).alias("removed"),
        count(fails & before).alias("redundant"),
        count(F.col("fails") == F.col("filter")).alias("unique_fails"),
        count(removed, "good").alias("good_lost"),
        count(removed, "toxic").alias("toxic_lost"),
        F.sum(share).alias("shapley"),
    )
