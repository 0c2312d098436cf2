"""The filter audit against counting every order document by document.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from surgelens.llm.filter_audit import filter_interactions
from surgelens.llm.term_matrix import word_totals
from pyspark.sql import functions as F


def audited(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    """Apply the filters one after another in each order."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    facts = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and i is not None and doc_id is not None and i < doc_id for i, t, _ in docs),
        }
        facts.append((lang or "", doc_id, {f for f, bad in fails.items() if bad}))
    found = {}
    orders = ["".join(p) for p in permutations("ABCDE")]
    for part in {lang for lang, _, _ in facts}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = [(i, f) for lang, i, f in facts if lang == part]
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = [f for lang, _, f in facts if lang == part and name in f]
                removed_by[name] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(f == {name} for f in failing),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for order in orders:
            for step, name in enumerate(order, 1):
                found[part, order, step].append(removed_by[name])
    return {(*key, *values) for key, values in found.items()}


def corpus() -> list[tuple]:
    pick = random.Random(4)
    words = lambda n, kinds: " ".join(f"w{pick.randrange(kinds)}" for _ in range(n))
    texts = [words(120, 5000), words(120, 40), words(99, 9000), words(300, 9000).upper(), words(150, 9000) + " 5 %", "", None, "É" * 30, "AB cd", " \t\n", words(4000, 60000)]
    docs = [(i, texts[i % len(texts)], ["en", "de", None, ""][pick.randrange(4)]) for i in range(60)]
    return [*docs, docs[3], (None, texts[0], "en"), (None, "no id", "de"), (60, "a\x0bb\x1cc d", "en")]


DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("shard_bytes", [8 << 20, 700])
def test_filters_in_every_order(spark, shard_bytes):
    docs = corpus()
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 50)] + [(51, None, 1), (None, 1, 1), (999, 1, 1)]
    rows = filter_interactions(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS), shard_bytes).collect()
    assert len(rows) == len({r[:3] for r in rows})
    assert {tuple(r) for r in rows} == audited(docs, labels)


def test_no_documents(spark):
    assert filter_interactions(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


def test_texts_cut_over_shards_count_each_word_once(spark):
    texts = [row[1] for row in corpus()] + ["often " * 300 + "seldom"]
    keyed = spark.createDataFrame([(t,) for t in texts], "text string").select(F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("key"), "text")
    for size in (50, 3000, 1 << 20):
        found = {bytes(r.key).decode(): (r.n_words, r.n_distinct) for r in word_totals(keyed, size).collect()}
        split = {t or "": [w for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w] for t in texts}
        assert found == {t: (len(w), len(set(w))) for t, w in split.items()}
