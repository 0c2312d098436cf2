"""Merkle trees in superblocks against building each tree whole."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from surgelens.llm.merkle import prove_rows, row_digest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's (left, right) neighbours level by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = {i: [i] for i in range(len(nodes))}
    while len(nodes) > 1:
        above, under = [], {}
        for at in range(0, len(nodes), 2):
            run = nodes[at : at + 2]
            for i, _ in enumerate(run):
                for leaf in below[at + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            under[len(above)] = [leaf for i in range(len(run)) for leaf in below[at + i]]
            above.append(h("".join(run)))
        nodes, below = above, under
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for grp, doc_id, node, claimed in rows:
        groups.setdefault(grp, []).append((doc_id is not None, doc_id or 0, node, claimed))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf[2] for leaf in sorted(groups[name])]) for name in names]
    root, outer = tree([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, paths), above in zip(names, trees, outer):
        for (has_id, doc_id, node, claimed), path in zip(sorted(groups[name]), paths):
            folded, path = claimed, path + above
            for left, right in path:
                folded = h(left + folded + right)
            found.append((doc_id if has_id else None, node, subroot, root, "".join(a + b for a, b in path), folded))
    return found


SCHEMA = "grp string, id long, node string, claimed string"
order = lambda rows: sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_of_trees_of_many_sizes(spark, levels):
    sizes = {"one": 1, "two": 2, "dé": 3, "": 5, None: 8, "Z": 9, "a": 33, "b": 64}
    rows = [(grp, i * 3, h(f"{grp}{i}"), h(f"{grp}{i}" + "!" * (i % 4 == 1))) for grp, n in sizes.items() for i in range(n)]
    rows += [rows[5], ("a", 6, h("same id"), h("same id")), (None, None, h("no id"), h("other"))]
    found = prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), levels).collect()
    assert order(found) == order(expected(rows))


@pytest.mark.parametrize("n", [0, 1, 2])
def test_small_tables(spark, n):
    rows = [("en", i, h(str(i)), h(str(i))) for i in range(n)]
    assert order(prove_rows(spark.createDataFrame(rows, SCHEMA)).collect()) == order(expected(rows) if rows else [])


def test_row_digest_tells_fields_and_nulls_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("ab", None), ("-", "é"), (None, None)]
    found = [r[0] for r in spark.createDataFrame(rows, "x string, y string").select(row_digest(F.col("x"), F.col("y"), F.lit(12))).collect()]
    part = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert found == [h(part(x) + part(y) + "2:12") for x, y in rows]
