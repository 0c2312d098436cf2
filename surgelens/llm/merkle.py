"""Merkle trees over a table: one root per group, one root over the groups.

A node is the SHA-256 of its two children, or of its only child at the end of
a level.  Leaves are numbered within their group and cut into superblocks.
Going up, each superblock is reduced to one node, and these nodes are cut into
superblocks again until a group has one root.  Going down, each superblock is
cogrouped with the nodes outside it that its members' proofs need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgelens.llm.storage import small_side, stored

LEVELS = 12
FOUND = "tree string, pos long, path array<string>, subroot string, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its byte count, a colon and its text, or
    ``-`` for NULL, so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def reduced(nodes: list[str], whole: bool, levels: int) -> list[list[str]]:
    """All levels above ``nodes``: up to the root of a whole tree, else as many
    as every full superblock has."""
    found = [nodes]
    while len(found[-1]) > 1 if whole else len(found) <= levels:
        below = found[-1]
        found.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return found


def siblings(levels: list[list[str]], at: int) -> Iterator[str]:
    """The other child at each level above node ``at``, marked ``<`` if it
    comes first and ``>`` if last; an only child has an empty one."""
    for level in levels[:-1]:
        other = at ^ 1
        yield ("<" if other < at else ">") + level[other] if other < len(level) else ""
        at >>= 1


def folded(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for step in path:
        leaf = digest(step[1:] + leaf if step[:1] == "<" else leaf + step[1:])
    return leaf


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, their place within ``tree`` from 0, and ``total``,
    the size of the tree.

    Rows are sorted in ranges; only each range's row counts are added up, so no
    tree is ever in one task.
    """
    keys = ["tree", *order]
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("_range", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    ranges = rows.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(tree.orderBy("_range")) - F.col("_n") - F.col("_first")
    ranges = stored(ranges.select("tree", "_range", before.alias("_shift"), F.sum("_n").over(tree).alias("total")), "ranges")
    return rows.join(small_side(ranges), ["tree", "_range"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """(tree, pos, total, node) of superblock roots, until each tree has one."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        tree, at, total = block["tree"].iloc[0], block["pos"].iloc[0] >> levels, block["total"].iloc[0]
        root = reduced(block["node"].tolist(), total <= 1 << levels, levels)[-1][0]
        return pd.DataFrame([(tree, at, -(-total >> levels), root)], columns=["tree", "pos", "total", "node"])

    found = [nodes]
    while found[-1].where("total > 1").limit(1).count():
        below = found[-1].select("tree", "pos", "total", "node").groupBy("tree", F.shiftright("pos", levels))
        found.append(stored(below.applyInPandas(reduce, "tree string, pos long, total long, node string"), "nodes"))
    return found


def exchange(members: DataFrame, outer: DataFrame, levels: int, schema: str, prove: Callable[[pd.DataFrame, list[list[str]]], pd.DataFrame]) -> DataFrame:
    """Cogroup each superblock's members with the path above it.

    ``prove`` turns the members and their whole paths into rows of ``schema``.
    """

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        inner = reduced(block["node"].tolist(), block["total"].iloc[0] <= 1 << levels, levels)
        upper = list(above["path"].iloc[0])
        paths = [[*siblings(inner, i), *upper] for i in range(len(block))]
        return prove(block.assign(subroot=above["subroot"].iloc[0], root=above["root"].iloc[0]), paths)

    return members.groupBy("tree", F.shiftright("pos", levels)).cogroup(outer.groupBy("tree", "pos")).applyInPandas(join, schema)


def _with_path(block: pd.DataFrame, paths: list[list[str]]) -> pd.DataFrame:
    return block.assign(path=paths)[["tree", "pos", "path", "subroot", "root"]]


def _with_proof(block: pd.DataFrame, paths: list[list[str]]) -> pd.DataFrame:
    return block.assign(
        proof=["".join(step[1:] for step in path) for path in paths],
        folded_root=[folded(leaf, path) for leaf, path in zip(block["claimed"], paths)],
    )[["id", "node", "subroot", "root", "proof", "folded_root"]]


def prove_rows(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(id, node, subroot, root, proof, folded_root) for every row of ``leaves``.

    ``leaves`` has ``grp`` (string), ``id`` (long), ``node``, the row's digest,
    and ``claimed``, the digest to be checked, which may differ.  Leaves ascend
    by id within their group, groups by name; NULL comes first.  Rows with one
    id ascend by digest.  ``proof`` holds the siblings from the leaf up;
    ``folded_root`` equals ``root`` if the claimed digest is the right one.
    An empty table gives no rows.
    """
    # A prefix keeps the order and tells NULL from the empty name.
    tree = F.coalesce(F.concat(F.lit("="), "grp"), F.lit(""))
    leaves = stored(numbered(leaves.withColumn("tree", tree).drop("grp"), ["id", "node", "claimed"]), "leaves")
    groups = climb(leaves, levels)
    named = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    subroots = stored(numbered(named, ["name"]), "subroots")
    top = climb(subroots, levels)

    path = F.array().cast("array<string>").alias("path")
    outer = top[-1].select("tree", "pos", path, F.lit("").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(top[:-1]):
        outer = stored(exchange(nodes.select("tree", "pos", "total", "node"), outer, levels, FOUND, _with_path), "paths")
    outer = subroots.select("name", "pos", "node").join(outer.select("pos", "path", "root"), "pos")
    outer = outer.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("node").alias("subroot"), "root")
    for nodes in reversed(groups[1:-1]):
        outer = stored(exchange(nodes, outer, levels, FOUND, _with_path), "paths")
    return exchange(leaves, outer, levels, "id long, node string, subroot string, root string, proof string, folded_root string", _with_proof)
