"""Linking documents whose word n-gram sets have a high Jaccard similarity.

Similar documents are partitioned into groups.  A group's token union bounds
what a query can share with any member, and only groups whose bound suffices
are opened and compared member by member.

Candidates are complete: two sets that are similar enough differ in at most k
n-grams, so of more than k fragments (ranges of n-gram hashes) at least one is
the same in both.  Documents are first compared with a few typical ones that
share fragments with them, the leaders.  All documents around one leader form a
group, similar enough or not, so few groups share a fragment.  Then documents
that are not yet linked to their own group's leader query that group, and all
query the other groups that they share enough fragments with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgelens.llm.components import connected_components
from surgelens.llm.storage import small_side, stored
from surgelens.llm.words import byte_chunks, free_memory, mixed, word_hashes

WORDS = 5
PERCENT = 80
LEADERS = 12
PART_LEADERS = 6
GROUP_MEMBERS = 256
GROUP_QUERIES = 2_000
TASK_ROWS = 4_000
SLICE_ROWS = 512
HOPS = 3
_odd = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of few rows, so that what is made from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)
    batch = None
    free_memory()


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, ascending.  A shorter text is one
    n-gram as a whole; one without words has none."""
    for _, data, offsets in byte_chunks(texts):
        hashes, first = word_hashes(data, offsets)
        n = max(0, len(hashes) - words + 1)
        grams = mixed(sum((hashes[i : i + n] * _odd[i] for i in range(words)), np.zeros(n, np.uint64)))
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(grams[a : b - words + 1])
            else:
                short = hashes[a:b] * _odd[: b - a]
                yield mixed(short.sum(keepdims=True) + np.uint64(b - a)) if b > a else short


def set_name(grams: np.ndarray) -> int | None:
    """One id for equal sets of n-gram hashes; none for an empty set."""
    return int(mixed(mixed(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0]) if len(grams) else None


def levels(percent: int, longest: int = 1 << 40) -> tuple[list[int], list[tuple[int, int]]]:
    """Size classes: their first sizes, and for each the number of fragments
    and how many of them two similar sets have in common at least."""
    first, parts = [1], []
    while first[-1] < longest:
        first.append(first[-1] * 3 // 2 + 1)
        differ = 2 * (first[-1] - 1) * (100 - percent) // (100 + percent)
        spare = 3 + differ // 8 if differ else 0
        parts.append((differ + 1 + spare, 1 + spare))
    return first, parts


def fragments(grams: np.ndarray, percent: int, classes: tuple[list[int], list[tuple[int, int]]]) -> tuple[np.ndarray, int]:
    """Hashes of a set's fragments, in its own size class and in that of the
    largest set it can be similar to, and how many of them it shares at least
    with any similar set.

    Empty fragments count only if the set has so many that they could be all
    that it has in common with a similar one.
    """
    first, parts = classes
    low, high = (int(np.searchsorted(first, n, "right")) - 1 for n in (len(grams), 100 * len(grams) // percent))
    sums = np.append(np.uint64(0), np.cumsum(mixed(grams), dtype=np.uint64))
    place = grams >> np.uint64(32)
    found, least = [], len(grams)
    for level in range(low, high + 1):
        n, common = parts[level]
        ends = np.searchsorted(place, np.arange(n + 1, dtype=np.uint64) * np.uint64((1 << 32) // n + 1))
        keys = mixed((sums[ends[1:]] - sums[ends[:-1]]) * _odd[9] + np.arange(n, dtype=np.uint64) * _odd[10] + np.uint64(level))
        filled = ends[1:] > ends[:-1]
        empty = n - int(filled.sum())
        found.append(keys if empty >= common else keys[filled])
        least = min(least, max(1, common - empty))
    return np.concatenate(found), least


def _open_groups(percent: int):
    def run(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        """Links from queries to similar members, as many as it takes to join
        their components and no more."""
        links: list[tuple[int, int]] = []
        joined: dict[int, int] = {}

        def root(component: int) -> int:
            while component in joined:
                component = joined[component]
            return component

        groups = {unit: rows for unit, rows in members.groupby("unit")}
        for unit, asked in queries.groupby("unit"):
            group = groups[unit]
            sets = [np.frombuffer(s, np.uint64) for s in group["grams"]]
            ids, components, sizes = group["id"].to_numpy(), group["component"].to_numpy(), np.array([len(s) for s in sets])
            union, place = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            for query, component, grams in zip(asked["id"], asked["component"], asked["grams"]):
                own = np.frombuffer(grams, np.uint64)
                at = np.searchsorted(union, own).clip(max=len(union) - 1)
                at = at[union[at] == own]
                if 100 * len(at) < percent * len(own):
                    continue
                held = np.zeros(len(union), np.int64)
                held[at] = 1
                shared = np.add.reduceat(held[place], starts)
                similar = np.flatnonzero(100 * shared >= percent * (sizes + len(own) - shared))
                for other, first in zip(*np.unique(components[similar], return_index=True)):
                    a, b = root(component), root(other)
                    if a != b:
                        joined[max(a, b)] = min(a, b)
                        links.append((query, ids[similar[first]]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def group_links(queries: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that join the components of queries and of members of the
    same group that are similar; both have (id, component, group).

    Large groups are cut into blocks and the queries of a group dealt out, so
    no task holds more than some thousand sets.
    """
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / GROUP_MEMBERS).alias("blocks"))
    deals = queries.groupBy("group").agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("deals"))
    shape = blocks.join(deals, "group")
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    queries = queries.join(shape, "group").select("id", "component", "group", spread("blocks").alias("block"), dealt("deals").alias("deal"))
    members = members.join(shape, "group").select("id", "component", "group", dealt("blocks").alias("block"), spread("deals").alias("deal"))
    queries, members = stored(queries, "queries"), stored(members, "members")
    tasks = max(1, math.ceil((queries.count() + members.count()) / TASK_ROWS))
    unit = F.xxhash64("group", "block", "deal")
    placed = [
        rows.select("id", "component", unit.alias("unit")).join(sets, "id").select(*(F.col(c).alias(c) for c in ("id", "component", "unit", "grams")), F.pmod("unit", F.lit(tasks)).alias("task"))
        for rows in (queries, members)
    ]
    return placed[0].groupBy("task").cogroup(placed[1].groupBy("task")).applyInPandas(_open_groups(percent), "a long, b long")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, text_key, n_shingles, component, component_id) for every row of ``docs``.

    Two documents are linked if their sets of ``words``-word n-grams have a
    Jaccard similarity of ``percent`` or more; letters A-Z are lower-cased.
    ``component_id`` is the smallest doc_id reachable over links; ``component``
    also tells components apart whose ids are NULL or repeated.  Texts
    without words, and NULL, have no n-gram and no link.  ``text_key`` is
    xxhash64 of the text and tells rows with a repeated doc_id apart.
    """
    classes = levels(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = [(len(grams), set_name(grams)) for grams in shingle_sets(batch.column(2), words)]
            columns = [pa.array([s[i] for s in sets], pa.int64()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "text_key", "n_shingles", "id"])

    def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = [(set_name(grams), *fragments(grams, percent, classes)) for grams in shingle_sets(batch.column(0), words) if len(grams)]
            columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()), pa.array([r[1].view(np.int64) for r in rows], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "least", "parts"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = stored(keyed.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, id long"), "sketches")

    # Equal sets have one id.  Only fragments that different sets share matter.
    # All fragments together are as large as the texts, so they are made twice
    # rather than stored.
    cut = keyed.select("text").mapInArrow(parts_of, "id long, least long, parts array<long>")
    parts = cut.select("id", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("part")
    shared = cut.select("id", F.explode("parts").alias("part"), "least").join(small_side(stored(shared, "shared"), 2_000_000), "part").distinct()
    # A set with fewer of them than it shares with any similar one has no link.
    held = F.count("*").over(Window.partitionBy("id"))
    shared = stored(shared.withColumn("held", held).where("held >= least"), "fragments")

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            grams = [g.tobytes() for g in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], ["id", "grams"])

    first = F.min(F.struct("doc_id", "text_key")).alias("at")
    examples = sketches.join(shared.select("id").distinct(), "id").groupBy("id").agg(first).select("id", F.col("at.doc_id").alias("_id"), F.col("at.text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    texts = keyed.join(small_side(stored(examples, "examples"), 1_000_000), same).select("id", "text")
    sets = stored(texts.mapInArrow(grams_of, "id long, grams binary").dropDuplicates(["id"]), "sets")

    # Leaders share most fragments with others: in a group of edited copies,
    # those are nearest to the original and similar to most members.
    typical = F.struct("held", F.xxhash64("id").alias("mark"), "id")
    nth = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PART_LEADERS))
    leaders = shared.groupBy("part").agg(*(F.max(F.when(nth == i, typical)).alias(f"l{i}") for i in range(PART_LEADERS)))
    leaders = leaders.select("part", F.array_compact(F.array(*(f"l{i}" for i in range(PART_LEADERS)))).alias("leaders"))
    chosen = shared.withColumn("own", typical).join(leaders, "part").select("id", "least", "own", F.explode("leaders").alias("leader"))
    chosen = chosen.where("id != leader.id").groupBy("id", "leader", "least", "own").agg(F.count("*").alias("n")).where("n >= least")
    most = F.slice(F.sort_array(F.collect_list(F.struct("n", "leader")), False), 1, LEADERS)
    # A set's home is the most typical set that it may be similar to.
    chosen = chosen.groupBy("id").agg(most.alias("best"), F.greatest(F.max("leader"), F.max("own"))["id"].alias("home"))
    chosen = stored(chosen.select("id", "home", F.transform("best", lambda b: b["leader"]["id"]).alias("asked")), "leaders")
    asked = chosen.select("id", F.col("id").alias("component"), F.explode("asked").alias("group"))
    asked_sets = asked.select("group").distinct().select(F.col("group").alias("id"), F.col("group").alias("component"), "group")
    links = stored(group_links(asked, asked_sets, sets, percent), "links")

    found = stored(connected_components(links), "components")
    # Homes have homes themselves: following them leaves fewer, larger groups.
    homes = chosen.select("id", "home")
    for _ in range(HOPS):
        further = homes.select(F.col("id").alias("home"), F.col("home").alias("next"))
        homes = stored(homes.join(further, "home", "left").select("id", F.coalesce("next", "home").alias("home")), "homes")
    groups = sets.select("id").distinct().join(homes, "id", "left").select("id", F.coalesce("home", "id").alias("group"))
    groups = groups.join(found.select(F.col("node").alias("id"), "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    at_home = found.select(F.col("node").alias("group"), F.col("component").alias("home"))
    groups = stored(groups.join(at_home, "group", "left").withColumn("home", F.coalesce("home", "group")), "groups")
    # ``only`` is set if a group lies in one component.
    only = F.when(F.min("component") == F.max("component"), F.min("component"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"), only.alias("only"))
    # Two similar sets have at least ``least`` fragments in common.  So they also
    # meet in one if each leaves out its ``least`` - 1 most frequent ones.
    often = Window.partitionBy("id").orderBy(F.desc("sets"), "part")
    shared = shared.join(shared.groupBy("part").agg(F.count("*").alias("sets")), "part")
    shared = shared.withColumn("nth", F.row_number().over(often)).where("nth >= least").join(groups, "id")
    open_parts = shared.groupBy("part").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("part")
    shared = stored(shared.join(open_parts, "part").join(sizes, "group"), "open")
    other = shared.select("part", F.col("group").alias("other"), F.col("size").alias("other_size"), F.col("only").alias("other_only")).distinct()
    # The smaller group's members query the larger group, unless all of it is
    # linked to them already.
    smaller = F.struct("size", "group") < F.struct(F.col("other_size").alias("size"), F.col("other").alias("group"))
    open_group = ~F.col("component").eqNullSafe(F.col("other_only"))
    queries = stored(shared.join(other, "part").where(smaller & open_group).select("id", "component", F.col("other").alias("group")).distinct(), "asked")
    queries = queries.unionByName(groups.where("component != home").select("id", "component", "group"))
    members = groups.join(queries.select("group").distinct(), "group").select("id", "component", "group")
    more = group_links(queries, members, sets, percent)
    found = connected_components(links.unionByName(more)).withColumnsRenamed({"node": "id"})

    rows = sketches.select("doc_id", "text_key", "n_shingles", "id").join(found, "id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "id"))
    smallest = rows.where("id IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select("doc_id", "text_key", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))
