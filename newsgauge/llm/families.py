"""Links within families of similar sets, without comparing or listing all their pairs.

A family is what shares a candidate key, and its pivot is one of its sets.  Comparing
all members with the pivot links most of a family in as many steps as it has members.
Only members that this leaves in different groups are compared with each other, in
tiles of bounded size that return no more links than it takes to join the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.shingles import common_shingles
from newsgauge.llm.support import WorkTables

# Members of a family that one copy of its pivot is compared with.
MEMBERS_PER_COPY = 1_000
# Shingles that one side of a tile holds, and one task, about.
TILE_SHINGLES = 1_000_000

# Given a tile and a percentage, tells which of some later rows may be linked with a row.
Sift = Callable[[pd.DataFrame, int], Callable[[int, np.ndarray], np.ndarray]]


def similar_sizes(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can share ``percent`` per cent of their union."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def beside(near: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``near`` with ``column`` of both sets, as ``_pivot`` and ``_id``.

    ``near`` holds ``pivot, id, crowd``.  The pivot of a large crowd is copied to
    several tasks, so no task gets all its members.
    """
    copies = F.ceil(F.col("crowd") / MEMBERS_PER_COPY)
    near = near.withColumn("copies", copies).withColumn("copy", F.pmod(F.xxhash64("id"), "copies"))
    key = ["pivot", "copies", "copy"]
    pivots = near.select(*key).distinct().join(
        values.select(F.col("id").alias("pivot"), F.col(column).alias(f"{column}_pivot")), "pivot")
    return near.join(pivots, key).join(values.select("id", F.col(column).alias(f"{column}_id")), "id").drop("copies", "copy")


def linked_with_pivots(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between pivots and members that share ``percent`` per cent of their union."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("shingles_pivot"), batch.column("shingles_id"), strict=True):
                a, b = a.as_buffer(), b.as_buffer()
                common = common_shingles(a, b)
                linked.append(100 * common >= percent * ((a.size + b.size) // 8 - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return beside(near, sets, "shingles").select(
        F.col("pivot").alias("a"), F.col("id").alias("b"), "shingles_pivot", "shingles_id").mapInArrow(
        check, "a long, b long")


def _joining_links(tile: pd.DataFrame, percent: int, sift: Sift) -> Iterator[tuple[int, int]]:
    """Links between sets of different groups, as many as it takes to join these groups."""
    ids, groups, slots = tile["id"].to_numpy(), tile["group"].to_numpy().copy(), tile["slot"].to_numpy()
    sizes = tile["shingles"].map(len).to_numpy() // 8
    distinct, codes = np.unique(np.frombuffer(b"".join(tile["shingles"]), np.uint64), return_inverse=True)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    in_a = np.zeros(len(distinct), dtype=bool)
    two_sides = slots.min() < slots.max()
    possible = sift(tile, percent)
    for a in range(len(tile) - 1):
        likely = groups[a + 1:] != groups[a]
        likely &= 100 * np.minimum(sizes[a + 1:], sizes[a]) >= percent * np.maximum(sizes[a + 1:], sizes[a])
        if two_sides:
            likely &= slots[a + 1:] != slots[a]
        left = a + 1 + np.flatnonzero(likely)
        if not len(left):
            continue
        in_a[sets[a]] = True
        for b in possible(a, left):
            if groups[b] != groups[a]:
                common = np.count_nonzero(in_a[sets[b]])
                if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                    groups[groups == groups[b]] = groups[a]
                    yield ids[a], ids[b]
        in_a[sets[a]] = False


def links_between_groups(near: DataFrame, groups: DataFrame, sets: DataFrame, percent: int,
                         sift: Sift, tables: WorkTables, name: str) -> DataFrame:
    """Links ``a, b`` that join members of a family which are still in different groups.

    ``near`` holds ``pivot, id, n_shingles``, ``groups`` the groups found so far as
    ``id, component``, and ``sets`` all columns that ``sift`` reads.
    """
    placed = near.join(groups, "id", "left").select(
        "pivot", "id", "n_shingles", F.coalesce("component", "id").alias("group"))
    sides = F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("sides")
    apart = placed.groupBy("pivot").agg(F.min("group").alias("g1"), F.max("group").alias("g2"), sides).where("g1 < g2")
    slot = F.pmod(F.xxhash64("id"), F.col("sides")).cast("int")
    tiled = tables.save(
        placed.join(apart.select("pivot", "sides"), "pivot")
        .select("pivot", "id", "n_shingles", "group", slot.alias("slot"),
                F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other"))
        .select("id", "n_shingles", "group", "slot",
                F.xxhash64("pivot", F.least("slot", "other"), F.greatest("slot", "other")).alias("tile")), name)
    parts = ceil((tiled.agg(F.sum("n_shingles")).first()[0] or 0) / TILE_SHINGLES) or 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("tile", ignore_index=True)
        starts = np.flatnonzero(np.diff(rows["tile"].to_numpy()) != 0) + 1
        links = [link for start, end in zip([0, *starts], [*starts, len(rows)], strict=True)
                 for link in _joining_links(rows.iloc[start:end], percent, sift)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (tiled.drop("n_shingles").join(sets, "id").groupBy(F.pmod(F.hash("tile"), F.lit(parts)).alias("part"))
            .applyInPandas(compare, "a long, b long"))
