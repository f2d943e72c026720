"""Groups of similar documents by a grouped prefix join on their word shingles.

Shingles are ordered from rare to common.  Two sets that overlap enough share a
shingle among their first ones, so only these prefixes are indexed.  Documents with
the same prefix and size are collapsed into one group; groups that share a shingle
and fit in size are candidates, which are then expanded and verified on full sets.

Shingles of one set alone cannot be shared.  They are looked for first: most documents
consist of little else, and leave the join before any shingle of theirs is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.components import connected_components
from newsgauge.llm.families import links_between_groups, linked_with_pivots, similar_sizes
from newsgauge.llm.shingles import packed_sets, set_digests, shingle_sets
from newsgauge.llm.support import WorkTables

PERCENT = 85
SHINGLE_WORDS = 4
# Share of all shingles that the first look for company reads.
FIRST_SHARE = 0.25
# Shingles that one task looks at.
TASK_SHINGLES = 4_000_000


def _profiles(words_per_shingle: int, share: float):
    below = np.uint64(int(share * 2**64))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and digest of each document's set, and its shingles with small hashes."""
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                hashes, sizes = shingle_sets(part.column("text"), words_per_shingle)
                digests = set_digests(hashes, sizes).view(np.int64)
                sets = np.split(hashes, np.cumsum(sizes)[:-1]) if len(sizes) else []
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes),
                    "d1": pa.array(digests[0]), "d2": pa.array(digests[1]),
                    "shingles": pa.array([one[:np.searchsorted(one, below)].tobytes() for one in sets], pa.binary())})

    return profile


def _in_company(sets: DataFrame, n_shingles: int, percent: int) -> DataFrame:
    """``id`` of the sets that may have a partner, given some or all of their shingles.

    ``sets`` holds ``id, n_shingles, shingles``; whether a shingle is listed depends on
    its hash alone.  A set whose partner may lack k of its shingles must share all
    listed ones but k with others.
    """
    parts = ceil(n_shingles / TASK_SHINGLES) or 1
    schema = pa.schema([("part", pa.int32()), ("shingles", pa.binary()), ("ids", pa.binary()),
                        ("common", pa.binary()), ("known", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct shingle of a batch once: with its set, or as common if it has several."""
        for batch in batches:
            packed = batch.column("shingles")
            ids = np.repeat(np.asarray(batch.column("id")), [len(one.as_buffer()) // 8 for one in packed])
            shingles, first, at, n = np.unique(np.frombuffer(b"".join(packed.to_pylist()), np.uint64),
                                               return_index=True, return_inverse=True, return_counts=True)
            common, known = shingles[n > 1], ids[n[at] > 1]
            shingles, ids = shingles[n == 1], ids[first[n == 1]]
            columns = {"shingles": (shingles, shingles), "ids": (ids, shingles),
                       "common": (common, common), "known": (known, known.astype(np.uint64))}
            found: dict[int, dict[str, bytes]] = {}
            for name, (values, key) in columns.items():
                part = (key % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                numbers, starts = np.unique(part[order], return_index=True)
                for number, a, b in zip(numbers.tolist(), starts, [*starts[1:], len(order)], strict=False):
                    found.setdefault(number, {})[name] = values[order[a:b]].tobytes()
            yield pa.RecordBatch.from_pylist(
                [{name: row.get(name, b"") for name in columns} | {"part": number} for number, row in found.items()], schema)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """How many shingles each set shares with others."""
        read = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
        shingles, ids, common = read("shingles", np.uint64), read("ids", np.int64), read("common", np.uint64)
        _, at, n = np.unique(np.concatenate([shingles, common]), return_inverse=True, return_counts=True)
        alone = n == 1
        shared = ids[~alone[at[:len(shingles)]]]
        ids, n = np.unique(np.concatenate([shared, read("known", np.int64)]), return_counts=True)
        return pd.DataFrame({"id": ids, "n": n})

    shared = (sets.select("id", "shingles").mapInArrow(deal, "part int, shingles binary, ids binary, common binary, known binary")
              .groupBy("part").applyInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))
    missing = F.col("n_shingles") - F.ceil(percent * F.col("n_shingles") / 100)
    return (sets.select("id", (F.octet_length("shingles") / 8 - missing).alias("least"))
            .join(shared, "id", "left").where("coalesce(n, 0) >= least").select("id"))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and shingle."""
    for batch in batches:
        sizes = [len(one.as_buffer()) // 8 for one in batch.column("shingles")]
        yield pa.record_batch({
            "id": pa.array(np.repeat(np.asarray(batch.column("id")), sizes)),
            "shingle": pa.array(np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.int64))})


def by_parity(tile: pd.DataFrame, percent: int):
    """Rules out pairs by a bound on how much two sets differ.

    Each set is folded into a row of bits that every shingle flips one of.  Two rows
    differ in no more bits than the sets differ in shingles.
    """
    hashes = [np.frombuffer(one, np.uint64) for one in tile["shingles"]]
    sizes = np.array([len(one) for one in hashes])
    widths = np.maximum(64, 2 ** np.ceil(np.log2(np.maximum(4 * sizes, 1))).astype(np.int64))
    folded: dict[int, np.ndarray] = {}

    def bits(width: int) -> np.ndarray:
        if width not in folded:
            folded[width] = np.zeros((len(hashes), width // 64), np.uint64)
            for i in np.flatnonzero((widths == width) | (widths == 2 * width)):
                flips = np.bincount((hashes[i] & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
                folded[width][i] = np.packbits(flips.astype(bool)).view(np.uint64)
        return folded[width]

    def possible(a: int, left: np.ndarray) -> np.ndarray:
        kept = []
        for width in np.unique(np.minimum(widths[left], widths[a])):
            some = left[np.minimum(widths[left], widths[a]) == width]
            rows = bits(int(width))
            differ = np.bitwise_count(rows[some] ^ rows[a]).sum(axis=1, dtype=np.int64)
            both = sizes[some] + sizes[a]
            kept.append(some[(100 + percent) * (both - differ) >= 2 * percent * both])
        return np.concatenate(kept)

    return possible


def similar_texts(documents: DataFrame, percent: int = PERCENT,
                  words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked if their shingle sets share at least ``percent`` per cent
    (50 or more) of their union; no link is missed.  ``component_id`` is the smallest id
    that links lead to.  Documents without words are linked with nothing.  A row without
    an id has no component; rows that repeat an id count as one document.
    """
    tables = WorkTables(documents.sparkSession, "similar-texts")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    profiles = tables.save(documents.mapInArrow(
        _profiles(words_per_shingle, FIRST_SHARE), "doc_id long, n_shingles long, d1 long, d2 long, shingles binary"), "profiles")
    same_set = ["n_shingles", "d1", "d2"]
    classes = tables.save(
        profiles.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
        .agg(F.min_by("shingles", "doc_id").alias("shingles"), F.min("doc_id").alias("id")), "classes")
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    live = _in_company(classes, int(total * FIRST_SHARE), percent)
    sets = tables.save(
        documents.join(live.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .mapInArrow(packed_sets(words_per_shingle), "id long, shingles binary")
        .withColumn("n_shingles", (F.octet_length("shingles") / 8).cast("long")), "sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    live = tables.save(_in_company(sets, total, percent), "live")
    listed = sets.join(live, "id", "left_semi").select("id", "shingles").mapInArrow(_listed, "id long, shingle long")

    spread = listed.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = F.sort_array(F.collect_list(F.struct("n", "shingle")))
    prefixes = (listed.join(spread, "shingle").groupBy("id").agg(shared.alias("shared"))
                .join(sets.select("id", "n_shingles"), "id")
                .withColumn("length", F.size("shared") - F.ceil(percent * F.col("n_shingles") / 100) + 1).where("length > 0")
                .select("id", "n_shingles", (F.col("n_shingles") - F.size("shared")).alias("own"),
                        F.slice("shared", 1, F.col("length").cast("int"))["shingle"].alias("prefix")))
    prefixes = tables.save(prefixes, "prefixes")
    groups = prefixes.groupBy("n_shingles", "prefix").agg(
        F.min_by("id", F.struct("own", "id")).alias("group"), F.min("own").alias("own"), F.count("*").alias("members"))
    groups = tables.save(groups, "prefix-groups")

    # Of the groups that share a shingle, the one with the fewest shingles of its own is the most central.
    index = groups.select("group", "n_shingles", "own", "members", F.explode("prefix").alias("shingle"))
    pivots = index.groupBy("shingle").agg(
        F.min(F.struct("own", "group", F.col("n_shingles").alias("n_pivot"))).alias("pivot"),
        F.count("*").alias("n"), F.sum("members").alias("crowd")).where("n > 1")
    pairs = index.join(pivots, "shingle").select(
        F.col("pivot.group").alias("pivot"), "pivot.n_pivot", "group", "crowd")
    pairs = pairs.union(groups.where("members > 1").select("group", "n_shingles", "group", "members"))
    pairs = pairs.groupBy("pivot", "n_pivot", "group").agg(F.max("crowd").alias("crowd"))
    members = prefixes.join(groups.select("n_shingles", "prefix", "group"), ["n_shingles", "prefix"])
    near = tables.save(pairs.join(members.select("group", "id", "n_shingles"), "group").where("pivot <> id")
                       .select("pivot", "id", "crowd", "n_pivot", "n_shingles"), "near")

    sets = sets.select("id", "shingles")
    links = tables.save(linked_with_pivots(near.where(similar_sizes("n_pivot", "n_shingles", percent)), sets, percent), "links")
    found = connected_components(links, tables, "groups")
    joining = tables.save(links_between_groups(near, found, sets, percent, by_parity, tables, "tiles"), "joining-links")
    if not joining.isEmpty():
        found = connected_components(links.union(joining), tables, "joined-groups")
    components = classes.select(*same_set, "id").join(found, "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component"))
    return profiles.drop("shingles").join(components, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
