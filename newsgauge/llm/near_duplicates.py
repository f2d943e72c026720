"""Groups of near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets form one class, so copies cost one row.  Bands
of the classes' MinHash signatures name candidates.  A candidate pair's
signatures are compared batch by batch: as soon as the posterior probability of
the wanted similarity falls below the chosen miss probability, the pair is
dropped.  Survivors are verified on their full shingle sets.

All classes that share a bucket are compared with its smallest one first.  What this
leaves in different groups is compared with each other family by family, in tiles of
bounded size, so the work grows with the number of a family's members, not of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.components import connected_components
from newsgauge.llm.families import beside, linked_with_pivots, links_between_groups, similar_sizes
from newsgauge.llm.minimal_hash import mixed
from newsgauge.llm.shingles import packed_sets, set_digests, shingle_sets
from newsgauge.llm.support import WorkTables, free_name

PERCENT = 75
BANDS, ROWS = 32, 4
MISS_PROBABILITY = 1e-6
_BATCH = 16
_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def fewest_matches(percent: int = PERCENT, miss_probability: float = MISS_PROBABILITY) -> dict[int, int]:
    """Matches that a pair needs after each number of compared hashes.

    With a uniform prior, m matches of n leave a similarity of at least t the
    posterior probability P(Binomial(n + 1, t) <= m).
    """
    t, needed = percent / 100, {}
    for n in range(_BATCH, BANDS * ROWS + 1, _BATCH):
        likely = np.cumsum([comb(n + 1, k) * t**k * (1 - t)**(n + 1 - k) for k in range(n + 1)])
        needed[n] = int(np.searchsorted(likely, miss_probability))
    return needed


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and MinHash signature of each document's shingle set."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            hashes, sizes = shingle_sets(part.column("text"))
            filled = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[filled]
            signatures = np.zeros((len(sizes), len(_FACTORS)), dtype=np.uint32)
            if len(starts):
                for i, factor in enumerate(_FACTORS):
                    signatures[filled, i] = np.minimum.reduceat(hashes * factor, starts) >> np.uint64(32)
            digests = set_digests(hashes, sizes)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes),
                "d1": pa.array(digests[0].view(np.int64)), "d2": pa.array(digests[1].view(np.int64)),
                "signature": pa.array([row.tobytes() for row in signatures], pa.binary())})


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class and band: a key that classes with equal band values share."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
        values = values.reshape(len(batch), BANDS, ROWS).astype(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
        for i in range(ROWS):
            keys = mixed(keys ^ (values[:, :, i] + _FACTORS[i]))
        yield pa.record_batch({"bucket": pa.array(keys.ravel().view(np.int64)),
                               "id": pa.array(np.repeat(np.asarray(batch.column("id")), BANDS))})


def _likely(a: np.ndarray, b: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Rows whose signatures stay likely enough to be similar, batch after batch of hashes."""
    left = np.arange(len(b))
    matches = np.zeros(len(b), dtype=np.int64)
    for n, least in needed.items():
        same = np.broadcast_to(a, b.shape)[left, n - _BATCH:n] == b[left, n - _BATCH:n]
        matches[left] += same.sum(axis=1)
        left = left[matches[left] >= least]
    return left


def _likely_pairs(percent: int, miss_probability: float):
    needed = fewest_matches(percent, miss_probability)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(len(batch), -1)
                    for c in ("signature_pivot", "signature_id"))
            yield batch.select(["pivot", "id", "crowd"]).take(pa.array(_likely(a, b, needed)))

    return check


def by_signature(miss_probability: float):
    """Rules out pairs of a tile as soon as their signatures make them too unlikely."""
    def sift(tile: pd.DataFrame, percent: int):
        needed = fewest_matches(percent, miss_probability)
        signatures = np.frombuffer(b"".join(tile["signature"]), np.uint32).reshape(len(tile), -1)
        return lambda a, left: left[_likely(signatures[a], signatures[left], needed)]

    return sift


def near_duplicates(documents: DataFrame, percent: int = PERCENT,
                    miss_probability: float = MISS_PROBABILITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if their shingle sets share at least ``percent``
    per cent of their union.  ``component_id`` is the smallest id that links
    lead to, ``kept`` marks that document.  Documents without words are linked
    with nothing.  A row without an id is kept and has no component; rows that
    repeat an id count as one document.
    """
    tables = WorkTables(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    profiles = tables.save(documents.mapInArrow(
        _profiles, "doc_id long, n_shingles long, d1 long, d2 long, signature binary"), "profiles")
    same_set = ["n_shingles", "d1", "d2"]
    classes = tables.save(
        profiles.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
        .agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("id")), "classes")
    bands = classes.select("id", "signature").mapInArrow(_bands, "bucket long, id long")
    shared = bands.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("crowd")).where("crowd > 1")
    near = bands.join(shared, "bucket").groupBy("pivot", "id").agg(F.max("crowd").alias("crowd"))
    near = tables.save(near.join(classes.select("id", "n_shingles"), "id"), "near")

    sets = tables.save(
        documents.join(near.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id")
        .dropDuplicates(["doc_id"]).mapInArrow(packed_sets(), "id long, shingles binary"), "sets")

    near = near.where("pivot <> id")
    sized = near.join(classes.select(F.col("id").alias("pivot"), F.col("n_shingles").alias("n_pivot")), "pivot")
    likely = tables.save(
        beside(sized.where(similar_sizes("n_pivot", "n_shingles", percent)), classes, "signature")
        .select("pivot", "id", "crowd", "signature_pivot", "signature_id")
        .mapInArrow(_likely_pairs(percent, miss_probability), "pivot long, id long, crowd long"), "likely")
    links = tables.save(linked_with_pivots(likely, sets, percent), "links")
    groups = connected_components(links, tables, "groups")

    signed = sets.join(classes.select("id", "signature"), "id")
    joining = tables.save(links_between_groups(
        near, groups, signed, percent, by_signature(miss_probability), tables, "tiles"), "joining-links")
    if not joining.isEmpty():
        groups = connected_components(links.union(joining), tables, "joined-groups")
    tables.drop("sets")
    class_groups = classes.select(*same_set, "id").join(groups, "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component"))
    found = profiles.drop("signature").join(class_groups, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def remove_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with one document left of each group."""
    key = free_name(documents, "duplicate_id")
    gone = near_duplicates(documents).where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return documents.join(gone, F.col("doc_id") == F.col(key), "left_anti")
