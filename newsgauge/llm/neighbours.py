"""Nearest neighbours by incremental search in a low-dimensional projection.

Vectors are dealt to shards.  A shard projects its vectors on a few random
Gaussian directions and indexes the projections with a kd-tree.  A query walks
the tree's leaves by projected distance and verifies what it meets on the
original vectors.  Squared projected distance over squared distance follows a
chi-square distribution, so the walk ends once a neighbour that is still unseen
would be too unlikely.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsgauge.llm.support import WorkTables

DIRECTIONS = 8  # even, which gives the chi-square distribution a closed form
LEAF_SIZE = 32
MISS_PROBABILITY = 0.02
SHARD_VECTORS = 20_000
QUERY_BLOCK = 1_000
# How far rounding may move a projection, relative to its length: equal vectors must stay at distance 0.
ROUNDING = 1e-12


def chi_square_quantile(probability: float, freedom: int = DIRECTIONS) -> float:
    """The value that a chi-square variable stays below with the given probability."""
    above = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - above(middle) < probability else (low, middle)
    return high


def _directions(dimensions: int) -> np.ndarray:
    """The same Gaussian directions in every task and run."""
    return np.random.Generator(np.random.PCG64(dimensions)).standard_normal((dimensions, DIRECTIONS))


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each kd-tree leaf, by median cuts of the widest extent."""
    parts, leaves = [np.arange(len(points))], []
    while parts:
        rows = parts.pop()
        if len(rows) <= LEAF_SIZE:
            leaves.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
        parts += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return leaves


def _one_per_id(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and their vectors; the smallest vector stands for a repeated id."""
    vectors = np.array(rows["vector"].tolist(), dtype=np.float64)
    ids = rows["id"].to_numpy(np.int64)
    order = np.lexsort([*vectors.T[::-1], ids])
    _, first = np.unique(ids[order], return_index=True)
    return ids[order][first], vectors[order][first]


def _build_index(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard: vectors in leaf order, leaf ends and the leaves' boxes."""
    ids, vectors = _one_per_id(rows)
    points = vectors @ _directions(vectors.shape[1])
    leaves = _leaves(points)
    boxes = np.array([(points[leaf].min(axis=0), points[leaf].max(axis=0)) for leaf in leaves])
    order = np.concatenate(leaves)
    return pd.DataFrame([{
        "dimensions": vectors.shape[1], "shard": rows["shard"].iloc[0], "ids": ids[order].tobytes(),
        "vectors": vectors[order].tobytes(), "ends": np.cumsum([*map(len, leaves)]).tobytes(),
        "boxes": boxes.tobytes()}])


def _search(k: int, miss_probability: float):
    limit = chi_square_quantile(1 - miss_probability)

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        """The nearest vectors of the shard for each query of the block."""
        found = []
        if len(queries) and len(index):
            shard = index.iloc[0]
            ids = np.frombuffer(shard["ids"], np.int64)
            vectors = np.frombuffer(shard["vectors"]).reshape(len(ids), -1)
            ends = np.frombuffer(shard["ends"], np.int64)
            low, high = np.frombuffer(shard["boxes"]).reshape(len(ends), 2, -1).transpose(1, 0, 2)
            starts = np.concatenate([[0], ends[:-1]])
            directions = _directions(vectors.shape[1])
            for query_id, query in zip(*_one_per_id(queries), strict=True):
                point = query @ directions
                outside = np.maximum(np.maximum(low - point, point - high), 0)
                gaps = np.maximum(np.sqrt((outside ** 2).sum(axis=1)) - ROUNDING * np.sqrt(point @ point), 0) ** 2
                order = np.argsort(gaps)
                near = np.empty(0, np.int64)
                squares = np.empty(0)
                done, step = 0, 4
                while done < len(order):
                    if len(near) == k and gaps[order[done]] > limit * squares[-1]:
                        break  # a closer vector would have been met by now
                    rows = np.concatenate([np.arange(starts[leaf], ends[leaf]) for leaf in order[done:done + step]])
                    rows = rows[ids[rows] != query_id]
                    near = np.concatenate([near, rows])
                    squares = np.concatenate([squares, ((vectors[rows] - query) ** 2).sum(axis=1)])
                    best = np.lexsort((ids[near], squares))[:k]
                    near, squares = near[best], squares[best]
                    done, step = done + step, step * 2
                found += zip([query_id] * len(near), ids[near].tolist(), np.sqrt(squares).tolist(), strict=True)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding", miss_probability: float = MISS_PROBABILITY,
                       shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest rows for every row where ``is_query`` holds: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance of the original vectors; equal
    distances are ordered by id.  Each true neighbour is missed with at most
    ``miss_probability``.  Null or zero vectors, and those that hold a null or
    non-finite component, take no part, nor do rows without an id.  Vectors are
    compared with those of their own length.  Rows that repeat an id count once.
    """
    tables = WorkTables(vectors.sparkSession, "neighbours")
    usable = (F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = (vectors.withColumn("vector", F.col(vector_column).cast("array<double>")).where(usable)
            .select(F.col(id_column).cast("long").alias("id"), "vector", is_query.alias("is_query"),
                    F.size("vector").alias("dimensions")))
    sizes = tables.save(rows.groupBy("dimensions").agg(
        F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"),
        F.ceil(F.count_if("is_query") / QUERY_BLOCK).cast("int").alias("blocks")), "sizes")
    dealt = rows.join(F.broadcast(sizes), "dimensions")
    index = tables.save(
        dealt.withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int"))
        .select("dimensions", "shard", "id", "vector").groupBy("dimensions", "shard")
        .applyInPandas(_build_index, "dimensions int, shard int, ids binary, vectors binary, ends binary, boxes binary"),
        "index")
    queries = (dealt.where("is_query").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
               .select("dimensions", "shard", "block", "id", "vector"))
    shards = (index.join(F.broadcast(sizes.where("blocks > 0")), "dimensions")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("shards", "blocks"))
    keys = ["dimensions", "shard", "block"]
    found = queries.groupBy(*keys).cogroup(shards.groupBy(*keys)).applyInPandas(
        _search(k, miss_probability), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
