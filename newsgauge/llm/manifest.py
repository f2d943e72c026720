"""A Merkle manifest: proofs that documents are still what a dataset was published with.

Each document is a leaf.  Within a source, leaves stand in order of their id, and
every three neighbours are digested into a node until one is left, the source's
root; the sources' roots are joined into one root the same way.

Every node is labelled with the interval of leaf ranks that it covers, so an
ancestor is a node whose interval holds a leaf's rank, and a node's siblings are
what its parent's interval holds besides its own.  Nodes are dealt by the stretch of
ranks and the band of levels that they lie in, which makes finding ancestors a join
within small buckets, however large a source is.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsgauge.llm.support import WorkTables

FAN_OUT = 3
# Levels that one bucket spans, and so the nodes of its lowest level at most.
BAND_LEVELS = 6
# Nodes that one task looks at in a row, about.
TASK_NODES = 20_000
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "tree string, bucket long, size long, level int, low long, high long, digest string, top boolean"
_PATH = [T.StructField(name, kind) for name, kind in (
    ("subroot", T.StringType()), ("root", T.StringType()),
    ("before", T.ArrayType(T.StringType())), ("after", T.ArrayType(T.StringType())))]


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a document: each field's length in bytes and its value, ``-`` for a missing one."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(field.cast("string")), F.lit(":"), field.cast("string")),
                                        F.lit("-")) for field in fields]), 256)


def folded_root(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf leads to, given its siblings on every level."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf,
                       lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _buckets(rows: pd.DataFrame) -> Iterator[tuple[tuple, list]]:
    """The rows of each tree and bucket, by level and interval."""
    rows = rows.sort_values(["tree", "bucket", "level", "low"], kind="stable")
    return ((key, list(same)) for key, same in groupby(rows.itertuples(index=False), lambda row: (row.tree, row.bucket)))


def _grow(span: int):
    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        """All nodes above the rows of each bucket."""
        found = []
        for (tree, bucket), same in _buckets(rows):
            size, level = same[0].size, [(row.low, row.high, row.digest) for row in same]
            # In a tree that goes on above this bucket, even a lone node gets a parent on each level.
            top = FAN_OUT ** BAND_LEVELS < size
            height = 0
            while height < BAND_LEVELS if top else len(level) > 1:
                runs = [level[i:i + span] for i in range(0, len(level), span)]
                level = [(run[0][0], run[-1][1], sha256("".join(node[2] for node in run).encode()).hexdigest())
                         for run in runs]
                height += 1
                found += [(tree, bucket, size, height, *node, False) for node in level]
            found.append((tree, bucket, size, height, *level[0], True))
        return pd.DataFrame(found, columns=[column.split()[0] for column in _NODES.split(", ")])

    return grow


def _siblings(children: list, parents: list) -> list[tuple[str, str]]:
    """For each child, the digests that its parent's interval holds before and after its own."""
    lows, found = [child.low for child in children], []
    for parent in parents:
        run = [child.digest for child in children[bisect_left(lows, parent.low):bisect_left(lows, parent.high)]]
        found += [("".join(run[:i]), "".join(run[i + 1:])) for i in range(len(run))]
    return found


def _attach(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Rows with the siblings of all their ancestors and the root."""
    above = {key: same for key, same in _buckets(nodes)}
    found = []
    for key, same in _buckets(rows):
        levels = [same, *(list(level) for height, level in groupby(above[key], lambda node: node.level) if height > 0)]
        path = next(node for node in above[key] if node.level < 0)
        beside = [_siblings(children, parents) for children, parents in zip(levels, levels[1:], strict=False)]
        lows = [[node.low for node in level] for level in levels[:len(beside)]]
        for row in same:
            # The node of each level whose interval holds the row's.
            steps = [pairs[bisect_right(low, row.low) - 1] for pairs, low in zip(beside, lows, strict=True)]
            found.append((row.row, path.subroot, path.root, [*(step[0] for step in steps), *path.before],
                          [*(step[1] for step in steps), *path.after]))
    return pd.DataFrame(found, columns=["row", "subroot", "root", "before", "after"])


def _placed(rows: DataFrame, order: list[str], tables: WorkTables, name: str) -> DataFrame:
    """Rows with their rank in their tree, as an interval, and the tree's size.

    Ranges of the sorted table are numbered apart and moved on by what the ranges
    before them hold of the same tree, so no tree is sorted in one task.
    """
    by = [F.col(column).asc_nulls_first() for column in ("tree", *order)]
    ranged = tables.save(
        rows.repartitionByRange(*by).sortWithinPartitions(*by)
        .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")), name)
    spans = ranged.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    spans = spans.select("tree", "range", F.sum("n").over(tree).alias("size"),
                         (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    low = F.col("row") + F.col("shift")
    return ranged.join(spans, ["tree", "range"]).select(
        *ranged.drop("range").columns, "size", low.alias("low"), (low + 1).alias("high"), low.alias("place"))


def _with_paths(rows: DataFrame, tables: WorkTables, name: str, join_roots) -> DataFrame:
    """``row, subroot, root, before, after`` for ``row, tree, place, size, low, high, digest``.

    ``row`` is anything that tells the rows apart.  ``join_roots`` gives the same
    columns for the trees' roots.
    """
    reach = FAN_OUT ** BAND_LEVELS
    parts = ceil(rows.count() / TASK_NODES) or 1
    bucket = F.floor(F.col("place") / reach)
    part = F.pmod(F.xxhash64("tree", "bucket"), F.lit(parts)).alias("part")
    rows = rows.select("row", "tree", bucket.alias("bucket"), "size", F.lit(0).alias("level"), "low", "high", "digest")
    nodes = tables.save(rows.drop("row").groupBy(part).applyInPandas(_grow(FAN_OUT), _NODES), f"{name}-nodes")
    tops = nodes.where("top").select(
        F.monotonically_increasing_id().alias("row"), "tree", F.col("bucket").alias("place"),
        F.ceil(F.col("size") / reach).alias("size"), "low", "high", "digest")
    tops = tables.save(tops, f"{name}-tops")
    if tops.where("size > 1").isEmpty():
        paths = join_roots(tops)
    else:
        paths = _with_paths(tops, tables, f"{name}-up", join_roots)
    paths = tops.select("row", "tree", F.col("place").alias("bucket"), "low").join(paths, "row").withColumn(
        "level", F.lit(-1)).drop("row")
    nodes = nodes.where("not top").drop("top", "size").unionByName(paths, allowMissingColumns=True)
    found = T.StructType([rows.schema["row"], *_PATH])
    return rows.groupBy(part).cogroup(nodes.groupBy(part)).applyInPandas(_attach, found)


def dataset_manifest(documents: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, before, after`` of every document.

    ``subroot`` is the root of the document's source.  ``before`` and ``after`` hold,
    level by level up to ``root``, the digests of a node's siblings on its left and
    right: with them :func:`folded_root` checks a document alone.  ``keep`` adds
    columns computed from the documents.

    Missing values have a digest of their own, so null and empty differ; documents
    without a source form a source.  Rows that repeat an id are leaves each, in order
    of their digests.  An empty table gives no rows.
    """
    tables = WorkTables(documents.sparkSession, "manifest")
    kept = F.struct("doc_id", *[column.alias(name) for name, column in (keep or {}).items()])
    leaves = documents.select(
        # A mark before each name keeps the missing one apart, and first.
        F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("tree"), kept.alias("document"),
        "doc_id", leaf_digest([F.col(field) for field in LEAF_FIELDS]).alias("digest"))
    leaves = _placed(leaves, ["doc_id", "digest"], tables, "leaves")
    leaves = leaves.withColumn("row", F.struct("document.*", F.col("digest").alias("leaf")))

    def as_root(tops: DataFrame) -> DataFrame:
        none = F.array().cast("array<string>")
        return tops.select("row", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                           none.alias("before"), none.alias("after"))

    def join_sources(tops: DataFrame) -> DataFrame:
        """The path from each source's root to the root of all."""
        roots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", F.col("row").alias("top"))
        roots = _placed(roots, ["source"], tables, "sources")
        paths = _with_paths(roots, tables, "sources", as_root).drop("subroot")
        return roots.select("row", "top", F.col("digest").alias("subroot")).join(paths, "row").select(
            F.col("top").alias("row"), "subroot", "root", "before", "after")

    return _with_paths(leaves, tables, "leaves", join_sources).select(
        "row.doc_id", "row.leaf", "subroot", "root", "before", "after", *[f"row.{name}" for name in keep or {}])
