"""Removing lines that several documents share, with a sharded minimal perfect hash.

Every document sends hashes of its distinct lines.  Those that at least two
documents hold are indexed in shards: a minimal perfect hash leads to arrays of
fingerprints, document counts and owners (the smallest document id).  Documents
probe these arrays with their hashes, so line texts are never shuffled or joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.minimal_hash import MinimalHash
from newsgauge.llm.support import WorkTables, free_name

MIN_CODE_POINTS = 10
# Lines indexed per shard, and line hashes that one task probes against a shard.
SHARD_LINES = 200_000
PROBES_PER_TASK = 1_000_000
_EDGE = " \t\n\v\f\r"


def line_keys(text: str | None) -> tuple[list[str], list[bytes | None]]:
    """The lines of a text and the key hash of each; None for lines too short to compare.

    Keys have white space stripped at both ends and A-Z in lower case.
    """
    lines = (text or "").split("\n")
    stripped = [line.strip(_EDGE) for line in lines]
    return lines, [xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower())
                   if len(key) >= MIN_CODE_POINTS else None for key in stripped]


def _line_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document and distinct key, with the first line that has it."""
    for batch in batches:
        ids, firsts, hashes = [], [], []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            first: dict[bytes, int] = {}
            for i, key in enumerate(line_keys(text)[1]):
                if key is not None:
                    first.setdefault(key, i)
            ids += [doc_id] * len(first)
            firsts += first.values()
            hashes += first
        halves = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
        yield pd.DataFrame({"doc_id": np.array(ids, dtype=np.int64), "line": np.array(firsts, np.int32),
                            "high": halves[:, 0], "low": halves[:, 1]})


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The index of one shard as a single row of packed arrays."""
    high, low = rows["high"].to_numpy().view(np.uint64), rows["low"].to_numpy().view(np.uint64)
    index = MinimalHash.build(high, low)
    place = index.lookup(high, low)
    arrays = {}
    for name, values in (("fingerprints", low), ("counts", rows["n"].to_numpy(np.int64)),
                         ("owners", rows["owner"].to_numpy(np.int64))):
        ordered = np.empty_like(values)
        ordered[place] = values
        arrays[name] = ordered.tobytes()
    return pd.DataFrame([{"shard": rows["shard"].iloc[0], "sizes": index.sizes, "bits": index.bits, **arrays}])


def _probe(lines: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
    """The lines whose key the index gives to another, earlier document."""
    if len(lines) and len(shards):
        shard = shards.iloc[0]
        high, low = lines["high"].to_numpy().view(np.uint64), lines["low"].to_numpy().view(np.uint64)
        place = MinimalHash(list(shard["sizes"]), list(shard["bits"])).lookup(high, low)
        known = (place >= 0) & (np.frombuffer(shard["fingerprints"], np.uint64)[place] == low)
        known &= np.frombuffer(shard["owners"], np.int64)[place] != lines["doc_id"].to_numpy()
        lines = lines[known & (np.frombuffer(shard["counts"], np.int64)[place] > 1)]
    else:
        lines = lines[:0]
    return lines[["doc_id", "line"]]


def repeated_lines(documents: DataFrame, shard_lines: int = SHARD_LINES,
                   probes_per_task: int = PROBES_PER_TASK) -> DataFrame:
    """``doc_id, lines``: per document, first positions of the keys that it must give up."""
    tables = WorkTables(documents.sparkSession, "repeated-lines")
    hashes = tables.save(
        documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
        .mapInPandas(_line_hashes, "doc_id long, line int, high long, low long"), "hashes")
    shared = tables.save(
        hashes.groupBy("high", "low")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where("owner < last").drop("last"), "shared")
    n_shards = math.ceil(shared.count() / shard_lines) or 1
    shard_of = F.pmod(F.xxhash64("high"), F.lit(n_shards)).cast("int").alias("shard")
    index = tables.save(
        shared.select("*", shard_of).groupBy("shard").applyInPandas(
            _build_shard, "shard int, sizes array<long>, bits array<binary>, fingerprints binary, "
                          "counts binary, owners binary"), "index")
    # One small row per shard; a shard that many lines probe is copied to several tasks.
    probes = hashes.select("*", shard_of)
    copies = probes.groupBy("shard").agg(F.ceil(F.count("*") / probes_per_task).cast("int").alias("copies"))
    copies = tables.save(copies, "copies")
    probes = (probes.join(F.broadcast(copies), "shard")
              .withColumn("copy", F.pmod(F.xxhash64("doc_id", "line"), F.col("copies")).cast("int")).drop("copies"))
    shards = (index.join(F.broadcast(copies), "shard")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies"))
    dropped = probes.groupBy("shard", "copy").cogroup(shards.groupBy("shard", "copy")).applyInPandas(
        _probe, "doc_id long, line int")
    return tables.save(dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "dropped")


def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, positions in zip(texts, dropped, strict=True):
        if positions is None:
            rows.append(((text or "").count("\n") + 1, 0, text or ""))
            continue
        lines, keys = line_keys(text)
        gone = {keys[i] for i in positions if i < len(lines)} - {None}
        kept = [line for line, key in zip(lines, keys, strict=True) if key not in gone]
        rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])


def with_unique_lines(documents: DataFrame, column: str) -> DataFrame:
    """Add a struct column: ``n_lines``, ``n_dropped`` and the ``text`` that stays.

    A line of at least ten characters that several documents hold stays only in
    the one with the smallest id, there every time it occurs.  A null text is
    one empty line.  Rows without an id neither claim nor lose lines; rows that
    repeat an id count as one document.
    """
    lines = free_name(documents, "repeated_positions")
    key = free_name(documents, "repeated_in")
    dropped = repeated_lines(documents.select("doc_id", "text")).select(
        F.col("doc_id").alias(key), F.col("lines").alias(lines))
    rewrite = F.pandas_udf(_without_lines, "n_lines long, n_dropped long, text string")
    # A merge join at every size: what is dropped grows with the corpus.
    return (documents.join(dropped.hint("merge"), F.col("doc_id") == F.col(key), "left")
            .withColumn(column, rewrite("text", lines)).drop(key, lines))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with shared lines removed from ``text``.

    A column ``n_chars`` is set to the new length.
    """
    column = free_name(documents, "unique_lines")
    kept = with_unique_lines(documents, column)
    new = {"text": F.col(column)["text"], "n_chars": F.length(F.col(column)["text"]).cast("long")}
    return kept.select(*[new[name].alias(name) if name in new else F.col(f"`{name}`")
                         for name in documents.columns])
