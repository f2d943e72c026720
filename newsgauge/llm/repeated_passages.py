"""Removing passages that occur earlier in the corpus, by distributed suffix sorting.

A passage is repeated if 100 of its bytes also start earlier.  Only such strings
have to be sorted next to each other, which lets the sort be distributed: every
100-byte window belongs to the smallest hash among its 24-byte grams, its anchor,
and equal windows share their anchor wherever they stand.

1. Each document is cut into runs of windows with the same anchor.  Equal runs
   are merged before and after the shuffle, so popular passages cost few rows;
   all but the first are repeated as a whole.
2. Anchors with different runs remain.  Their texts are fetched and dealt by the
   62 bytes that every pair of equal windows must share around the anchor.
3. In each part a difference-cover suffix sort brings equal windows together, and
   comparing adjacent ones finds those that start earlier somewhere else.
4. Where very many pieces share those 62 bytes, as around a passage that stands in
   ever new surroundings, their windows are dealt one by one by all their bytes.
   Equal windows are merged before and after the shuffle, as runs are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.minimal_hash import mixed
from newsgauge.llm.suffixes import suffix_ranks
from newsgauge.llm.support import WorkTables, free_name

LENGTH = 100
GRAM = 24
WINDOW = LENGTH - GRAM + 1  # grams in a string of LENGTH bytes
REACH = (LENGTH - GRAM) // 2  # an equal window covers this much on one side of its anchor
CHUNK_BYTES = 1 << 20
PART_BYTES = 48_000_000  # corpus bytes per part of the shuffle
CROWD = 10_000  # pieces with the same shared bytes from which their windows are dealt one by one

_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_POSITION = np.uint64(2**31 - 1)
_RUN = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i8"),
                 ("windows", "<i4"), ("gram", "<i4")])
_SPAN = "doc_id long, start long, stop long"


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of symbols times powers, and the inverse powers that make their differences comparable."""
    powers, inverse = _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SYMBOLS[data] * powers[:-1])]), inverse


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the next ``width`` values at every place that has so many."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchored_runs(docs: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The runs of windows with the same anchor, for texts that form one chunk."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < LENGTH:
        return np.empty(0, _RUN)
    sums, inverse = _prefix_sums(data)
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:-GRAM])
    places = np.arange(len(grams), dtype=np.uint64)
    anchors = (_smallest_ahead((grams & ~_POSITION) | places, WINDOW) & _POSITION).astype(np.int64)
    ends = np.cumsum([len(text) for text in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:len(anchors)]
    inside = np.arange(len(anchors)) + LENGTH <= ends[owner]
    first = inside.copy()
    first[1:] &= (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    last = np.flatnonzero(inside & ~np.concatenate([inside[1:] & ~first[1:], [False]]))
    runs = np.empty(len(starts), _RUN)
    stops = last + LENGTH
    begins = (ends - [len(text) for text in texts])[owner[starts]]
    runs["anchor"] = grams[anchors[starts]]
    runs["content"] = mixed((sums[stops] - sums[starts]) * inverse[starts]) + (stops - starts).astype(np.uint64)
    runs["doc"], runs["start"] = docs[owner[starts]], starts - begins
    runs["windows"], runs["gram"] = last - starts + 1, anchors[starts] - starts
    return runs


def _elsewhere(first: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Members of a group that don't stand where its first member does."""
    if not len(first):
        return first
    head = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    return (docs != docs[head]) | (starts != starts[head])


def _split_repeats(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of all equal runs, sorted by anchor, and those that stand elsewhere."""
    runs = runs[np.lexsort((runs["start"], runs["doc"], runs["content"], runs["anchor"]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs["anchor"][1:] != runs["anchor"][:-1]) | (runs["content"][1:] != runs["content"][:-1])
    return runs[first], runs[_elsewhere(first, runs["doc"], runs["start"])]


def _joined_spans(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pd.DataFrame:
    """Spans with those that touch or overlap in a document joined."""
    order = np.lexsort((starts, docs))
    docs, starts, stops = docs[order], starts[order], stops[order]
    if len(docs):
        # Documents are set apart by an offset, so one running maximum serves all.
        group = np.concatenate([[0], np.cumsum(docs[1:] != docs[:-1])]) * (int(stops.max()) + 1)
        reach = np.maximum.accumulate(stops + group)
        new = np.concatenate([[True], starts[1:] + group[1:] > reach[:-1]])
        last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(docs) - 1]])
        docs, starts, stops = docs[new], starts[new], (reach - group)[last]
    return pd.DataFrame({"doc_id": docs, "start": starts, "stop": stops})


def _run_spans(runs: np.ndarray) -> pd.DataFrame:
    return _joined_spans(runs["doc"], runs["start"], runs["start"] + runs["windows"] + (LENGTH - 1))


def _packed_by_part(runs: np.ndarray, n_parts: int) -> pd.DataFrame:
    """Different runs packed by part, and as part -1 the spans that are known to be repeated."""
    runs, repeated = _split_repeats(runs)
    rows = [(-1, _run_spans(repeated).to_numpy(np.int64).tobytes())] if len(repeated) else []
    part = (runs["anchor"] % np.uint64(n_parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(n_parts + 1))
    rows += [(i, runs[order[a:b]].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
    return pd.DataFrame(rows, columns=["part", "packed"])


def _find_runs(n_parts: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, docs, texts, size = [], [], [], 0
            for doc, text in zip(batch["doc_id"], batch["content"], strict=True):
                if len(text) >= LENGTH:
                    docs.append(doc)
                    texts.append(text)
                    size += len(text)
                if size >= CHUNK_BYTES:
                    found.append(anchored_runs(np.array(docs, np.int64), texts))
                    docs, texts, size = [], [], 0
            found.append(anchored_runs(np.array(docs, np.int64), texts))
            yield _packed_by_part(np.concatenate(found), n_parts)

    return find


def _single_windows(rows: pd.DataFrame) -> np.ndarray:
    """Every window of the pieces as a run of its own, known by two hashes of its bytes."""
    data = np.frombuffer(b"".join(rows["piece"]), np.uint8)
    sizes, windows = rows["piece"].str.len().to_numpy(np.int64), rows["windows"].to_numpy(np.int64)
    piece = np.repeat(np.arange(len(rows)), windows)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(sizes) - sizes)[piece] + inner
    sums, inverse = _prefix_sums(data)
    half = LENGTH // 2
    left, right = ((sums[at + i + half] - sums[at + i]) * inverse[at + i] for i in (0, half))
    runs = np.zeros(len(at), _RUN)
    runs["anchor"] = mixed(mixed(left) + right)
    runs["content"] = mixed(mixed(right) ^ left)
    runs["doc"], runs["start"] = rows["doc_id"].to_numpy(np.int64)[piece], rows["start"].to_numpy(np.int64)[piece] + inner
    runs["windows"] = 1
    return runs


def _find_windows(n_parts: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _packed_by_part(_single_windows(batch), n_parts)

    return find


def _compare_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated spans of a part, and the runs that share an anchor but differ."""
    runs, repeated = _split_repeats(np.frombuffer(b"".join(rows["packed"]), _RUN))
    same = runs["anchor"][1:] == runs["anchor"][:-1]
    unclear = runs[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    spans = _run_spans(repeated).assign(gram=-1)
    return pd.concat([spans, pd.DataFrame({
        "doc_id": unclear["doc"], "start": unclear["start"], "stop": unclear["start"] + unclear["windows"],
        "gram": unclear["gram"]})]).astype("int64")


def _fetch_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of unclear runs, in two pieces by the side on which equal windows reach far enough."""
    for batch in batches:
        rows = []
        for doc, text, runs in zip(batch["doc_id"], batch["content"], batch["runs"], strict=True):
            for run in runs:
                start, stop, gram = run["start"], run["stop"], run["start"] + run["gram"]
                middle = min(stop, max(start, gram - REACH + 1))
                if start < middle:
                    rows.append((text[gram - REACH:gram + GRAM], 0, doc, start, middle - start,
                                 text[start:middle + LENGTH - 1]))
                if middle < stop:
                    rows.append((text[gram:gram + GRAM + REACH], 1, doc, middle, stop - middle,
                                 text[middle:stop + LENGTH - 1]))
        yield pd.DataFrame(rows, columns=["shared", "side", "doc_id", "start", "windows", "piece"])


def _sort_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """The windows of a part that also start earlier, by sorting its suffixes."""
    pieces = rows["piece"].tolist()
    sizes = np.array([len(piece) + 1 for piece in pieces])
    begins = np.cumsum(sizes) - sizes
    text = np.zeros(int(sizes.sum()) + LENGTH, np.uint16)
    text[:-LENGTH] = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    text[:-LENGTH] += 2
    text[begins + sizes - 1] = 1  # pieces end with a symbol of their own
    windows = rows["windows"].to_numpy(np.int64)
    piece = np.repeat(np.arange(len(pieces)), windows)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begins[piece] + inner
    docs, starts = rows["doc_id"].to_numpy(np.int64)[piece], rows["start"].to_numpy(np.int64)[piece] + inner
    order = np.argsort(suffix_ranks(text[:-LENGTH])[at])
    before, here = at[order[:-1]], at[order[1:]]
    equal = np.arange(len(here))
    for i in range(LENGTH):
        equal = equal[text[before[equal] + i] == text[here[equal] + i]]
    new = np.ones(len(order), bool)
    new[equal + 1] = False
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new)
    by_age = np.lexsort((starts, docs, group))
    first = np.concatenate([[True], group[by_age][1:] != group[by_age][:-1]])
    later = by_age[_elsewhere(first, docs[by_age], starts[by_age])]
    return _joined_spans(docs[later], starts[later], starts[later] + LENGTH)


def _compare_packed(rows: pd.DataFrame) -> pd.DataFrame:
    if rows["part"].iloc[0] >= 0:
        return _compare_runs(rows)
    spans = np.frombuffer(b"".join(rows["packed"]), np.int64).reshape(-1, 3)
    return pd.DataFrame(spans, columns=["doc_id", "start", "stop"]).assign(gram=-1)


def _compared(packed: DataFrame) -> DataFrame:
    """Repeated spans with ``gram`` -1, and the runs that share an anchor but differ."""
    spread = F.when(F.col("part") < 0, F.xxhash64("packed")).otherwise(0).alias("spread")
    return packed.select("*", spread).groupBy("part", "spread").applyInPandas(_compare_packed, f"{_SPAN}, gram long")


def repeated_passages(documents: DataFrame, part_bytes: int = PART_BYTES, crowd: int = CROWD) -> DataFrame:
    """``doc_id, spans``: the byte ranges of each document that also start earlier."""
    tables = WorkTables(documents.sparkSession, "repeated-passages")
    content = F.col("text").cast("binary").alias("content")
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), content)
    size = texts.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    n_parts = int(size // part_bytes) + 16
    compared = tables.save(_compared(texts.mapInPandas(_find_runs(n_parts), "part int, packed binary")), "compared")
    unclear = compared.where("gram >= 0").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop", "gram")).alias("runs"))
    pieces = tables.save(texts.join(unclear, "doc_id").mapInPandas(
        _fetch_pieces, "shared binary, side int, doc_id long, start long, windows long, piece binary")
        .select(F.xxhash64("shared", "side").alias("key"), "doc_id", "start", "windows", "piece"), "pieces")
    several = tables.save(pieces.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "several")
    spans = compared.where("gram < 0").select("doc_id", "start", "stop")
    crowded = F.broadcast(several.where(F.col("n") > crowd).select("key"))  # few: each stands for many pieces
    if not crowded.isEmpty():
        windows = pieces.join(crowded, "key", "left_semi").select("doc_id", "start", "windows", "piece")
        spans = spans.union(_compared(windows.mapInPandas(_find_windows(n_parts * 4), "part int, packed binary"))
                            .where("gram < 0").select("doc_id", "start", "stop"))
        pieces = pieces.join(crowded, "key", "left_anti")
    part = F.pmod(F.xxhash64("key"), F.lit(n_parts * 4)).alias("part")
    found = pieces.join(several.select("key"), "key").select("doc_id", "start", "windows", "piece", part).groupBy(
        "part").applyInPandas(_sort_pieces, _SPAN)
    spans = spans.union(found)
    return tables.save(spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")), "spans")


def _without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans, strict=True):
        kept, at, removed, n_spans = [], 0, 0, 0
        for span in found if found is not None else ():
            if span["start"] > at or n_spans == 0:
                n_spans += 1
                kept.append(text[at:span["start"]])
                at = span["start"]
            removed += max(0, span["stop"] - at)
            at = max(at, span["stop"])
        rows.append((len(text), removed, n_spans, b"".join([*kept, text[at:]])))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` holds the bytes that no repeated 100-byte string covers; the
    strings are judged on the input.  A string is repeated if it also starts in
    a document with a smaller id or earlier in the same one.  A null text is
    empty.  Rows without an id stay whole and are compared with nothing; rows
    that repeat an id are not compared with each other.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("content")
    rewrite = F.pandas_udf(_without_spans, "n_bytes long, n_removed long, n_spans long, kept binary")
    key = free_name(documents, "repeated_in")
    spans = repeated_passages(documents).withColumnRenamed("doc_id", key)
    return (documents.select("doc_id", content).join(spans, F.col("doc_id") == F.col(key), "left")
            .select("doc_id", rewrite("content", "spans").alias("r")).select("doc_id", "r.*"))
