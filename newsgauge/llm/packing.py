"""Packing documents into training sequences, certified by lower bounds.

Each partition packs its pieces by best-fit decreasing.  Dual-feasible functions
give a number of sequences that no packing of the same pieces can go below.
Partitions that need more, and the loosely filled sequences of the others,
exchange their documents and pack again, until the bound is met or a round
brings nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.support import WorkTables
from newsgauge.llm.tokens import TextEncoder, slices

CAPACITY = 1024
PIECES_PER_PARTITION = 50_000

_PIECES = "doc_id long, row long, piece int, start long, length int, ids_crc32 long"


def cut_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode every text and cut it into pieces of ``capacity`` ids; the first may be shorter."""
    encoder = TextEncoder(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            ids, ends = encoder.encode(batch.column("text"))
            data, rows = memoryview(ids.astype("<u4").tobytes()), []
            keys = zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), strict=True)
            for (doc_id, row), a, b in zip(keys, [0, *ends[:-1]], ends, strict=False):
                first = (b - a - 1) % capacity + 1
                cuts = [a, *range(a + first, b + 1, capacity)]
                rows += [(doc_id, row, i, x - a, y - x, zlib.crc32(data[4 * x:4 * y]))
                         for i, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "row", "piece", "start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
            .mapInArrow(cut, _PIECES))


def fewest_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound on the sequences that any packing of the pieces needs.

    For every threshold a dual-feasible function counts pieces too long to
    share with one of that length as whole sequences and ignores shorter ones.
    """
    n = np.bincount(lengths, minlength=capacity + 1)
    count, total = np.cumsum(n), np.cumsum(n * np.arange(capacity + 1))
    half = capacity // 2
    short = np.arange(half + 1)  # thresholds
    huge = count[capacity] - count[capacity - short]
    large = count[capacity - short] - count[half]
    room = large * capacity - (total[capacity - short] - total[half])
    below = np.where(short > 0, total[np.maximum(short - 1, 0)], 0)
    small = total[half] - below
    return int((huge + large + np.maximum(0, -(-(small - room) // capacity))).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; each goes where the least room is left."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int32)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n_sequences = 0  # bit r of rooms: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, place = capacity, n_sequences
            n_sequences += 1
        sequence[i], offset[i] = place, capacity - room
        if room > length:
            open_by_room[room - length].append(place)
            rooms |= 1 << (room - length)
    return sequence, offset


def _pack_partition(capacity: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        """Place the pieces; mark those that another round may place better."""
        pieces = pieces.sort_values(["row", "piece"], ignore_index=True)
        lengths = pieces["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, lengths)
        certified = len(filled) == fewest_sequences(lengths, capacity)
        # A certified partition gives up only its emptiest sequence.
        loose = filled < capacity
        if certified:
            loose &= np.arange(len(filled)) == filled.argmin()
        return pieces.assign(sequence=sequence, offset=offset, loose=loose[sequence])

    return pack


def pack_sequences(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                   partition_pieces: int = PIECES_PER_PARTITION) -> DataFrame:
    """Where each piece of each document stands in the training sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A null text is empty and still has its end id.  Rows that repeat an id are
    packed each; a null id stays null.
    """
    tables = WorkTables(documents.sparkSession, "packing")
    pieces = tables.save(cut_pieces(documents, vocabulary, capacity), "pieces")
    schema = f"{_PIECES}, partition long, sequence long, offset int, loose boolean"

    n_dealt = 0  # partitions of all rounds, numbered on so that no two sequences share an id

    def pack(pool: DataFrame, number: int) -> tuple[DataFrame, int]:
        """One round over the pool, and the sequences that it uses."""
        nonlocal n_dealt
        n_partitions = max(1, round(pool.count() / partition_pieces))
        dealt = pool.withColumn("partition", F.lit(n_dealt) + F.pmod(
            F.xxhash64(F.lit(number), "row", "piece"), F.lit(n_partitions)))
        n_dealt += n_partitions
        result = tables.save(
            dealt.groupBy("partition").applyInPandas(_pack_partition(capacity), schema)
            .withColumn("sequence_id", F.shiftleft("partition", 32) + F.col("sequence")), f"round-{number}")
        return result, result.where("offset = 0").count()

    (current, _), settled = pack(pieces, 0), []
    for number in count(1):
        loose = current.where("loose")
        used, total = loose.agg(F.count_if(F.col("offset") == 0), F.sum("length")).first()
        if used <= -(-(total or 0) // capacity):
            break  # no packing of these pieces could do with fewer
        repacked, needed = pack(loose.select(*pieces.columns), number)
        if needed >= used:
            break
        settled.append(current.where("not loose"))
        current = repacked
    for done in settled:
        current = current.unionByName(done)
    return current.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32",
                          "sequence_id", F.col("offset").cast("long"))
