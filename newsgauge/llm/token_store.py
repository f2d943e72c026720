"""Token ids in compact files that give quick access to single documents.

A store is a folder with two Parquet tables.  ``blocks`` holds documents in
ascending order of id: each document's ids are compressed on their own with a
shared Zstandard dictionary, and a block keeps the frames in a row with their
offsets, so one document is read by one seek.  ``dictionary`` holds the
dictionary; every block names it by its hash, so a mix-up is noticed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsgauge.llm.support import WorkTables
from newsgauge.llm.tokens import TextEncoder, slices

# Documents that the dictionary is trained on, and its size in bytes, at most.
TRAINING_DOCUMENTS = 400
DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 4_000_000
_LEVEL = 3

_FRAMES = "doc_id long, n_tokens long, frame binary"
_BLOCKS = ("part int, block int, start long, dictionary string, doc_ids array<long>, "
           "sizes array<long>, offsets array<long>, frames binary")


def id_type(encoder: TextEncoder) -> str:
    """The narrowest little-endian type that holds every id of the vocabulary."""
    return "<u2" if encoder.n_ids() <= 1 << 16 else "<u4"


def _ids_by_document(encoder: TextEncoder, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in slices(batch):
        ids, ends = encoder.encode(part.column("text"))
        yield from (ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True))


def train_dictionary(documents: DataFrame, encoder: TextEncoder, kind: str,
                     n_documents: int = TRAINING_DOCUMENTS) -> bytes:
    """A dictionary for the id arrays of the ``n_documents`` rows with the smallest hash.

    Empty if the sample is too small to train on; frames are then compressed
    without a dictionary.
    """
    sample = (documents.where("text is not null").select("doc_id", "text")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_documents).select("text"))

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"ids": pa.array(
                [ids.astype(kind).tobytes() for ids in _ids_by_document(encoder, batch)], pa.binary())})

    samples = [bytes(row["ids"]) for row in sample.mapInArrow(serialize, "ids binary").collect()]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_tokens(documents: DataFrame, path: str, vocabulary: str) -> None:
    """Encode every text and write the store at ``path``, which must not exist.

    A null text is empty and has just the end id.  A null id sorts first;
    rows that repeat an id follow each other.
    """
    spark = documents.sparkSession
    encoder = TextEncoder(vocabulary)
    kind = id_type(encoder)
    dictionary = train_dictionary(documents, encoder, kind)
    name = hashlib.sha256(dictionary).hexdigest()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=_dictionary(dictionary))
        for batch in batches:
            sizes, frames = [], []
            for ids in _ids_by_document(encoder, batch):
                sizes.append(len(ids))
                frames.append(compressor.compress(ids.astype(kind).tobytes()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()),
                                   "frame": pa.array(frames, pa.binary())})

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                            ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                            ("sizes", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                            ("frames", pa.binary())])
        held: list[tuple] = []
        size = 0

        def finished():
            ids, sizes, frames = zip(*held, strict=True)
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (
                part, block, start, name, ids, sizes, offsets, b"".join(frames)), strict=True))], schema)

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                held.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES:
                    yield finished()
                    start += sum(row[1] for row in held)
                    held, size, block = [], 0, block + 1
        if held:
            yield finished()

    tables = WorkTables(spark, "token-frames")
    frames = tables.save(documents.select(F.col("doc_id").cast("long"), "text")
                         .mapInArrow(compress, _FRAMES), "frames")
    (frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame")
     .mapInArrow(assemble, _BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    tables.drop("frames")
    spark.createDataFrame([(name, bytearray(dictionary), kind)], "name string, content binary, id_type string").write.parquet(
        f"{path}/dictionary")


def _read(spark: SparkSession, path: str, columns: str, present) -> DataFrame:
    """What ``present`` makes of each document's ids, with ``doc_id`` and ``start``."""
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    contents = {row["name"]: (bytes(row["content"]), row["id_type"])
                for row in spark.read.parquet(f"{path}/dictionary").collect()}
    # One row per file part: the ids in all parts before it.
    parts = (blocks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {name: zstandard.ZstdDecompressor(dict_data=_dictionary(data))
                   for name, (data, _) in contents.items()}
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                starts = np.cumsum([row["before"] + row["start"], *row["sizes"]])[:-1]
                data, cuts = memoryview(row["frames"]), row["offsets"]
                reader, kind = readers[row["dictionary"]], contents[row["dictionary"]][1]
                ids = (np.frombuffer(reader.decompress(data[a:b]), kind) for a, b in zip(cuts, cuts[1:], strict=False))
                yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()),
                                       "start": pa.array(starts, pa.int64()), **present(ids)})

    return blocks.join(F.broadcast(parts), "part").mapInArrow(decode, f"doc_id long, start long, {columns}")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in a store.

    ``start`` counts the ids of all documents before this one.
    """
    def as_lists(ids: Iterator[np.ndarray]) -> dict[str, pa.Array]:
        ids = [one.astype(np.int32) for one in ids]
        return {"ids": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()),
                                                pa.array(np.concatenate(ids)))}

    return _read(spark, path, "ids array<int>", as_lists)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: crc32 of the ids as 32-bit little-endian integers."""
    def summarized(ids: Iterator[np.ndarray]) -> dict[str, pa.Array]:
        sizes, sums = zip(*((len(one), zlib.crc32(one.astype("<u4").tobytes())) for one in ids), strict=True)
        return {"n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}

    return _read(spark, path, "n_tokens long, ids_crc32 long", summarized)
