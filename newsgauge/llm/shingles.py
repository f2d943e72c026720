"""Sets of word shingles as sorted 64-bit hashes, computed for whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from newsgauge.llm.minimal_hash import mixed

SHINGLE_WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words_per_shingle: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in a row, sorted within each text, and their counts.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text with fewer words has one shingle, one without words has none.
    """
    texts = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), "")))
    words = pc.ascii_split_whitespace(texts)
    offsets = np.asarray(words.offsets) - words.offsets[0].as_py()
    distinct = pc.dictionary_encode(words.flatten())
    hashes = np.array([xxhash.xxh3_64_intdigest(word.as_buffer()) for word in distinct.dictionary], dtype=np.uint64)
    hashes = hashes[np.asarray(distinct.indices)] if len(hashes) else hashes
    windows = max(0, len(hashes) - words_per_shingle + 1)
    rolled = np.zeros(windows, dtype=np.uint64)
    for i in range(words_per_shingle):
        rolled = rolled * _FACTOR + hashes[i:i + windows]
    rolled = mixed(rolled)
    sets, empty = [], np.asarray(pc.equal(texts, ""))
    for a, b, nothing in zip(offsets[:-1], offsets[1:], empty, strict=True):
        if nothing:
            sets.append(rolled[:0])
        elif b - a >= words_per_shingle:
            sets.append(np.unique(rolled[a:b - words_per_shingle + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())], dtype=np.uint64))
    return np.concatenate([*sets, rolled[:0]]), np.array([len(one) for one in sets], dtype=np.int64)


def common_shingles(a: bytes, b: bytes) -> int:
    """Size of the intersection of two sets given as packed sorted hashes."""
    return len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))


def set_digests(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Two 64-bit halves of a digest of each set; zero for empty ones."""
    digests = np.zeros((2, len(sizes)), dtype=np.uint64)
    filled = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[filled]
    if len(starts):
        scrambled = mixed(hashes)
        digests[0, filled] = np.add.reduceat(scrambled, starts)
        digests[1, filled] = np.bitwise_xor.reduceat(scrambled * (mixed(np.ones(1, np.uint64)) | np.uint64(1)), starts)
    return digests


def packed_sets(words_per_shingle: int = SHINGLE_WORDS):
    """Turns batches of ``doc_id, text`` into ``id, shingles``, sets of sorted hashes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                hashes, sizes = shingle_sets(part.column("text"), words_per_shingle)
                ends = np.cumsum(sizes)
                yield pa.record_batch({"id": part.column("doc_id"), "shingles": pa.array(
                    [hashes[b - n:b].tobytes() for b, n in zip(ends, sizes, strict=True)], pa.binary())})

    return pack
