"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

The alphabet of the search is words, not characters.  A table of shifts, keyed
by blocks of two words, tells how far the search may jump because no window can
end earlier; at a shift of 0 the block selects a bucket of windows, and comparing
the words themselves confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.support import WorkTables, free_name

WINDOW_WORDS = 13
# Benchmark text that one search table may hold; a larger benchmark is searched in blocks.
# A table takes about 120 bytes a character, in each worker.
BLOCK_CHARS = 2_000_000

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters a-z and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber search for word windows that all have the same length."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]]):
        self.length = len(next(iter(windows)))
        self.block = min(2, self.length)
        self.longest_shift = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, self.length + 1):
                key = window[end - self.block:end]
                self.shifts[key] = min(self.shifts.get(key, self.longest_shift), self.length - end)
            self.buckets[window[-self.block:]][window] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and item ids of every window that occurs in ``words``."""
        end, block, length = self.length, self.block, self.length
        shifts, longest = self.shifts, self.longest_shift
        while end <= len(words):
            key = tuple(words[end - block:end])
            shift = shifts.get(key, longest)
            if shift:
                end += shift
                continue
            items = self.buckets[key].get(tuple(words[end - length:end]))
            if items is not None:
                yield end - length, items
            end += 1


def build_searches(items: Iterable[tuple[str | None, str | None]],
                   window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    """One search per window length; items shorter than a window are one window."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            found = by_length[length][tuple(words[start:start + length])]
            if item_id is not None:
                found.add(item_id)
    return [WindowSearch(dict(windows)) for windows in by_length.values()]


def _search_column(searches: list[WindowSearch]):
    @F.pandas_udf("n_words long, positions array<int>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            hit: set[int] = set()
            items: set[str] = set()
            for one in searches:
                for start, ids in one.occurrences(words):
                    hit.update(range(start, start + one.length))
                    items |= ids
            rows.append((len(words), sorted(hit), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "positions", "items"])

    return search


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, column: str,
                        window_words: int = WINDOW_WORDS,
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add a struct column: ``n_words``, hit word ``positions`` and ``items`` found.

    A document word is hit if any occurrence of a benchmark window covers it.
    A null text has no words; an item without words is never found; an item
    without an id marks words but is not listed; repeated items count once.
    A benchmark of more than ``block_chars`` characters is searched block by
    block, each block's result being written before the next block is loaded.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // block_chars) + 1
    tables = WorkTables(documents.sparkSession, "benchmark-hits") if blocks > 1 else None
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    result = documents
    for block in range(blocks):
        items = [(row[0], row[1]) for row in benchmark.where(block_of == block)
                 .select(F.col("item_id").cast("string"), "text").collect()]
        found = _search_column(build_searches(items, window_words))(F.col("text"))
        if block == 0:
            result = result.withColumn(column, found)
        else:
            more = free_name(result, "more_hits")
            result = result.withColumn(more, found).withColumn(column, F.struct(
                F.col(column)["n_words"].alias("n_words"),
                F.array_union(F.col(column)["positions"], F.col(more)["positions"]).alias("positions"),
                F.array_union(F.col(column)["items"], F.col(more)["items"]).alias("items"),
            )).drop(more)
        if tables:
            result = tables.save(result, f"block-{block}")
    return result


def is_contaminated(hits):
    """True if at least one word in twenty, and at least one word, is hit."""
    n_hit = F.size(hits["positions"])
    return (n_hit > 0) & (20 * n_hit >= hits["n_words"])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words hit, the items found and the verdict."""
    hits = F.col("hits")
    found = with_benchmark_hits(documents.select("doc_id", "text"), benchmark, "hits")
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"),
        F.size(hits["positions"]).cast("long").alias("n_hit"),
        F.sort_array(hits["items"]).alias("item_ids"),
        is_contaminated(hits).alias("contaminated"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, without the contaminated ones."""
    column = free_name(documents, "benchmark_hits")
    found = with_benchmark_hits(documents, benchmark, column)
    return found.where(~is_contaminated(F.col(column))).select(
        *[F.col(f"`{name}`") for name in documents.columns])
