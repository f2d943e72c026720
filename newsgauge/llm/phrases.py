"""Phrases whose words stand together more often than chance, by set-oriented mining.

A relation of occurrences lists, in text order, where each frequent word stands.
Joining it with itself at adjacent positions gives the occurrences of two-word
phrases; these are grouped and counted over all texts, and a semi-join with the
frequent groups leaves the relation that the next length is built from.

Positions are kept as sorted arrays, one row per stretch of text, so the join at
adjacent positions is a shift of the array within a task.  Only the distinct groups
of a stretch are dealt to other tasks for counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.llm.support import WorkTables

MIN_COUNT = 100
LONGEST = 5
PER_LANGUAGE = 2_000
# Text of one stretch in bytes, and groups that one task counts, about.
STRETCH_BYTES = 6_000_000
TASK_GROUPS = 4_000_000

_BREAKS = b".,;:!?\n\x0b\x0c\r"
# Lower-cases A-Z, makes every break a line feed and every tab a space.
_FOLDED = bytes(10 if b in _BREAKS else 32 if b == 9 else b for b in range(256)).lower()

# codes: for each position, the item that starts there, as an index into items; -1 for none.
_STRETCHES = "stretch long, lang string, n_words long, codes binary, items binary, words array<binary>"
_GROUPS = "part int, stretch long, places binary, lefts binary, rights binary, counts binary"
# A row with a stretch tells it the items of its places, and by firsts which of them no earlier
# stretch has; one without lists the items.
_FREQUENT = "stretch long, places binary, items binary, firsts binary, lefts binary, rights binary, counts binary"


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpacked(data: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word codes of all texts of a language, stretch by stretch, with a break after each piece."""
    number = TaskContext.get().partitionId() << 32
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def finished(lang: str) -> pa.RecordBatch:
        nonlocal number
        number += 1
        text = b"\n".join(held.pop(lang)).translate(_FOLDED).replace(b"\n", b" \n ")
        del sizes[lang]
        words = pa.array([word for word in text.split(b" ") if word], pa.large_binary()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        # The most frequent words get the smallest codes, which compress best.
        codes = np.asarray(words.indices)
        counts = np.bincount(codes, minlength=len(distinct))
        if b"\n" in distinct:
            counts[distinct.index(b"\n")] = -1
        order = np.argsort(-counts, kind="stable")
        n_words = int(counts[counts > 0].sum())
        if len(order) and counts[order[-1]] < 0:
            order = order[:-1]
        new = np.full(len(distinct), -1, np.int32)
        new[order] = np.arange(len(order), dtype=np.int32)
        return pa.RecordBatch.from_pylist([{
            "stretch": number, "lang": lang, "n_words": n_words, "codes": _packed(new[codes]), "items": b"",
            "words": [distinct[i] for i in order]}], schema)

    schema = pa.schema([("stretch", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()),
                        ("codes", pa.binary()), ("items", pa.binary()), ("words", pa.list_(pa.binary()))])
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
            held.setdefault(lang, []).append(text.as_py() or b"")
            sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
            if sizes[lang] >= STRETCH_BYTES:
                yield finished(lang)
    for lang in list(held):
        yield finished(lang)


def _word_groups(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a stretch's words, in two halves, and how often each occurs."""
    lang = row["lang"].encode() + b"\n"
    keys = np.frombuffer(b"".join(xxhash.xxh3_128_digest(lang + word) for word in row["words"]), np.int64)
    codes = _unpacked(row["codes"], np.int32)
    return keys[::2], keys[1::2], np.bincount(codes[codes >= 0], minlength=len(row["words"]))


def _neighbours(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where an item is followed by another, and both codes as one number."""
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    return at, codes[at].astype(np.int64) << 32 | codes[at + 1]


def _phrase_groups(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of items at adjacent positions of a stretch, and how often each occurs."""
    items = _unpacked(row["items"])
    pairs, counts = np.unique(_neighbours(_unpacked(row["codes"], np.int32))[1], return_counts=True)
    return items[pairs >> 32], items[pairs & 0xFFFFFFFF], counts


def _deal(groups_of: Callable, parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The groups of each stretch, dealt by key to the tasks that add them up."""
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                lefts, rights, counts = groups_of(row)
                part = ((lefts * 31 + rights).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                found, starts = np.unique(part[order], return_index=True)
                for number, places in zip(found.tolist(), np.split(order, starts[1:]), strict=True) if len(found) else ():
                    yield pa.RecordBatch.from_pylist([{
                        "part": number, "stretch": row["stretch"], "places": _packed(places.astype(np.int32)),
                        "lefts": _packed(lefts[places]), "rights": _packed(rights[places]),
                        "counts": _packed(counts[places].astype(np.int32))}], schema)

    schema = pa.schema([("part", pa.int32()), ("stretch", pa.int64()), *[
        (name, pa.binary()) for name in ("places", "lefts", "rights", "counts")]])
    return deal


def _count(min_count: int, length: int):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """The groups that are frequent over all stretches; each stretch learns which of its own are."""
        lefts, rights = (np.concatenate([_unpacked(data) for data in rows[side]]) for side in ("lefts", "rights"))
        counts, places = ([_unpacked(data, np.int32) for data in rows[name]] for name in ("counts", "places"))
        owner = np.repeat(np.arange(len(rows)), [len(one) for one in places])
        counts, places = np.concatenate(counts).astype(np.int64), np.concatenate(places)
        order = np.lexsort((owner, rights, lefts))
        first = np.ones(len(order), bool)
        first[1:] = (np.diff(lefts[order]) != 0) | (np.diff(rights[order]) != 0)
        totals = np.add.reduceat(counts[order], np.flatnonzero(first))
        frequent = totals >= min_count
        # Items are numbered within the length's and the task's own range.
        items = (length << 58) + (int(rows["part"].iloc[0]) << 32) + np.cumsum(frequent) - 1
        group = np.cumsum(first) - 1
        heads = order[first][frequent]
        found = [(None, None, _packed(items[frequent]), None, _packed(lefts[heads]), _packed(rights[heads]),
                  _packed(totals[frequent]))]
        kept = frequent[group]
        order, group, first = order[kept], group[kept], first[kept]
        by_owner = np.argsort(owner[order], kind="stable")
        order, group, first = order[by_owner], group[by_owner], first[by_owner]
        owners, starts = np.unique(owner[order], return_index=True)
        for i, a, b in zip(owners, starts, [*starts[1:], len(order)], strict=False):
            found.append((rows["stretch"].iloc[i], _packed(places[order[a:b]]), _packed(items[group[a:b]]),
                          _packed(first[a:b]), None, None, None))
        found = pd.DataFrame(found, columns=[column.split()[0] for column in _FREQUENT.split(", ")])
        return found.astype({"stretch": "Int64"})

    return count


def _keep_frequent(of_words: bool):
    def keep(stretches: pd.DataFrame, frequent: pd.DataFrame) -> pd.DataFrame:
        """A stretch with the occurrences of frequent groups only, each under its item.

        Of its words, those that an earlier stretch spells are null.
        """
        row = stretches.iloc[0].to_dict()
        places = np.concatenate([np.empty(0, np.int32), *[_unpacked(data, np.int32) for data in frequent["places"]]])
        items = np.concatenate([np.empty(0, np.int64), *[_unpacked(data) for data in frequent["items"]]])
        firsts = np.concatenate([np.empty(0, bool), *[_unpacked(data, bool) for data in frequent["firsts"]]])
        order = np.argsort(places)
        places, items, firsts = places[order], items[order], firsts[order]
        codes = _unpacked(row["codes"], np.int32)
        if of_words:
            at, groups = np.arange(len(codes)), codes
        else:
            at, pairs = _neighbours(codes)
            groups = np.unique(pairs, return_inverse=True)[1]
        new = np.full(int(max(groups.max(initial=-1), places.max(initial=-1))) + 2, -1, np.int32)
        new[places] = np.arange(len(places), dtype=np.int32)
        codes = np.full(len(codes), -1, np.int32)
        codes[at] = new[groups]
        words = [row["words"][i] if first else None for i, first in zip(places, firsts, strict=True)] if of_words else None
        return pd.DataFrame([row | {"codes": _packed(codes), "items": _packed(items), "words": words}])

    return keep


def _rows_of(frequent: DataFrame) -> DataFrame:
    """``item, left, right, n`` of every frequent group."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.record_batch({name: pa.array(_unpacked(row[source])) for name, source in (
                    ("item", "items"), ("left", "lefts"), ("right", "rights"), ("n", "counts"))})

    return frequent.where("stretch is null").mapInArrow(unpack, "item long, left long, right long, n long")


def _words_of(occurrences: DataFrame) -> DataFrame:
    """``item, lang, word`` of every frequent word, from the one stretch that spells it."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = pa.array(row["words"], pa.binary())
                items = pa.array(_unpacked(row["items"])).filter(words.is_valid())
                yield pa.record_batch({
                    "item": items, "lang": pa.array([row["lang"]] * len(items), pa.string()), "word": words.drop_null()})

    words = occurrences.mapInArrow(unpack, "item long, lang string, word binary")
    return words.withColumn("word", F.col("word").cast("string"))


def _joined(items: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Phrases made of two overlapping shorter ones, with the counts of all their first and last parts."""
    sides = [shorter.select(*[F.col(column).alias(f"{side}_{column}") for column in shorter.columns], F.col("item").alias(side))
             for side in ("left", "right")]
    within = F.array_union("left_within", "right_within")
    if length > 2:
        within = F.array_union(within, F.array("left", "right"))
    return items.join(sides[0], "left").join(sides[1], "right").select(
        "item", F.col("left_lang").alias("lang"), "n",
        F.array_append("left_words", F.element_at("right_words", -1)).alias("words"),
        F.array_append("left_firsts", F.col("n")).alias("firsts"),
        F.array_append("right_lasts", F.col("n")).alias("lasts"), within.alias("within"))


def _weakest_cut(length: int) -> Column:
    """The cut with the lowest score, and of equal ones the earliest; decimals hold the products."""
    whole = lambda column, digits=19: column.cast(f"decimal({digits},0)")
    cuts = []
    for k in range(1, length):
        left, right = F.col("firsts")[k - 1], F.col("lasts")[length - k - 1]
        above = whole(1000 * F.col("n")) * whole(F.col("total"), 18)
        cuts.append(F.struct(F.call_function("div", above, whole(left, 18) * whole(right, 18)).alias("score"),
                             F.lit(k).alias("cut"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts)) if len(cuts) > 1 else cuts[0]


def mine_phrases(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST,
                 absorbed_percent: int = 100) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of phrases of 2 to ``longest`` words.

    Texts are compared with A-Z in lower case and cut into pieces at ``.,;:!?`` and
    line breaks; no phrase spans two pieces.  ``a`` counts all occurrences, overlaps
    included, and is at least ``min_count``; ``n`` counts the language's words.  A
    phrase is scored at its weakest cut, whose parts occur ``l`` and ``r`` times:
    floor(1000 a n / (l r)).  Phrases inside a longer one that occurs at least
    ``absorbed_percent`` per cent as often are left out.

    The parts of a frequent phrase are frequent too, so ``longest`` must be 2 at least.
    Documents without a language count as ``und``.  A null or empty text has no words;
    rows that repeat an id count each.  A text is read in one task, however long.
    """
    tables = WorkTables(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = tables.save(texts.mapInArrow(_stretches, _STRETCHES), "words")
    totals = tables.save(found.groupBy("lang").agg(F.sum("n_words").alias("total")), "totals")
    parts = ceil((totals.agg(F.sum("total")).first()[0] or 0) / TASK_GROUPS) or 1
    phrases: list[DataFrame] = []
    for length in range(1, longest + 1):
        of_words = length == 1
        groups = found.mapInArrow(_deal(_word_groups if of_words else _phrase_groups, parts), _GROUPS)
        frequent = tables.save(
            groups.groupBy("part").applyInPandas(_count(min_count, length), _FREQUENT), f"frequent-{length}")
        if length < longest:
            found = tables.save(
                found.groupBy("stretch").cogroup(frequent.where("stretch is not null").groupBy("stretch"))
                .applyInPandas(_keep_frequent(of_words), _STRETCHES), f"occurrences-{length}")
            tables.drop("words" if of_words else f"occurrences-{length - 1}")
        if of_words:
            one = _rows_of(frequent).join(_words_of(found), "item").select(
                "item", "lang", "n", F.array("word").alias("words"), F.array("n").alias("firsts"),
                F.array("n").alias("lasts"), F.array().cast("array<bigint>").alias("within"))
        else:
            one = _joined(_rows_of(frequent), phrases[-1], length)
        phrases.append(tables.save(one, f"phrases-{length}"))
        tables.drop(f"frequent-{length}")
    around = reduce(DataFrame.unionByName, phrases[1:]).select(
        F.explode("within").alias("item"), F.col("n").alias("around")).groupBy("item").agg(F.max("around").alias("around"))
    scored = [one.join(totals, "lang").withColumn("weakest", _weakest_cut(length))
              for length, one in enumerate(phrases[1:], 2)]
    return (reduce(DataFrame.unionByName, scored).join(around, "item", "left")
            .where(f"around is null or 100 * around < {absorbed_percent} * n")
            .select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "weakest.l", "weakest.r",
                    F.col("total").alias("n"), "weakest.score"))


def leading_phrases(phrases: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The phrases of each language with the highest scores, ranked from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
