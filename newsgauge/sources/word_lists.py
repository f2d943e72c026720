"""Word lists: stop words and class lexicons as lookup tables for token joins.

Callers supply the lists (the feed's own vocabulary, licensed lexicons, ...).
A lookup table is normalised once -- lower-cased, trimmed, de-duplicated -- and
its size is counted so that the joins broadcast it only when the count proves
it small, and shuffle-join it otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.columns import trimmed
from newsgauge.sources.articles import read_table

# Largest lookup table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Largest stop list that is inlined into expressions as a hash set.
INLINE_ROW_LIMIT = 50_000


def normalized_words(df: DataFrame, word_col: str = "word") -> DataFrame:
    """Lower-case and trim a word column, dropping entries left empty."""
    word = F.lower(trimmed(word_col))
    return df.withColumn(word_col, word).where(F.col(word_col) != F.lit(""))


@dataclass
class LookupTable:
    """A de-duplicated word table with a counted size."""

    df: DataFrame
    rows: int
    broadcast_limit: int = BROADCAST_ROW_LIMIT

    @property
    def bounded(self) -> bool:
        return self.rows <= self.broadcast_limit

    def join_side(self) -> DataFrame:
        """The table as the build side of a join: broadcast only if small."""
        return F.broadcast(self.df) if self.bounded else self.df


@dataclass
class StopWords(LookupTable):
    """Stop words; small lists are also kept as a driver-side list."""

    inline: list[str] | None = None


def stop_word_table(stop_words: DataFrame, inline_limit: int = INLINE_ROW_LIMIT,
                    broadcast_limit: int = BROADCAST_ROW_LIMIT) -> StopWords:
    """Normalised, distinct stop words; whichever list a word came from."""
    df = normalized_words(stop_words.select("word")).distinct()
    # One pass reads a small list whole; only a larger one is counted apart.
    head = df.limit(inline_limit + 1).collect() if inline_limit > 0 else []
    if inline_limit > 0 and len(head) <= inline_limit:
        return StopWords(df=df, rows=len(head), broadcast_limit=broadcast_limit,
                         inline=sorted(r.word for r in head))
    return StopWords(df=df, rows=df.count(), broadcast_limit=broadcast_limit, inline=None)


def lexicon_table(lexicon: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> LookupTable:
    """Normalised, distinct ``(word, sentiment)`` rows of a class lexicon."""
    df = normalized_words(lexicon.select("word", "sentiment")).distinct()
    return LookupTable(df=df, rows=df.count(), broadcast_limit=broadcast_limit)


def lexicon_classes(lexicon: LookupTable, limit: int = 10_000) -> list[str]:
    """The distinct classes of a lexicon, sorted; their number must stay small."""
    classes = lexicon.df.select("sentiment").distinct().limit(limit + 1).collect()
    if len(classes) > limit:
        raise ValueError(f"a lexicon with more than {limit} classes cannot be pivoted")
    return sorted(r.sentiment for r in classes if r.sentiment is not None)


def normalize_word_lists(stop_words: DataFrame, emotion: DataFrame,
                         polarity: DataFrame) -> DataFrame:
    """All supplied lists as one lookup table ``(list, word, sentiment)``.

    ``list`` is ``stop``, ``emotion`` or ``polarity``.  Stop words carry no
    class, so a word in several stop lists appears once.
    """
    stop = normalized_words(stop_words.select("word")).select(
        F.lit("stop").alias("list"), "word", F.lit(None).cast("string").alias("sentiment"))
    emo = normalized_words(emotion.select("word", "sentiment")).select(
        F.lit("emotion").alias("list"), "word", "sentiment")
    pol = normalized_words(polarity.select("word", "sentiment")).select(
        F.lit("polarity").alias("list"), "word", "sentiment")
    return stop.unionByName(emo).unionByName(pol).distinct()


@dataclass
class WordLists:
    """The three lookup tables the text analyses use."""

    stop: StopWords
    emotion: LookupTable | None
    polarity: LookupTable | None


def read_word_lists(spark: SparkSession, data_dir: str, emotion: bool = True,
                    polarity: bool = True) -> WordLists:
    """Load and normalise the word lists stored beside the article feed."""
    stop = stop_word_table(read_table(spark, data_dir, "stop_words"))
    emo = lexicon_table(read_table(spark, data_dir, "emotion_lexicon")) if emotion else None
    pol = lexicon_table(read_table(spark, data_dir, "polarity_lexicon")) if polarity else None
    return WordLists(stop=stop, emotion=emo, polarity=pol)
