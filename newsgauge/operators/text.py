"""Token tables: words and n-grams of a text column, and word-list joins.

Tokenizing is a generator inside the scan's task.  Joins against the word
lists broadcast a list only when its counted size allows it, and shuffle-join
it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.text import ngram_structs, without_words, word_tokens
from newsgauge.sources.word_lists import LookupTable, StopWords


def tokenize_words(df: DataFrame, text_col: str, keep: Sequence[str],
                   word_col: str = "word", position_col: str = "position") -> DataFrame:
    """One row per token of ``text_col``: the kept columns, position, word.

    ``position`` is the token's 1-based index in its text.  Texts that are
    null or hold no token give no row.
    """
    return (df.select(*keep, F.posexplode(word_tokens(text_col)).alias("_pos", word_col))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias(position_col), word_col))


def tokenize_without_stop_words(df: DataFrame, text_col: str, keep: Sequence[str],
                                stop: StopWords, word_col: str = "word",
                                position_col: str = "position") -> DataFrame:
    """:func:`tokenize_words` minus stop words; positions stay those in the text.

    A small stop list is applied to the token array before it is exploded,
    as a hash-set test, so stop words never become rows; a list too large to
    inline is joined after exploding.
    """
    if stop.inline is None:
        return remove_stop_words(tokenize_words(df, text_col, keep, word_col, position_col),
                                 stop, word_col).select(*keep, position_col, word_col)
    listed = list(stop.inline)
    numbered = F.transform(word_tokens(text_col), lambda w, i: F.struct(
        (i + 1).cast("int").alias(position_col), w.alias(word_col)))
    kept = F.filter(numbered, lambda t: ~t[word_col].isin(listed)) if listed else numbered
    return df.select(*keep, F.inline(kept))


def remove_stop_words(tokens: DataFrame, stop: LookupTable, word_col: str = "word") -> DataFrame:
    """Drop token rows whose word is a stop word; other rows keep their order."""
    side = stop.join_side()
    if word_col != "word":
        side = side.withColumnRenamed("word", word_col)
    return tokens.join(side, word_col, "left_anti")


def tag_with_lexicon(tokens: DataFrame, lexicon: LookupTable, word_col: str = "word") -> DataFrame:
    """Tag tokens with every class the lexicon gives their word.

    A word with k classes yields k rows; words the lexicon lacks vanish.
    """
    side = lexicon.join_side()
    if word_col != "word":
        side = side.withColumnRenamed("word", word_col)
    return tokens.join(side, word_col, "inner")


def tokenize_ngrams(df: DataFrame, text_col: str, keep: Sequence[str],
                    stop: StopWords | None = None, n: int = 2, keep_empty: bool = True,
                    ngram_col: str = "ngram", position_col: str = "position") -> DataFrame:
    """One row per n-gram of ``text_col``, formed after stop words are removed.

    N-grams may span a removed word.  A text with fewer than ``n`` remaining
    tokens gives one row with a null n-gram and position when ``keep_empty``.
    Null texts give no row.

    A small stop list is applied inside the token array as a hash-set test,
    so the whole operator runs in the scan's tasks.  A stop list too large to
    inline is joined instead, and the surviving tokens are regrouped per text.
    """
    keep = list(keep)
    base = words_of_texts(df, text_col, keep, stop, "_tokens")
    return (base.select(*keep, F.explode(ngram_structs(F.col("_tokens"), n, keep_empty)).alias("_g"))
            .select(*keep, F.col("_g.position").alias(position_col),
                    F.col("_g.ngram").alias(ngram_col)))


def words_of_texts(df: DataFrame, text_col: str, keep: Sequence[str],
                   stop: StopWords | None = None, words_col: str = "words") -> DataFrame:
    """Each non-null text's words in order, as an array, without stop words."""
    if stop is not None and stop.inline is None:
        return _tokens_after_join(df, text_col, list(keep), stop).withColumnRenamed("_tokens", words_col)
    words = word_tokens(text_col)
    if stop is not None:
        words = without_words(words, stop.inline)
    return df.where(F.col(text_col).isNotNull()).select(*keep, words.alias(words_col))


def _tokens_after_join(df: DataFrame, text_col: str, keep: list[str],
                       stop: StopWords) -> DataFrame:
    rows = df.where(F.col(text_col).isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    exploded = rows.select("_row", *keep, F.posexplode_outer(word_tokens(text_col)).alias("_pos", "word"))
    flagged = exploded.join(stop.join_side().withColumn("_stop", F.lit(True)), "word", "left")
    kept = F.when(F.col("word").isNotNull() & F.col("_stop").isNull(), F.struct("_pos", "word"))
    regrouped = flagged.groupBy("_row", *keep).agg(F.sort_array(F.collect_list(kept)).alias("_s"))
    return regrouped.select(*keep, F.transform("_s", lambda s: s["word"]).alias("_tokens"))
