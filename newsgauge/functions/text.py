"""Tokenizer and n-gram expressions that run inside the JVM.

A token is a maximal run of letters, marks, digits and underscores, which may
hold inner apostrophes (straight or curly) and inner dots: ``trump's``, ``3.5``
and ``u.s`` are single tokens, while surrounding punctuation is dropped.  Text
is lower-cased (Unicode) before matching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word pattern: letter/mark/digit/underscore runs joined by ' or ’ or '.'.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*"

# A token made only of the ASCII digits 0-9.
DIGITS_ONLY_PATTERN = r"^[0-9]+$"


def word_tokens(text: str | Column) -> Column:
    """Array of the lower-cased tokens of a text, in order; null for null text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(column), F.lit(TOKEN_PATTERN), 0)


def without_words(tokens: Column, words: Sequence[str]) -> Column:
    """The token array without the listed words, order and repeats kept.

    A literal list above a handful of entries becomes a hash-set membership
    test, so the cost per token does not grow with the list.
    """
    if not words:
        return tokens
    listed = list(words)
    return F.filter(tokens, lambda t: ~t.isin(listed))


def ngram_structs(tokens: Column, n: int = 2, keep_empty: bool = True) -> Column:
    """Array of ``struct(position, ngram)`` for the n-grams of a token array.

    ``position`` is the 1-based index of the n-gram's first token.  An array
    with fewer than ``n`` tokens gives one struct of nulls when ``keep_empty``
    (so short texts still count as one missing n-gram), otherwise none.
    """
    size = F.size(tokens)
    grams = F.transform(
        F.sequence(F.lit(1), size - n + 1),
        lambda i: F.struct(i.cast("int").alias("position"),
                           F.array_join(F.slice(tokens, i, n), " ").alias("ngram")))
    empty_struct = F.struct(F.lit(None).cast("int").alias("position"),
                            F.lit(None).cast("string").alias("ngram"))
    if keep_empty:
        short = F.array(empty_struct)
    else:
        short = F.array_remove(F.array(empty_struct), empty_struct)
    return F.when(tokens.isNull(), F.lit(None)).when(size < n, short).otherwise(grams)
