"""Suffix sorting with a difference cover, in array operations."""

from __future__ import annotations

import numpy as np


def _names(keys: np.ndarray) -> np.ndarray:
    """Rank of every row among the distinct rows, from 1."""
    order = np.lexsort(keys.T[::-1]) if keys.ndim > 1 else np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = ordered[1:] != ordered[:-1]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.concatenate([[1], 1 + np.cumsum(new.any(axis=1) if new.ndim > 1 else new)])
    return ranks


def _packed(columns: list[np.ndarray], top: int) -> np.ndarray:
    """Columns as one sortable number where they fit, else side by side."""
    if (top + 1) ** len(columns) < 2**62:
        packed = columns[0].astype(np.int64)
        for column in columns[1:]:
            packed = packed * (top + 1) + column
        return packed
    return np.column_stack(columns)


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix, from 1.  Symbols are positive.

    Triples at two of three positions are sorted and named; unless the names
    are already distinct, the same is done with the names.  The remaining
    suffixes follow from a symbol and the rank of the suffix after it, and all
    are merged by comparing them where both have a ranked suffix behind them.
    """
    n = len(text)
    if n == 0:
        return np.empty(0, np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    top = int(padded.max())
    starts = np.arange(n + 1)  # one more, so that names of the two halves never run together
    ones, twos = starts[starts % 3 == 1], starts[starts % 3 == 2]
    sample = np.concatenate([ones, twos])
    names = _names(_packed([padded[sample], padded[sample + 1], padded[sample + 2]], top)) if len(sample) else sample
    if len(names) and names.max() < len(names):
        # The halves are set apart by a symbol below all names.
        joined = np.concatenate([names[:len(ones)] + 1, [1], names[len(ones):] + 1])
        ranks = suffix_ranks(joined)
        names = np.concatenate([ranks[:len(ones)], ranks[len(ones) + 1:]])
    after = np.zeros(n + 4, np.int64)
    after[sample] = names
    bound = int(after.max())
    # Suffixes compare by one or two symbols and the name of a sampled suffix behind them.
    zeros = starts[:n][starts[:n] % 3 == 0]
    ranks = np.zeros(n, np.int64)
    sampled = sample[sample < n]
    in_sample = sampled[np.argsort(after[sampled], kind="stable")]
    zeros = zeros[np.argsort(_order_key(padded[zeros], after[zeros + 1], bound), kind="stable")]
    place = _merge_places(padded, after, in_sample, zeros, top, bound)
    merged = np.empty(n, np.int64)
    merged[place] = zeros
    rest = np.ones(n, bool)
    rest[place] = False
    merged[rest] = in_sample
    ranks[merged] = np.arange(1, n + 1)
    return ranks


def _order_key(symbols: np.ndarray, names: np.ndarray, bound: int) -> np.ndarray:
    return symbols * (bound + 1) + names


def _merge_places(padded: np.ndarray, after: np.ndarray, sampled: np.ndarray, zeros: np.ndarray,
                  top: int, bound: int) -> np.ndarray:
    """Places of the sorted ``zeros`` in the merged order."""
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    # Against a suffix at 1 mod 3: one symbol, then names at 1 and 2 mod 3.
    before_ones = np.searchsorted(_order_key(padded[ones], after[ones + 1], bound),
                                  _order_key(padded[zeros], after[zeros + 1], bound))
    # Against a suffix at 2 mod 3: two symbols, then names at 2 and 1 mod 3.
    # Two symbols and a name can exceed 64 bits, so the pairs of symbols are named first.
    both = np.concatenate([twos, zeros])
    keys = _order_key(_names(padded[both] * (top + 1) + padded[both + 1]), after[both + 2], bound)
    before_twos = np.searchsorted(keys[:len(twos)], keys[len(twos):])
    return np.arange(len(zeros)) + before_ones + before_twos
