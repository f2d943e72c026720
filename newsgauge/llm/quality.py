"""Quality scores from a generalised additive model with pairwise interactions.

Measures of a text are cut into bins.  Shallow trees are boosted in turn, one
feature (and later one pair of features) at a time, each on what the others
leave unexplained; their sum is one lookup table per feature or pair.  A score
adds up the table entries of a text's bins.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.support import training_rows

FOLDS, HELD_OUT_FOLD = 3, 1
# Labelled rows that the model is fitted on, at most.
MAX_TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6

FEATURES = ("words", "word_length", "distinct_words", "repeated_words", "upper_case", "digits",
            "marks", "exclamations", "bars", "lines", "distinct_lines", "short_lines", "non_ascii")
_SENTENCE_MARKS = ".,;:!?'\"()- \n\t|"


def text_measures(text: str | None) -> tuple[float, ...]:
    """The values of FEATURES for one text; shares are of words, characters or lines."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n_words, n_chars, n_lines = max(1, len(words)), max(1, len(text)), len(lines)
    data = text.encode("utf-8", "surrogatepass")
    ascii_part = data.translate(None, bytes(range(128, 256)))
    letters = len(ascii_part.translate(None, b"0123456789")) - len(
        ascii_part.translate(None, b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(ascii_part) - len(ascii_part.translate(None, b"0123456789"))
    alphanumeric = sum(map(len, ascii_part.translate(_NOT_WORD).split()))
    usual = sum(text.count(mark) for mark in _SENTENCE_MARKS)
    return (
        float(np.log1p(len(words))), sum(map(len, words)) / n_words, len(set(words)) / n_words,
        sum(map(str.__eq__, words, words[1:])) / n_words, letters / n_chars, digits / n_chars,
        (len(ascii_part) - alphanumeric - usual) / n_chars, text.count("!") / n_words,
        text.count("|") / n_words, float(np.log1p(n_lines)), len(set(lines)) / n_lines,
        sum(len(line) < 20 for line in lines) / n_lines, 1 - len(ascii_part) / max(1, len(data)),
    )


_NOT_WORD = bytes(b if chr(b).isalnum() and b < 128 else 32 for b in range(256))


def boosted_step(bins: np.ndarray, n_bins: int, residual: np.ndarray, hessian: np.ndarray,
                 leaves: int = 4, ridge: float = 1.0) -> np.ndarray:
    """One shallow tree on one binned feature, as a value per bin.

    Splits the range of bins where the gain is largest until it has ``leaves`` parts.
    """
    g = np.concatenate([[0], np.cumsum(np.bincount(bins, residual, n_bins))])
    h = np.concatenate([[0], np.cumsum(np.bincount(bins, hessian, n_bins))])
    parts = [(0, n_bins)]
    value = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + ridge)
    while len(parts) < leaves:
        splits = []
        for a, b in parts:
            at = np.arange(a + 1, b)
            if len(at):
                gain = value(a, at) + value(at, b) - value(a, b)
                splits.append((float(gain.max()), int(at[gain.argmax()]), (a, b)))
        if not splits or max(splits)[0] <= 1e-9:
            break
        _, cut, (a, b) = max(splits)
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    table = np.zeros(n_bins)
    for a, b in parts:
        table[a:b] = (g[b] - g[a]) / (h[b] - h[a] + ridge)
    return table


@dataclass
class QualityModel:
    """Bin edges, one lookup table per feature and one per pair of features."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, values[:, i], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[i], values[:, i], "right"),
                           np.searchsorted(self.pair_edges[j], values[:, j], "right")]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(values), -30, 30)))


def fit_quality(values: np.ndarray, labels: np.ndarray, rounds: int = 60, pair_rounds: int = 20,
                rate: float = 0.3, n_pairs: int = PAIRS) -> QualityModel:
    """Fit the lookup tables by cyclic boosting; the likeliest pairs are added last."""
    if len(labels) == 0:
        return QualityModel()
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = lambda n: [np.unique(np.quantile(v, np.linspace(0, 1, n + 1)[1:-1])) for v in values.T]
    model = QualityModel(float(np.log(share / (1 - share))), quantiles(BINS), [], quantiles(PAIR_BINS))
    binned = [np.searchsorted(e, v, "right") for e, v in zip(model.edges, values.T, strict=True)]
    coarse = [np.searchsorted(e, v, "right") for e, v in zip(model.pair_edges, values.T, strict=True)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(labels), model.intercept)

    def errors():
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, bins in enumerate(binned):
            step = rate * boosted_step(bins, len(model.tables[i]), *errors())
            model.tables[i] += step
            total += step[bins]
    sizes = [len(e) + 1 for e in model.pair_edges]
    cell = lambda i, j: coarse[i] * sizes[j] + coarse[j]

    def unexplained(pair):
        residual, hessian = errors()
        g = np.bincount(cell(*pair), residual, sizes[pair[0]] * sizes[pair[1]])
        return -float((g ** 2 / (np.bincount(cell(*pair), hessian, len(g)) + 1)).sum())

    for i, j in sorted(combinations(range(len(sizes)), 2), key=unexplained)[:n_pairs]:
        model.pairs[i, j] = np.zeros((sizes[i], sizes[j]))
    for _ in range(pair_rounds):
        for i, j in model.pairs:
            # A tree with one split on either feature: rows of bins first, then columns within.
            residual, hessian = errors()
            upper = boosted_step(coarse[i], sizes[i], residual, hessian, leaves=2)
            side = (upper != upper[0])[coarse[i]].astype(int)
            within = boosted_step(side * sizes[j] + coarse[j], 2 * sizes[j], residual, hessian)
            step = rate * within.reshape(2, -1)[(upper != upper[0]).astype(int)]
            model.pairs[i, j] += step
            total += step[coarse[i], coarse[j]]
    return model


def _measure_array(texts: pd.Series) -> np.ndarray:
    return np.array([text_measures(text) for text in texts], dtype=float).reshape(-1, len(FEATURES))


def train_quality(documents: DataFrame, labels: DataFrame,
                  max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit a model on at most ``max_rows`` labelled documents outside the held-out fold."""
    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_measure_array(texts)), dtype=object)

    rows = (training_rows(documents, labels, "quality", FOLDS, HELD_OUT_FOLD, max_rows)
            .select("doc_id", "label", measures("text").alias("m")).toPandas().sort_values("doc_id"))
    values = np.array(rows["m"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_quality(values, rows["label"].to_numpy(dtype=float))


def quality_column(model: QualityModel, text: str = "text"):
    """Quality of each text, from 0 to 1; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_measure_array(texts)), dtype="float64")

    return score(F.col(text))
