"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digit substitutions
replaced, everything else that is no letter turned into spaces.  Lexicon terms
match at the start of a word, those of fewer than four letters only as whole words.  Matches inside an exception phrase don't count.
The matched weight, plain and normalised by length, gives the score.

Terms and weights are learned from labelled documents.  Copies of a text repeat
its words in the same surroundings, so a term's support is the number of
different surroundings in which toxic documents use it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.support import free_name, training_rows

FOLDS, HELD_OUT_FOLD = 5, 0
# Labelled rows that the lexicon is learned from, at most.
MAX_TRAINING_ROWS = 20_000
MIN_SURROUNDINGS = 4
# A term must be this many times as frequent in toxic documents as in others.
MIN_RATIO = 30.0
PREFIX_LENGTHS = (4, 5, 6)
# Harmless phrases that hold a word which is an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "idiot proof")

# Cyrillic and Greek letters that look like Latin ones, then digits and signs that stand for letters.
_LOOKALIKES = dict(zip("аеорсухіѕјԁоνοαρ", "aeopcyxisjdovoap", strict=True))
_SUBSTITUTES = dict(zip("0134578@$", "oieastbas", strict=True))
_FOLD = {i: " " for i in range(128) if not chr(i).isalpha()}
_FOLD |= {ord(a): b for a, b in (_LOOKALIKES | _SUBSTITUTES).items()}


def folded(text: str | None) -> str:
    """The text as terms are matched against it, with a leading and a trailing space."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass
class ToxicityModel:
    """Term weights, exception phrases and the three coefficients of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    coefficients: tuple[float, float, float] = (-3.0, 4.0, 0.5)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            found = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                found.add_word(f" {term}", (len(term), weight))
            for phrase in self.exceptions:
                found.add_word(text := f" {' '.join(folded(phrase).split())} ", (len(text) - 2, None))
            if len(found):
                found.make_automaton()
            self._automaton = found
        return self._automaton

    def measures(self, text: str | None) -> tuple[float, float]:
        """Matched weight on a log scale, and the same per thousand characters."""
        text = folded(text)
        automaton = self.automaton()
        words: dict[int, float] = {}  # weight of the strongest term by the word's start
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(text) if len(automaton) else ():
            if weight is None:
                excused.append((end - length, end))
            else:
                start = end - length + 1
                words[start] = max(weight, words.get(start, 0.0))
        for first, last in excused:
            for start in [s for s in words if first <= s < last]:
                del words[start]
        total = sum(words.values())
        return math.log1p(total), math.log1p(1000 * total / len(text))

    def score(self, text: str | None) -> float:
        plain, dense = self.measures(text)
        base, by_plain, by_dense = self.coefficients
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, base + by_plain * plain + by_dense * dense))))


def _terms_of(word: str) -> set[str]:
    """The terms that a word supports: itself and its beginnings.

    A short word stands for itself only, so its term ends with a space.
    """
    if len(word) < min(PREFIX_LENGTHS):
        return {f"{word} "}
    return {word, *(word[:n] for n in PREFIX_LENGTHS if len(word) > n)}


def _count_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each term of toxic documents with a hash for the words before and after it."""
    for batch in batches:
        seen = set()
        for text in batch["text"]:
            words = ["", *folded(text).split(), ""]
            for before, word, after in zip(words, words[1:], words[2:], strict=False):
                seen.update((term, f"{before} {after}") for term in _terms_of(word))
        yield pd.DataFrame(sorted(seen), columns=["term", "around"])


def learn_lexicon(rows: DataFrame, min_surroundings: int = MIN_SURROUNDINGS,
                  min_ratio: float = MIN_RATIO) -> dict[str, float]:
    """Weights of the terms that mark toxic documents, from ``text, label`` rows.

    A term's weight is the log of how much more often it occurs in toxic
    documents than in others.  A longer term is left out if its beginning already
    says as much.
    """
    sizes = {row["label"]: row["n"] for row in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}
    supported = (rows.where("label = 1").select("text")
                 .mapInPandas(_count_surroundings, "term string, around string").distinct()
                 .groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= min_surroundings))
    # The rows are bounded, and so are their terms.
    candidates = frozenset(row["term"] for row in supported.select("term").collect())

    def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found = set()
                for word in set(folded(text).split()):
                    found |= _terms_of(word) & candidates
                counts.update((term, label) for term in found)
        yield pd.DataFrame([(t, y, n) for (t, y), n in counts.items()], columns=["term", "label", "n"])

    counts: dict[str, list[int]] = {}
    for term, label, n in (rows.select("text", "label")
                           .mapInPandas(count_documents, "term string, label int, n long")
                           .groupBy("term", "label").agg(F.sum("n")).collect()):
        counts.setdefault(term, [0, 0])[label] = n
    weights: dict[str, float] = {}
    for term in sorted(counts, key=len):
        clean, toxic = counts[term]
        weight = math.log((toxic + 0.1) / sizes[1]) - math.log((clean + 0.1) / sizes[0])
        shorter = max((weights.get(term[:n], 0.0) for n in PREFIX_LENGTHS if n < len(term)), default=0.0)
        if weight >= math.log(min_ratio) and weight > 1.5 * shorter:
            weights[term] = weight
    return weights


def _fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression with an intercept by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge * len(x) / 100] * features.shape[1]])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (labels - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def train_toxicity(documents: DataFrame, labels: DataFrame,
                   max_rows: int = MAX_TRAINING_ROWS,
                   exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn a model from at most ``max_rows`` labelled documents outside the held-out fold.

    Without labels of both kinds the lexicon is empty and every score is the
    same small value.
    """
    rows = training_rows(documents, labels, "toxic", FOLDS, HELD_OUT_FOLD, max_rows)
    model = ToxicityModel(learn_lexicon(rows), exceptions)
    if not model.weights:
        return model

    @F.pandas_udf("plain double, dense double")
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.measures(text) for text in texts], columns=["plain", "dense"])

    measured = rows.select("label", measures("text").alias("m")).select("label", "m.*").toPandas()
    fitted = _fit_logistic(measured[["plain", "dense"]].to_numpy(), measured["label"].to_numpy())
    model.coefficients = tuple(float(value) for value in fitted)
    return model


def toxicity_column(model: ToxicityModel, text: str = "text"):
    """Score of each text, from 0 to 1; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(one) for one in texts], dtype="float64")

    return score(F.col(text))


def remove_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, all columns kept, that score below ``threshold``."""
    model = train_toxicity(documents, labels)
    column = free_name(documents, "toxicity")
    return (documents.withColumn(column, toxicity_column(model)).where(F.col(column) < threshold)
            .select(*[F.col(f"`{name}`") for name in documents.columns]))
