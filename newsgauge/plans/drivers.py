"""Which traits of an article go with more engagement when the others are held equal."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.distributions import t_critical
from newsgauge.operators.text import remove_stop_words, tokenize_words
from newsgauge.plans.cleaning import TOTAL
from newsgauge.plans.emotion import spread_texts
from newsgauge.sources.word_lists import LookupTable, StopWords

# Below these, a direction of the standardised terms has no variance, and a term no part in it.
NO_VARIANCE, NO_PART = 1e-10, 1e-8
EFFECT_SCHEMA = "term string, coefficient double, standard_error double, df long"


def article_traits(totals: DataFrame, stop: StopWords, emotion: LookupTable, classes: Sequence[str]) -> DataFrame:
    """One row per article with an emotional word: ``news_id, source_name, top, words``, hits per class and total.

    ``hits`` holds the counts in the order of ``classes``; ``words`` counts all body
    words but stop words.  An article counts once however often it is recorded.
    """
    keep = ["news_id", "source_name", "top_article", TOTAL]
    bodies = spread_texts(totals.select(*keep, "content")).dropna(subset=["top_article", TOTAL, "content"])
    words = remove_stop_words(tokenize_words(
        bodies.withColumn("record", F.monotonically_increasing_id()), "content", ["record", *keep]), stop)
    by_word = LookupTable(emotion.df.groupBy("word").agg(F.collect_set("sentiment").alias("sentiments")),
                          emotion.rows, emotion.broadcast_limit)
    # A record's words lie in one task, which counts them before anything is shuffled.
    counted = words.join(by_word.join_side(), "word", "left").groupBy("record", *keep).agg(
        F.count("*").alias("words"),
        F.array(*[F.count_if(F.array_contains("sentiments", name)) for name in classes]).alias("hits"))
    return (counted.where(F.exists("hits", lambda n: n > 0)).dropDuplicates(["news_id"])
            .select("news_id", "source_name", (F.col("top_article") == "Yes").cast("int").alias("top"), "words", "hits", TOTAL))


def effects_within_groups(rows: DataFrame, group: str, outcome: str, terms: dict[str, str],
                          conf: float = 0.99) -> DataFrame:
    """Least squares of ``outcome`` on the terms, with an intercept for each group.

    ``terms`` maps each term's name to its column.  One row per term: ``term,
    coefficient, standard_error, ci_low, ci_high``.  All are null for a term whose
    effect can't be told from the others', and all but the coefficient when no
    degree of freedom is left.  Products of deviations from the group means are
    summed by Spark; only their totals, one per pair of terms, are solved here.
    """
    columns = [*terms.values(), outcome]
    pairs = [*combinations_with_replacement(range(len(columns)), 2)]
    products = [(F.covar_pop(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")) * F.count("*")).alias(f"p{k}")
                for k, (i, j) in enumerate(pairs)]
    sums = rows.groupBy(group).agg(F.count("*").alias("n"), *products).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), *[F.coalesce(F.sum(f"p{k}"), F.lit(0.0)) for k in range(len(pairs))]).first()
    both = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums[2:], strict=True):
        both[i, j] = both[j, i] = value
    inner, outer = both[:-1, :-1], both[:-1, -1]
    scale = np.sqrt(np.where(np.diag(inner) > 0, np.diag(inner), 1.0))
    values, directions = np.linalg.eigh(inner / np.outer(scale, scale))
    varied = values > NO_VARIANCE
    known = (directions[:, ~varied] ** 2).sum(axis=1) < NO_PART
    inverse = (directions[:, varied] / values[varied]) @ directions[:, varied].T / np.outer(scale, scale)
    found = inverse @ outer
    df = int(sums[0] - sums[1] - varied.sum())
    left = max(both[-1, -1] - found @ outer, 0.0)
    errors = np.sqrt(np.diag(inverse).clip(0) * left / df) if df > 0 else [None] * len(found)
    effects = [(term, float(found[i]), None if errors[i] is None else float(errors[i]), df) if known[i]
               else (term, None, None, None) for i, term in enumerate(terms)]
    margin = t_critical(F.col("df"), conf) * F.col("standard_error")
    return rows.sparkSession.createDataFrame(effects, EFFECT_SCHEMA).select(
        "term", "coefficient", "standard_error", (F.col("coefficient") - margin).alias("ci_low"),
        (F.col("coefficient") + margin).alias("ci_high"))


def engagement_drivers(traits: DataFrame, classes: Sequence[str]) -> DataFrame:
    """How log10(1 + total engagement) moves with the top flag, the length and each class of emotional words.

    Each publisher has its own level, so publishers' audiences don't count as effects.
    """
    hits = [F.col("hits")[i].alias(f"hits_{i}") for i in range(len(classes))]
    rows = traits.select("source_name", "top", "words", *hits, F.log10(F.col(TOTAL) + 1.0).alias("engagement"))
    terms = {"top": "top", "words": "words"} | {name: f"hits_{i}" for i, name in enumerate(classes)}
    return effects_within_groups(rows, "source_name", "engagement", terms)
