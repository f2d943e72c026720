"""Further reading: the articles closest in wording to each article."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.functions.text import DIGITS_ONLY_PATTERN
from newsgauge.operators.partitioning import spread_rows
from newsgauge.operators.text import tokenize_without_stop_words
from newsgauge.sources.word_lists import StopWords

# An article is compared with those that share one of its weightiest words, in blocks of bounded size.
LEADING_WORDS = 24
BLOCK_ARTICLES = 500
# Small blocks are handed to a task together, about this many rows at a time.
TASK_ROWS = 5000
# Columns of a block's weight matrix that are multiplied at a time.
MATRIX_COLUMNS = 4096


def word_weights(articles: DataFrame, stop: StopWords) -> DataFrame:
    """``news_id, words, weights``: each article's words, by number, and their weights, largest first.

    A word weighs its occurrences times the log of how rare it is among articles;
    weights are scaled to length 1, so the product of two articles is their cosine.
    Words of a single article count in its length but are left out of the lists.
    """
    text = F.concat_ws(" ", "title", "description", "content").alias("text")
    words = tokenize_without_stop_words(spread_rows(articles.select("news_id", text)), "text", ["news_id"], stop)
    counts = (words.where(~F.col("word").rlike(DIGITS_ONLY_PATTERN)).groupBy("news_id", "word")
              .agg(F.count("*").alias("n")).checkpoint())
    # Saved, so that a word keeps its number when a task runs again.
    spread = (counts.groupBy("word").agg(F.count("*").alias("articles"))
              .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    everything = articles.select("news_id").distinct().count()
    weighed = counts.join(spread, "word").withColumn("weight", F.col("n") * F.ln(F.lit(float(everything)) / F.col("articles")))
    shared = F.when((F.col("articles") > 1) & (F.col("weight") > 0), F.struct("weight", "number"))
    return (weighed.groupBy("news_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
                                           F.sort_array(F.collect_list(shared), asc=False).alias("shared"))
            .where(F.size("shared") > 0)
            .select("news_id", F.col("shared.number").alias("words"),
                    F.transform("shared.weight", lambda weight: weight / F.col("length")).alias("weights")))


def _similarities(words: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """The cosine of each pair of articles; 0 for an article and itself."""
    rows = np.repeat(np.arange(len(words)), [*map(len, words)])
    _, columns = np.unique(np.concatenate(words), return_inverse=True)
    values = np.concatenate(weights)
    width = columns.max() + 1
    found = np.zeros((len(words), len(words)))
    for start in range(0, width, MATRIX_COLUMNS):
        inside = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        part = np.zeros((len(words), min(MATRIX_COLUMNS, width - start)))
        part[rows[inside], columns[inside] - start] = values[inside]
        found += part @ part.T
    np.fill_diagonal(found, 0)
    return found


def _closest(k: int):
    def closest(blocks: pd.DataFrame) -> pd.DataFrame:
        """The closest articles within each block for each of its articles."""
        ids, words, weights = (blocks[name].to_numpy() for name in ("news_id", "words", "weights"))
        pairs = []
        for rows in blocks.groupby(["word", "block"]).indices.values():
            if len(rows) > 1:
                similarity = _similarities([*words[rows]], [*weights[rows]])
                best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
                pairs.append((np.repeat(ids[rows], best.shape[1]), ids[rows][best.ravel()],
                              np.take_along_axis(similarity, best, axis=1).ravel()))
        if not pairs:
            return pd.DataFrame({"news_id": [], "related_id": [], "similarity": []})
        found = pd.DataFrame(dict(zip(("news_id", "related_id", "similarity"), map(np.concatenate, zip(*pairs)))))
        return found[found["similarity"] > 0]

    return closest


def related_articles(weights: DataFrame, k: int = 5, leading_words: int = LEADING_WORDS,
                     block_articles: int = BLOCK_ARTICLES) -> DataFrame:
    """Up to ``k`` other articles for each article: ``news_id, related_id, similarity``.

    Articles meet in the blocks of their weightiest words.  A word that leads in more
    articles than a block holds has several blocks, between which its articles are dealt at random, so
    the work grows with the feed and not with its square; a close article may then be
    replaced by one nearly as close.  Similarities are exact.  Articles without a shared
    word have no rows.
    """
    leading = weights.select("news_id", F.explode(F.slice("words", 1, leading_words)).alias("word"))
    blocks = leading.groupBy("word").agg(F.count("*").alias("articles")).where("articles > 1").select(
        "word", "articles", F.ceil(F.col("articles") / block_articles).alias("blocks"))
    tasks = F.ceil(blocks.agg(F.sum("articles")).scalar() / TASK_ROWS)
    dealt = leading.join(blocks, "word").select(
        "news_id", "word", F.pmod(F.xxhash64("news_id", "word"), "blocks").alias("block"))
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("word", "block"), tasks))
    pairs = dealt.join(weights, "news_id").groupBy("task").applyInPandas(
        _closest(k), "news_id long, related_id long, similarity double")
    rank = F.row_number().over(Window.partitionBy("news_id").orderBy(F.desc("similarity"), "related_id"))
    return (pairs.groupBy("news_id", "related_id").agg(F.max("similarity").alias("similarity"))
            .withColumn("rank", rank).where(F.col("rank") <= k).drop("rank"))
