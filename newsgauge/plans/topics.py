"""The topics that articles are about, and how much engagement each draws."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from newsgauge.functions.text import DIGITS_ONLY_PATTERN
from newsgauge.operators.partitioning import spread_rows
from newsgauge.operators.text import words_of_texts
from newsgauge.plans.cleaning import INTERESTED, TOTAL
from newsgauge.sources.word_lists import StopWords

TOPICS = 12
# Words that tell topics apart stand in some articles, but not in most.
VOCABULARY = 20_000
LARGEST_SHARE, FEWEST_ARTICLES = 0.3, 5
# Added to an article's words per topic (over all topics) and to a topic's count of each word.
ARTICLE_PRIOR, WORD_PRIOR = 50.0, 0.1
# An article's shares settle within a few steps; articles are worked on in slices that fit a core's cache.
STEPS, SLICE = 5, 1_000


def article_topics(articles: DataFrame, stop: StopWords, topics: int = TOPICS, words_shown: int = 10,
                   passes: int = 40, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Each article's leading topic, and each topic's leading words.

    Returns ``news_id, topic`` and ``topic, words``; topics are numbered from 1.  A
    latent Dirichlet allocation is fitted to the words of headline, teaser and body.
    Articles without a word of the vocabulary have a null topic.
    """
    text = F.concat_ws(" ", "title", "description", "content").alias("text")
    rows = words_of_texts(spread_rows(articles.select("news_id", text)), "text", ["news_id"], stop)
    rows = rows.withColumn("words", F.array_distinct(F.filter("words", lambda word: ~word.rlike(DIGITS_ONLY_PATTERN))))
    rows = rows.checkpoint()
    counted = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, minDF=FEWEST_ARTICLES,
                              maxDF=LARGEST_SHARE, binary=True).fit(rows)
    # Equally frequent words come in any order; sorted, they start from the same weights in every run.
    vocabulary = sorted(counted.vocabulary)
    # The fit passes over the coded words many times.
    coded = rows.mapInArrow(_code(vocabulary), StructType([
        rows.schema["news_id"], StructField("words", ArrayType(IntegerType()))])).checkpoint()
    weights = fit_topics(coded, len(vocabulary), topics, passes, seed)
    found = coded.mapInArrow(_lead(weights), StructType([rows.schema["news_id"], StructField("topic", IntegerType())]))
    words = [(topic + 1, [vocabulary[i] for i in np.argsort(-weights[:, topic], kind="stable")[:words_shown]])
             for topic in range(topics)]
    return found, articles.sparkSession.createDataFrame(words, "topic int, words array<string>")


def fit_topics(coded: DataFrame, n_words: int, topics: int, passes: int, seed: int) -> np.ndarray:
    """The weight of each word in each topic, by expectation maximization.

    Each pass shares out every article's words among the topics, given the weights so
    far, and adds up the shares per word.  Only these sums, whose size doesn't depend
    on the number of articles, leave the tasks.
    """
    names = [f"topic_{i}" for i in range(topics)]
    schema = ", ".join(["word int", *[f"{name} double" for name in names]])
    weights = np.random.default_rng(seed).random((n_words, topics))
    for _ in range(passes):
        sums = (coded.select("words").mapInArrow(_share_out(weights, names), schema)
                .groupBy("word").agg(*[F.sum(name).alias(name) for name in names]).toArrow())
        counts = np.zeros((n_words, topics))
        counts[sums["word"].to_numpy()] = np.column_stack([sums[name].to_numpy() for name in names])
        weights = (counts + WORD_PRIOR) / (counts.sum(axis=0) + n_words * WORD_PRIOR)
    return weights


def _code(vocabulary: list[str]):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each article's words as places in the vocabulary, without the words that it lacks."""
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            words = batch.column("words")
            places = pc.index_in(words.flatten(), value_set=known)
            ends = np.concatenate([[0], np.cumsum(places.is_valid().to_numpy(zero_copy_only=False))])
            offsets = words.offsets.to_numpy()
            offsets = pa.array(ends[offsets - offsets[0]].astype(np.int32))
            yield pa.record_batch({"news_id": batch.column("news_id"),
                                   "words": pa.ListArray.from_arrays(offsets, places.drop_null())})

    return code


def _shares(words: pa.ListArray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of articles: those with words, their words per topic, all words and each word's share per topic."""
    prior = ARTICLE_PRIOR / weights.shape[1]
    for start in range(0, len(words), SLICE):
        some = words.slice(start, SLICE)
        lengths, codes = np.diff(some.offsets.to_numpy()), some.flatten().to_numpy()
        filled = np.flatnonzero(lengths)
        if not len(filled):
            continue
        lengths = lengths[filled]
        owner, starts = np.repeat(np.arange(len(filled)), lengths), np.cumsum(lengths) - lengths
        likely = weights[codes]
        per_topic = np.repeat(lengths[:, None] / weights.shape[1], weights.shape[1], axis=1)
        for _ in range(STEPS):
            shares = likely * (per_topic + prior)[owner]
            shares /= np.einsum("ij->i", shares)[:, None]
            per_topic = np.add.reduceat(shares, starts)
        yield start + filled, per_topic, codes, shares


def _share_out(weights: np.ndarray, names: list[str]):
    def share_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How much of each word's occurrences falls to each topic."""
        sums = np.zeros(weights.T.shape)
        for batch in batches:
            for _, _, codes, shares in _shares(batch.column("words"), weights):
                for topic, share in enumerate(shares.T):
                    sums[topic] += np.bincount(codes, share, len(weights))
        seen = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch({"word": pa.array(seen.astype(np.int32)), **dict(zip(names, sums[:, seen], strict=True))})

    return share_out


def _lead(weights: np.ndarray):
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The topic that most of an article's words fall to."""
        for batch in batches:
            topic = np.zeros(len(batch), np.int32)
            for filled, per_topic, _, _ in _shares(batch.column("words"), weights):
                topic[filled] = per_topic.argmax(axis=1) + 1
            yield pa.record_batch({"news_id": batch.column("news_id"), "topic": pa.array(topic, mask=topic == 0)})

    return lead


def topic_engagement(totals: DataFrame, article_topics: DataFrame, topic_words: DataFrame) -> DataFrame:
    """How much engagement each topic draws: one row per topic that articles have.

    ``interested`` is the share of articles that draw any engagement and ``average`` their
    mean total; articles whose counts are missing count in ``articles`` only.
    """
    return (totals.dropDuplicates(["news_id"]).join(article_topics, "news_id").groupBy("topic").agg(
                F.count("*").alias("articles"),
                F.avg((F.col(INTERESTED) == "Yes").cast("double")).alias("interested"), F.avg(TOTAL).alias("average"))
            .join(topic_words, "topic", "left").select("topic", "words", "articles", "interested", "average"))
