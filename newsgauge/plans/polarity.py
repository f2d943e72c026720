"""Polarity of article texts: dominant positive and negative words, and
per-article positive-minus-negative scores with their extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.operators.quantiles import box_stats
from newsgauge.operators.ranking import top_n_with_ties
from newsgauge.operators.statistics import welch_t_test
from newsgauge.operators.text import remove_stop_words, tag_with_lexicon, tokenize_words
from newsgauge.plans.cleaning import INTERESTED
from newsgauge.plans.cleaning import CLEAN_ARTICLES_SQL
from newsgauge.plans.emotion import TEXT_TOKENS_SQL, text_tokens
from newsgauge.plans.engagement import box_stats_sql
from newsgauge.plans.title_terms import POLARITY_SQL
from newsgauge.sources.word_lists import LookupTable, StopWords

POSITIVE = "positive"
NEGATIVE = "negative"


def polarity_hits(texts: DataFrame, stop: StopWords, polarity: LookupTable) -> DataFrame:
    """One row per non-stop token and polarity class of its word."""
    return tag_with_lexicon(text_tokens(texts, stop), polarity)


def top_sentiment_words(hits: DataFrame, n: int = 20) -> DataFrame:
    """Per polarity class, the ``n`` most frequent words, ties kept."""
    counts = hits.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_n_with_ties(counts, n, "n", partition_by=["sentiment"], rank_col="level_rank")


def article_polarity(hits: DataFrame) -> DataFrame:
    """Per matched article: negative and positive hits and ``diff`` between them."""
    scores = hits.groupBy("news_id", "source_name", "top_article", INTERESTED).agg(
        F.count_if(F.col("sentiment") == NEGATIVE).alias(NEGATIVE),
        F.count_if(F.col("sentiment") == POSITIVE).alias(POSITIVE))
    return scores.select("news_id", NEGATIVE, POSITIVE,
                         (F.col(POSITIVE) - F.col(NEGATIVE)).alias("diff"),
                         "source_name", "top_article", INTERESTED)


def polarity_box_by_source(polarity: DataFrame) -> DataFrame:
    """Box statistics of article polarity per publisher."""
    return box_stats(polarity, ["source_name"], "diff").select(
        "source_name", "n", "lower", "q1", "median", "q3", "upper", "n_outliers")


def polarity_range(polarity: DataFrame) -> DataFrame:
    """One row: the lowest and highest article polarity."""
    return polarity.agg(F.min("diff").alias("min_diff"), F.max("diff").alias("max_diff"))


def extreme_polarity_articles(polarity: DataFrame, clean: DataFrame) -> DataFrame:
    """Articles at the lowest or highest polarity with publisher and URL."""
    bounds = polarity.agg(F.struct(F.min("diff").alias("low"),
                                   F.max("diff").alias("high"))).scalar()
    tagged = F.array(F.when(F.col("diff") == bounds["low"], F.lit("min")),
                     F.when(F.col("diff") == bounds["high"], F.lit("max")))
    extremes = (polarity.select("news_id", "source_name", F.explode(tagged).alias("extreme"))
                .where(F.col("extreme").isNotNull()))
    # Only the few extreme ids look up their URL; copies of a record agree.
    urls = (clean.select("news_id", "url")
            .join(extremes.select("news_id").distinct(), "news_id", "left_semi")
            .groupBy("news_id").agg(F.first("url").alias("url")))
    return extremes.join(urls, "news_id", "left").select("extreme", "news_id", "source_name", "url")


def explain_polarity(polarity: DataFrame, texts: DataFrame, stop: StopWords,
                     lexicon: LookupTable) -> DataFrame:
    """The polarity hits behind the lowest-id article at the minimum polarity."""
    # One article's text needs no spreading over tasks.
    text = texts.where(F.col("news_id") == lowest_article(polarity))
    tokens = remove_stop_words(tokenize_words(text, "text", ["news_id"]), stop)
    return tag_with_lexicon(tokens, lexicon).select("news_id", "word", "sentiment")


def lowest_article(polarity: DataFrame):
    """Scalar subquery: the smallest news_id among articles at the minimum polarity."""
    return polarity.agg(F.min(F.struct("diff", "news_id"))).scalar()["news_id"]


def polarity_t_test_by_top(polarity: DataFrame, conf: float = 0.99) -> DataFrame:
    """Welch test of article polarity, top minus other articles."""
    return welch_t_test(polarity, "top_article", "Yes", "No", ["diff"], conf=conf)


def polarity_by_interest_t_test(polarity: DataFrame, conf: float = 0.99) -> DataFrame:
    """Welch test of article polarity, interested minus other articles."""
    return welch_t_test(polarity, INTERESTED, "Yes", "No", ["diff"], conf=conf)


def top_words_per_sentiment_per_source(hits: DataFrame, n: int = 20) -> DataFrame:
    """Per publisher and polarity class, the ``n`` most frequent words, ties kept."""
    keys = ["source_name", "sentiment"]
    counts = hits.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
    return top_n_with_ties(counts, n, "n", partition_by=keys, rank_col="level_rank")


# --- SQL statements of the same results, for DuckDB over the raw tables ------

POLARITY_HITS_SQL = f"""
SELECT t.*, p.sentiment FROM ({TEXT_TOKENS_SQL}) t JOIN ({POLARITY_SQL}) p ON t.word = p.word
"""

TOP_SENTIMENT_WORDS_SQL = f"""
SELECT sentiment, word, n, CAST(r AS INTEGER) AS level_rank FROM (
  SELECT sentiment, word, count(*) AS n,
         rank() OVER (PARTITION BY sentiment ORDER BY count(*) DESC) AS r
  FROM ({POLARITY_HITS_SQL}) GROUP BY sentiment, word)
WHERE r <= 20
"""

ARTICLE_POLARITY_SQL = f"""
SELECT news_id, negative, positive, positive - negative AS diff, source_name, top_article,
       interested
FROM (SELECT news_id, source_name, top_article, interested,
             count(*) FILTER (WHERE sentiment = 'negative') AS negative,
             count(*) FILTER (WHERE sentiment = 'positive') AS positive
      FROM ({POLARITY_HITS_SQL}) GROUP BY ALL)
"""

POLARITY_RANGE_SQL = f"""
SELECT min(diff) AS min_diff, max(diff) AS max_diff FROM ({ARTICLE_POLARITY_SQL})
"""

POLARITY_BOX_BY_SOURCE_SQL = box_stats_sql(
    f"SELECT source_name, diff AS x FROM ({ARTICLE_POLARITY_SQL})", "source_name")

EXTREME_POLARITY_ARTICLES_SQL = f"""
WITH p AS ({ARTICLE_POLARITY_SQL}),
e AS (SELECT 'min' AS extreme, news_id, source_name FROM p WHERE diff = (SELECT min(diff) FROM p)
      UNION ALL
      SELECT 'max', news_id, source_name FROM p WHERE diff = (SELECT max(diff) FROM p)),
u AS (SELECT DISTINCT news_id, url FROM ({CLEAN_ARTICLES_SQL}))
SELECT e.extreme, e.news_id, e.source_name, u.url FROM e LEFT JOIN u USING (news_id)
"""

EXPLAIN_POLARITY_SQL = f"""
WITH p AS ({ARTICLE_POLARITY_SQL})
SELECT news_id, word, sentiment FROM ({POLARITY_HITS_SQL})
WHERE news_id = (SELECT min(news_id) FROM p WHERE diff = (SELECT min(diff) FROM p))
"""
