"""The words that set a publisher's texts apart from those of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.functions.text import DIGITS_ONLY_PATTERN
from newsgauge.operators.quantiles import saved_counts
from newsgauge.operators.ranking import top_n_with_ties
from newsgauge.operators.text import tokenize_without_stop_words
from newsgauge.plans.emotion import TEXT_TOKENS_SQL, spread_texts
from newsgauge.sources.word_lists import StopWords


def distinctive_words_per_source(texts: DataFrame, stop: StopWords, n: int = 20) -> DataFrame:
    """Per publisher, the ``n`` words most over-used against all other publishers, ties kept.

    ``score`` is the log-likelihood ratio of the word's two frequencies: ``n``
    occurrences here and ``n_other`` elsewhere, among all words there.  Stop words
    and numbers are no words.  An article counts once however often it is
    recorded.  Without texts of a second publisher there are no rows.
    """
    once = texts.select("news_id", "source_name", "text").dropDuplicates(["news_id"])
    words = tokenize_without_stop_words(spread_texts(once), "text", ["source_name"], stop)
    counts = saved_counts(words.where(~F.col("word").rlike(DIGITS_ONLY_PATTERN))
                          .groupBy("source_name", "word").agg(F.count("*").alias("n")))
    sizes = counts.groupBy("source_name").agg(F.sum("n").alias("size"))
    everything = counts.agg(F.sum("n")).scalar()
    # A word has one row per publisher, so its window stays small.
    both = (counts.withColumn("n_other", F.sum("n").over(Window.partitionBy("word")) - F.col("n"))
            .join(sizes, "source_name").withColumn("size_other", everything - F.col("size")))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    over_used = both.where((F.col("size_other") > 0) & (exact("n", "size_other") > exact("n_other", "size")))
    share = (F.col("n") + F.col("n_other")) / (F.col("size") + F.col("size_other"))
    term = lambda count, size: F.col(count) * F.ln(F.col(count) / (F.col(size) * share))
    score = 2 * (term("n", "size") + F.when(F.col("n_other") > 0, term("n_other", "size_other")).otherwise(0.0))
    return top_n_with_ties(over_used.select("source_name", "word", "n", "n_other", score.alias("score")),
                           n, "score", ["source_name"], "level_rank")


# The same result, for DuckDB over the raw tables.
DISTINCTIVE_WORDS_PER_SOURCE_SQL = f"""
WITH c AS (SELECT source_name, word, count(DISTINCT (news_id, position)) AS n FROM ({TEXT_TOKENS_SQL})
           WHERE NOT regexp_matches(word, '^[0-9]+$') GROUP BY ALL),
b AS (SELECT source_name, word, n, CAST(sum(n) OVER (PARTITION BY word) - n AS BIGINT) AS n_other,
             sum(n) OVER (PARTITION BY source_name) AS t, sum(n) OVER () - t AS t_other FROM c),
s AS (SELECT *, (n + n_other) / (t + t_other) AS p,
             2 * (n * ln(n / (t * p)) + CASE WHEN n_other > 0 THEN n_other * ln(n_other / (t_other * p)) ELSE 0 END) AS score
      FROM b WHERE t_other > 0 AND n * t_other > n_other * t)
SELECT source_name, word, n, n_other, score,
       CAST(rank() OVER (PARTITION BY source_name ORDER BY score DESC) AS INTEGER) AS level_rank
FROM s QUALIFY level_rank <= 20
"""
