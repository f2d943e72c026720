"""Headline terms: which words and two-word phrases lead in engaged articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.functions.columns import not_in_keep_null
from newsgauge.functions.text import DIGITS_ONLY_PATTERN, without_words, word_tokens
from newsgauge.operators.ranking import top_n_with_ties
from newsgauge.operators.text import (remove_stop_words, tag_with_lexicon, tokenize_ngrams,
                                      tokenize_without_stop_words, tokenize_words)
from newsgauge.plans.cleaning import CLEAN_ARTICLES_SQL, INTERESTED, TOTALS_SQL
from newsgauge.schema import PUBLISHER_PHRASES
from newsgauge.sources.word_lists import LookupTable, StopWords


# Words that the sketch of leading headline words tracks, at most.
TRACKED_WORDS = 1_000_000
# Words that it lists, at most.
LISTED_WORDS = 10_000


def title_words(articles: DataFrame) -> DataFrame:
    """One row per headline token: ``news_id, source_name, position, word``."""
    return tokenize_words(articles.where(F.col("title").isNotNull()), "title",
                          ["news_id", "source_name"])


def title_words_without_stop(articles: DataFrame, stop: StopWords) -> DataFrame:
    """Headline tokens that are not stop words: ``news_id, position, word``."""
    return tokenize_without_stop_words(articles.where(F.col("title").isNotNull()), "title",
                                       ["news_id"], stop)


def title_emotion_tags(articles: DataFrame, stop: StopWords, emotion: LookupTable) -> DataFrame:
    """Non-stop headline tokens tagged with each of their emotion classes."""
    return tag_with_lexicon(title_words_without_stop(articles, stop), emotion).select(
        "news_id", "position", "word", "sentiment")


def title_bigrams(articles: DataFrame, stop: StopWords) -> DataFrame:
    """Headline bigrams after stop-word removal: ``news_id, position, ngram``."""
    return tokenize_ngrams(articles.where(F.col("title").isNotNull()), "title", ["news_id"], stop)


def _interested_titles(totals: DataFrame) -> DataFrame:
    return totals.where((F.col(INTERESTED) == "Yes") & F.col("title").isNotNull())


def title_word_counts(totals: DataFrame, stop: StopWords) -> DataFrame:
    """Occurrences of each non-stop, non-numeric word in interested headlines."""
    tokens = tokenize_without_stop_words(_interested_titles(totals), "title", [], stop)
    tokens = tokens.where(~F.col("word").rlike(DIGITS_ONLY_PATTERN))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_title_words(totals: DataFrame, stop: StopWords, n: int = 200) -> DataFrame:
    """The ``n`` most frequent headline words of interested articles, ties kept."""
    return top_n_with_ties(title_word_counts(totals, stop), n, "n")


def interested_bigrams(totals: DataFrame, stop: StopWords, keep: Sequence[str] = (),
                       drop_phrases: Sequence[str] = PUBLISHER_PHRASES) -> DataFrame:
    """Bigrams of interested headlines minus publisher phrases; nulls stay."""
    grams = tokenize_ngrams(_interested_titles(totals), "title", list(keep), stop)
    return grams.where(not_in_keep_null("ngram", drop_phrases))


def top_title_bigrams(totals: DataFrame, stop: StopWords, n: int = 50,
                      drop_phrases: Sequence[str] = PUBLISHER_PHRASES) -> DataFrame:
    """The ``n`` most frequent headline bigrams of interested articles, ties kept.

    A headline with fewer than two remaining words counts as one null bigram.
    """
    counts = interested_bigrams(totals, stop, (), drop_phrases).groupBy("ngram").agg(
        F.count(F.lit(1)).alias("n"))
    return top_n_with_ties(counts, n, "n")


def bigram_counts(totals: DataFrame, stop: StopWords,
                  drop_phrases: Sequence[str] = PUBLISHER_PHRASES) -> DataFrame:
    """Every bigram of interested headlines with its count (no cut)."""
    return interested_bigrams(totals, stop, (), drop_phrases).groupBy("ngram").agg(
        F.count(F.lit(1)).alias("n"))


def top_bigrams_per_source(totals: DataFrame, stop: StopWords, n: int = 10,
                           drop_phrases: Sequence[str] = PUBLISHER_PHRASES) -> DataFrame:
    """Per publisher, the ``n`` most frequent interested-headline bigrams."""
    counts = interested_bigrams(totals, stop, ["source_name"], drop_phrases) \
        .groupBy("source_name", "ngram").agg(F.count(F.lit(1)).alias("n"))
    return top_n_with_ties(counts, n, "n", partition_by=["source_name"], rank_col="rank")


def _words_and_title(titles: DataFrame, keep: Sequence[str], stop: StopWords) -> DataFrame:
    """Each title's distinct words, and one null word that stands for the title itself.

    Stop words and numbers are left out.  Counting null words counts titles,
    so a report needs no second pass for its totals.
    """
    words = F.array_distinct(without_words(word_tokens("title"), stop.inline or []))
    rows = titles.select(*keep, F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word"))
    rows = rows.where(F.col("word").isNull() | ~F.col("word").rlike(DIGITS_ONLY_PATTERN))
    return rows if stop.inline is not None else remove_stop_words(rows, stop)


def title_word_engagement(totals: DataFrame, stop: StopWords) -> DataFrame:
    """Whether articles with a headline word draw engagement more often than those without.

    One row per word: ``articles`` holding it, the share of these that are
    interested, the share of all others, and the z score of the difference
    under a common share.  An article counts once however often it is recorded.
    ``share_without`` is null for a word that every headline holds, and ``z``
    also when all articles, or none, are interested.
    """
    titles = (totals.where(F.col("title").isNotNull() & F.col(INTERESTED).isNotNull())
              .select("news_id", "title", (F.col(INTERESTED) == "Yes").cast("long").alias("yes"))
              .dropDuplicates(["news_id"]))
    counts = _words_and_title(titles, ["yes"], stop).groupBy("word").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("yes").alias("yes"))
    overall = titles.agg(F.struct(F.count(F.lit(1)).alias("articles"), F.sum("yes").alias("yes"))).scalar()
    others = overall["articles"] - F.col("articles")
    share = overall["yes"] / overall["articles"]
    spread = F.sqrt(share * (1 - share) * (1 / F.col("articles") + F.try_divide(F.lit(1), others)))
    return (counts.where(F.col("word").isNotNull())
            .select("word", "articles", (F.col("yes") / F.col("articles")).alias("share_with"),
                    F.try_divide(overall["yes"] - F.col("yes"), others).alias("share_without"),
                    spread.alias("_spread"))
            .select("word", "articles", "share_with", "share_without",
                    F.try_divide(F.col("share_with") - F.col("share_without"), "_spread").alias("z")))


def utc_monday(timestamp: str):
    """The Monday of a timestamp's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(timestamp) / 86400)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday


def rising_title_words(clean: DataFrame, stop: StopWords, n: int = 20) -> DataFrame:
    """The ``n`` headline words of each week whose share of titles rose most, ties kept.

    A week is compared with the one before it and left out if either has no
    titles.  Weeks run from Monday to Sunday in UTC.  An article counts once
    however often it is recorded.
    """
    titles = (clean.where(F.col("title").isNotNull() & F.col("published_at").isNotNull())
              .select("news_id", "title", utc_monday("published_at").alias("week"))
              .dropDuplicates(["news_id"]))
    counts = _words_and_title(titles, ["week"], stop).groupBy("week", "word").agg(F.count(F.lit(1)).alias("n"))
    # Every count also stands beside the next week's.
    none = F.lit(0).cast("long")
    both = counts.select("word", F.inline(F.array(
        F.struct(F.col("week"), F.col("n").alias("articles"), none.alias("before")),
        F.struct(F.date_add("week", 7).alias("week"), none.alias("articles"), F.col("n").alias("before")))))
    both = both.groupBy("week", "word").agg(F.sum("articles").alias("articles"), F.sum("before").alias("before"))
    # Null words count titles; a few rows of weeks are joined to all words.
    weeks = both.where(F.col("word").isNull()).select(
        "week", F.col("articles").alias("titles"), F.col("before").alias("titles_before"))
    both = both.join(weeks, "week")
    # Within a week all rises have the same denominator, so whole numbers rank them exactly.
    gain = F.col("articles") * F.col("titles_before") - F.col("before") * F.col("titles")
    rising = both.where(F.col("word").isNotNull() & (F.col("titles") > 0) & (F.col("titles_before") > 0)) \
        .withColumn("gain", gain).where("gain > 0")
    share, previous = F.col("articles") / F.col("titles"), F.col("before") / F.col("titles_before")
    return top_n_with_ties(rising, n, "gain", partition_by=["week"], rank_col="rank").select(
        "week", "word", "articles", share.alias("share"), previous.alias("previous_share"),
        (share - previous).alias("rise"), "rank")


# --- SQL statements of the same results, for DuckDB over the raw tables ------

# The token pattern as a SQL string literal (quotes doubled).
SQL_TOKEN_PATTERN = "'" + r"[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*" + "'"

# The normalised stop-word list.
STOP_SQL = """
SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE lower(trim(word)) <> ''
"""


def tokens_sql(rows_sql: str, text: str, keep: str) -> str:
    """Token rows ``keep, position, word`` of a text column of a query."""
    return f"""
SELECT {keep}, CAST(unnest(generate_series(1, len(_toks))) AS INTEGER) AS position,
       unnest(_toks) AS word
FROM (SELECT *, regexp_extract_all(lower({text}), {SQL_TOKEN_PATTERN}) AS _toks
      FROM ({rows_sql}) WHERE {text} IS NOT NULL)
"""


def bigrams_sql(rows_sql: str, text: str, keep: str) -> str:
    """Bigram rows ``keep, position, ngram`` after stop-word removal."""
    keep_src = ", ".join(f"src.{k}" for k in keep.split(", "))
    return f"""
WITH src AS (SELECT row_number() OVER () AS _rid, * FROM ({rows_sql}) WHERE {text} IS NOT NULL),
tok AS ({tokens_sql("SELECT * FROM src", text, "_rid")}),
kept AS (SELECT _rid, list(word ORDER BY position) AS l FROM tok
         WHERE word NOT IN ({STOP_SQL}) GROUP BY _rid),
arr AS (SELECT {keep_src}, coalesce(kept.l, []) AS l FROM src LEFT JOIN kept USING (_rid))
SELECT {keep}, CAST(unnest(generate_series(1, len(l) - 1)) AS INTEGER) AS position,
       unnest(list_transform(generate_series(1, len(l) - 1), lambda i: l[i] || ' ' || l[i + 1])) AS ngram
FROM arr WHERE len(l) >= 2
UNION ALL
SELECT {keep}, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM arr WHERE len(l) < 2
"""


TOKENIZE_WORDS_SQL = tokens_sql("SELECT * FROM articles", "title", "news_id, source_name")

REMOVE_STOP_WORDS_SQL = f"""
SELECT news_id, position, word FROM ({TOKENIZE_WORDS_SQL}) WHERE word NOT IN ({STOP_SQL})
"""

# The normalised emotion lexicon.
EMOTION_SQL = """
SELECT DISTINCT lower(trim(word)) AS word, sentiment FROM emotion_lexicon
WHERE lower(trim(word)) <> ''
"""

# The normalised polarity lexicon.
POLARITY_SQL = """
SELECT DISTINCT lower(trim(word)) AS word, sentiment FROM polarity_lexicon
WHERE lower(trim(word)) <> ''
"""

TAG_EMOTION_CLASSES_SQL = f"""
SELECT t.news_id, t.position, t.word, e.sentiment
FROM ({REMOVE_STOP_WORDS_SQL}) t JOIN ({EMOTION_SQL}) e ON t.word = e.word
"""

TOKENIZE_NGRAMS_SQL = bigrams_sql("SELECT * FROM articles", "title", "news_id")

_INTERESTED_TITLES_SQL = f"SELECT * FROM ({TOTALS_SQL}) WHERE interested = 'Yes'"

TOP_TITLE_WORDS_SQL = f"""
SELECT word, n FROM (
  SELECT word, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS r
  FROM ({tokens_sql(_INTERESTED_TITLES_SQL, "title", "news_id")})
  WHERE word NOT IN ({STOP_SQL}) AND NOT regexp_matches(word, '^[0-9]+$')
  GROUP BY word)
WHERE r <= 200
"""

_INTERESTED_BIGRAMS_SQL = f"""
SELECT * FROM ({bigrams_sql(_INTERESTED_TITLES_SQL, "title", "news_id, source_name")})
WHERE ngram IS NULL OR ngram NOT IN ('velden times', 'harbor street', 'street journal')
"""

TOP_TITLE_BIGRAMS_SQL = f"""
SELECT ngram, n FROM (
  SELECT ngram, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS r
  FROM ({_INTERESTED_BIGRAMS_SQL}) GROUP BY ngram)
WHERE r <= 50
"""

TOP_BIGRAMS_PER_SOURCE_SQL = f"""
SELECT source_name, ngram, n, CAST(r AS INTEGER) AS rank FROM (
  SELECT source_name, ngram, count(*) AS n,
         rank() OVER (PARTITION BY source_name ORDER BY count(*) DESC) AS r
  FROM ({_INTERESTED_BIGRAMS_SQL}) GROUP BY source_name, ngram)
WHERE r <= 10
"""

TITLE_WORD_ENGAGEMENT_SQL = f"""
WITH titles AS (SELECT DISTINCT ON (news_id) * FROM ({TOTALS_SQL})
                WHERE title IS NOT NULL AND interested IS NOT NULL),
a AS (SELECT count(*) AS total, count_if(interested = 'Yes') AS yes FROM titles),
w AS (SELECT word, count(*) AS articles, count_if(interested = 'Yes') AS k
      FROM (SELECT DISTINCT news_id, interested, word
            FROM ({tokens_sql("SELECT * FROM titles", "title", "news_id, interested")}))
      WHERE word NOT IN ({STOP_SQL}) AND NOT regexp_matches(word, '^[0-9]+$') GROUP BY word),
s AS (SELECT *, k / articles AS share_with, (yes - k) / nullif(total - articles, 0) AS share_without,
             yes / total AS p FROM w, a)
SELECT word, articles, share_with, share_without,
       (share_with - share_without)
         / nullif(sqrt(p * (1 - p) * (1 / articles + 1 / nullif(total - articles, 0))), 0) AS z
FROM s
"""

RISING_TITLE_WORDS_SQL = f"""
WITH titles AS (SELECT DISTINCT ON (news_id) news_id, title, CAST(date_trunc('week', published_at) AS DATE) AS week
                FROM ({CLEAN_ARTICLES_SQL}) WHERE title IS NOT NULL AND published_at IS NOT NULL),
weeks AS (SELECT week, count(*) AS total FROM titles GROUP BY week),
words AS (SELECT week, word, count(DISTINCT news_id) AS articles
          FROM ({tokens_sql("SELECT * FROM titles", "title", "news_id, week")})
          WHERE word NOT IN ({STOP_SQL}) AND NOT regexp_matches(word, '^[0-9]+$') GROUP BY week, word),
r AS (SELECT n.week, n.word, n.articles, n.articles / w.total AS share,
             coalesce(b.articles, 0) / v.total AS previous_share,
             n.articles * v.total - coalesce(b.articles, 0) * w.total AS gain
      FROM words n JOIN weeks w ON w.week = n.week JOIN weeks v ON v.week = n.week - 7
      LEFT JOIN words b ON b.week = n.week - 7 AND b.word = n.word)
SELECT week, word, articles, share, previous_share, share - previous_share AS rise,
       CAST(rank() OVER (PARTITION BY week ORDER BY gain DESC) AS INTEGER) AS rank
FROM r WHERE gain > 0 QUALIFY rank <= 20
"""

NORMALIZE_WORD_LISTS_SQL = f"""
SELECT 'stop' AS list, word, CAST(NULL AS VARCHAR) AS sentiment FROM ({STOP_SQL})
UNION
SELECT 'emotion', word, sentiment FROM ({EMOTION_SQL})
UNION
SELECT 'polarity', word, sentiment FROM ({POLARITY_SQL})
"""

BIGRAM_COUNTS_SQL = f"""
SELECT ngram, count(*) AS n FROM ({_INTERESTED_BIGRAMS_SQL}) GROUP BY ngram
"""


def approx_top_title_words(totals: DataFrame, stop: StopWords, n: int = 200,
                           tracked: int = TRACKED_WORDS) -> DataFrame:
    """About the top ``n`` headline words of interested articles, for very large feeds.

    Every headline is read into a sketch that counts at most ``tracked`` words and forgets
    the rarest beyond these, so its size doesn't grow with the feed.  A count is off by at
    most 3.5 / ``tracked`` of all words read, and exact while there are fewer words.
    """
    tokens = tokenize_without_stop_words(_interested_titles(totals), "title", [], stop)
    tokens = tokens.where(~F.col("word").rlike(DIGITS_ONLY_PATTERN))
    # More words than asked for, so that those tied at the cut are among them.
    some = min(tracked, LISTED_WORDS)
    top = tokens.agg(F.call_function("approx_top_k", F.col("word"), F.lit(some), F.lit(tracked)).alias("top"))
    return top_n_with_ties(top.select(F.inline("top")).toDF("word", "n"), n, "n")
