"""Emotional vocabulary of article texts, compared between article groups.

Texts are tokenized, stop words removed and every remaining token tagged with
each emotion class the lexicon gives it.  An article counts only if at least
one of its tokens is tagged; its hits of the other classes are then 0.
Repeated records pool into their ``news_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.operators.partitioning import spread_rows
from newsgauge.operators.reshape import unpivot
from newsgauge.operators.text import remove_stop_words, tag_with_lexicon, tokenize_words
from newsgauge.plans.cleaning import INTERESTED, TOTALS_SQL
from newsgauge.plans.title_terms import EMOTION_SQL, STOP_SQL, tokens_sql
from newsgauge.schema import EMOTION_CLASSES
from newsgauge.sources.word_lists import LookupTable, StopWords

TEXT_COLUMNS = ["news_id", "source_name", "top_article", INTERESTED]

# Value of the upper and lower bound rows of an emotion profile matrix.
PROFILE_UPPER = 2.5
PROFILE_LOWER = 0.0


def article_text(totals: DataFrame, fallback: bool = False) -> DataFrame:
    """The text to score per clean article.

    By default the body (``content``); with ``fallback`` the body, else the
    teaser (``description``).  Rows without text are dropped; repeats stay.
    """
    text = F.coalesce("content", "description") if fallback else F.col("content")
    return (totals.select(*TEXT_COLUMNS, text.alias("text"))
            .where(F.col("text").isNotNull()))


def spread_texts(texts: DataFrame) -> DataFrame:
    """Texts spread over at least as many tasks as the cluster has cores."""
    if texts.isStreaming:
        return texts
    return spread_rows(texts)


def text_tokens(texts: DataFrame, stop: StopWords) -> DataFrame:
    """Non-stop tokens of the texts with the article columns and position."""
    # Bodies hold thousands of tokens; exploding them and probing a broadcast
    # stop list stays in generated code, which measured faster here than
    # filtering the token arrays with (interpreted) lambda functions.
    return remove_stop_words(tokenize_words(spread_texts(texts), "text", TEXT_COLUMNS), stop)


def emotion_hits(texts: DataFrame, stop: StopWords, emotion: LookupTable) -> DataFrame:
    """One row per tagged token and class, with article columns and position."""
    return tag_with_lexicon(text_tokens(texts, stop), emotion)


def words_with_classes(texts: DataFrame, stop: StopWords, lexicons: dict[str, LookupTable]) -> DataFrame:
    """Tagged tokens as in :func:`emotion_hits` for several lexicons at once, named by ``lexicon``."""
    both = reduce(DataFrame.unionByName, [
        table.df.withColumn("lexicon", F.lit(name)) for name, table in lexicons.items()])
    limit = min(table.broadcast_limit for table in lexicons.values())
    return tag_with_lexicon(text_tokens(texts, stop), LookupTable(
        both, sum(table.rows for table in lexicons.values()), limit))


def emotion_words(hits: DataFrame) -> DataFrame:
    """The tagged tokens: ``news_id, top_article, interested, word, sentiment``."""
    return hits.select("news_id", "top_article", INTERESTED, "word", "sentiment")


def article_class_counts(hits: DataFrame, classes: Sequence[str],
                         keys: Sequence[str] = ("news_id", "top_article", INTERESTED)) -> DataFrame:
    """One row per matched article with its hits of each class as columns.

    This is the only shuffle of the token rows: a partial aggregation keyed by
    article, so each task ships one small row per article it saw.
    """
    return hits.groupBy(*keys).agg(
        *[F.count_if(F.col("sentiment") == c).alias(c) for c in classes])


def article_emotion_scores(hits: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Zero-filled hits per matched article and class, in long form."""
    wide = article_class_counts(hits, classes)
    return unpivot(wide, ["news_id", "top_article", INTERESTED], list(classes),
                   "category", "score")


def group_means(counts: DataFrame, label_col: str, classes: Sequence[str],
                labels: Sequence[str] = ("Yes", "No")) -> DataFrame:
    """Mean class hits per article for each label: ``category`` then one column per label.

    Articles with an unknown label are left out; a label with no article
    gives null means.
    """
    rows = counts.where(F.col(label_col).isNotNull())
    aggs = []
    for label in labels:
        in_group = F.col(label_col) == label
        aggs += [F.avg(F.when(in_group, F.col(c))).alias(f"{label}_{c}") for c in classes]
    wide = rows.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("category"),
                      *[F.col(f"{label}_{c}").alias(label) for label in labels])
             for c in classes]
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")


def emotion_by_top(counts: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Mean hits per matched article of each class, top against other articles."""
    return group_means(counts, "top_article", classes, ("Yes", "No"))


def emotion_by_interest(counts: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Mean hits per matched article of each class, interested against other."""
    return group_means(counts, INTERESTED, classes, ("No", "Yes"))


def emotion_profile_matrix(means: DataFrame, classes: Sequence[str] = EMOTION_CLASSES,
                           upper: float = PROFILE_UPPER, lower: float = PROFILE_LOWER) -> DataFrame:
    """Group means as rows with one column per class, under two bound rows.

    Rows: ``max`` (``upper`` everywhere), ``min`` (``lower``), then ``Yes`` and
    ``No``.  A class absent from ``means`` is null in the group rows.
    """
    aggs = []
    for label in ("Yes", "No"):
        aggs += [F.max(F.when(F.col("category") == c, F.col(label))).alias(f"{label}_{c}")
                 for c in classes]
    wide = means.agg(*aggs)
    rows = [F.struct(F.lit("max").alias("series"),
                     *[F.lit(upper).cast("double").alias(c) for c in classes]),
            F.struct(F.lit("min").alias("series"),
                     *[F.lit(lower).cast("double").alias(c) for c in classes])]
    rows += [F.struct(F.lit(label).alias("series"),
                      *[F.col(f"{label}_{c}").cast("double").alias(c) for c in classes])
             for label in ("Yes", "No")]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def source_emotion_matrix(profile: DataFrame, classes: Sequence[str] = EMOTION_CLASSES,
                          upper: float = PROFILE_UPPER, lower: float = PROFILE_LOWER) -> DataFrame:
    """Each publisher's emotion means as a row with one column per class, under two bound rows."""
    rows = profile.groupBy(F.col("source_name").alias("series")).agg(
        *[F.max(F.when(F.col("category") == c, F.col("score"))).alias(c) for c in classes])
    schema = ", ".join(["series string", *[f"`{c}` double" for c in classes]])
    bounds = profile.sparkSession.createDataFrame(
        [("max", *[float(upper)] * len(classes)), ("min", *[float(lower)] * len(classes))], schema)
    return bounds.unionByName(rows)


def source_emotion_profile(hits: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Mean hits per matched article of each class, per publisher."""
    counts = article_class_counts(hits, classes, ("news_id", "source_name"))
    wide = counts.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("articles"), *[F.avg(c).alias(c) for c in classes])
    return unpivot(wide, ["source_name", "articles"], list(classes), "category", "score") \
        .select("source_name", "category", "articles", "score")


def head_rows(texts: DataFrame, tag: Callable[[DataFrame], DataFrame], n: int = 6, first: int = 100) -> DataFrame:
    """The first ``n`` tagged tokens by article, token position and class.

    Texts are tagged in order of their id and only until ``n`` tokens are found: the
    ``first`` articles, then ever more of them.  Finding these reads ids alone.
    """
    order = ["news_id", "position", "sentiment"]
    ids = texts.select("news_id")
    while True:
        last, found = ids.orderBy("news_id").limit(first).agg(F.max("news_id"), F.count("*")).first()
        rows = tag(texts.where(F.col("news_id") <= last) if found == first else texts).select(
            "news_id", "word", "sentiment", "position").orderBy(*order).limit(n)
        if found < first or rows.count() == n:
            return rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row"),
                               "news_id", "word", "sentiment")
        first *= 10


# --- SQL statements of the same results, for DuckDB over the raw tables ------

ARTICLE_TEXT_SQL = f"""
SELECT news_id, source_name, top_article, interested, content AS text
FROM ({TOTALS_SQL}) WHERE content IS NOT NULL
"""

ARTICLE_TEXT_WITH_FALLBACK_SQL = f"""
SELECT news_id, source_name, top_article, interested, coalesce(content, description) AS text
FROM ({TOTALS_SQL}) WHERE coalesce(content, description) IS NOT NULL
"""

# Non-stop tokens of the scored texts.
TEXT_TOKENS_SQL = f"""
SELECT * FROM ({tokens_sql(ARTICLE_TEXT_SQL, "text",
                           "news_id, source_name, top_article, interested")})
WHERE word NOT IN ({STOP_SQL})
"""

EMOTION_HITS_SQL = f"""
SELECT t.*, e.sentiment FROM ({TEXT_TOKENS_SQL}) t JOIN ({EMOTION_SQL}) e ON t.word = e.word
"""

EMOTION_WORDS_SQL = f"""
SELECT news_id, top_article, interested, word, sentiment FROM ({EMOTION_HITS_SQL})
"""

ARTICLE_EMOTION_SCORES_SQL = f"""
WITH h AS ({EMOTION_HITS_SQL}),
a AS (SELECT DISTINCT news_id, top_article, interested FROM h),
c AS (SELECT DISTINCT sentiment FROM ({EMOTION_SQL})),
k AS (SELECT news_id, sentiment, count(*) AS n FROM h GROUP BY ALL)
SELECT a.news_id, a.top_article, a.interested, c.sentiment AS category,
       coalesce(k.n, 0) AS score
FROM a CROSS JOIN c LEFT JOIN k ON k.news_id = a.news_id AND k.sentiment = c.sentiment
"""


def _group_means_sql(label: str, first: str, second: str) -> str:
    return f"""
WITH h AS (SELECT * FROM ({EMOTION_HITS_SQL}) WHERE {label} IS NOT NULL),
c AS (SELECT DISTINCT sentiment FROM ({EMOTION_SQL})),
num AS (SELECT {label} AS g, sentiment, count(*) AS n FROM h GROUP BY ALL),
den AS (SELECT {label} AS g, count(DISTINCT news_id) AS a FROM h GROUP BY ALL)
SELECT c.sentiment AS category,
       coalesce(n1.n, 0) / d1.a AS "{first}", coalesce(n2.n, 0) / d2.a AS "{second}"
FROM c
LEFT JOIN num n1 ON n1.sentiment = c.sentiment AND n1.g = '{first}'
LEFT JOIN num n2 ON n2.sentiment = c.sentiment AND n2.g = '{second}'
LEFT JOIN den d1 ON d1.g = '{first}'
LEFT JOIN den d2 ON d2.g = '{second}'
"""


EMOTION_BY_TOP_SQL = _group_means_sql("top_article", "Yes", "No")
EMOTION_BY_INTEREST_SQL = _group_means_sql("interested", "No", "Yes")


def _matrix_sql(means_sql: str) -> str:
    cols = ", ".join(f"max(CASE WHEN category = '{c}' THEN v END) AS {c}" for c in EMOTION_CLASSES)
    bounds_hi = ", ".join(f"2.5 AS {c}" for c in EMOTION_CLASSES)
    bounds_lo = ", ".join(f"0.0 AS {c}" for c in EMOTION_CLASSES)
    return f"""
WITH m AS ({means_sql}),
l AS (SELECT 'Yes' AS series, category, "Yes" AS v FROM m
      UNION ALL SELECT 'No', category, "No" FROM m),
s AS (SELECT 'Yes' AS series UNION ALL SELECT 'No')
SELECT 'max' AS series, {bounds_hi}
UNION ALL SELECT 'min', {bounds_lo}
UNION ALL SELECT s.series, {cols} FROM s LEFT JOIN l ON l.series = s.series GROUP BY s.series
"""


EMOTION_PROFILE_MATRIX_SQL = _matrix_sql(EMOTION_BY_TOP_SQL)
EMOTION_INTEREST_MATRIX_SQL = _matrix_sql(EMOTION_BY_INTEREST_SQL)

SOURCE_EMOTION_PROFILE_SQL = f"""
WITH h AS ({EMOTION_HITS_SQL}),
c AS (SELECT DISTINCT sentiment FROM ({EMOTION_SQL})),
num AS (SELECT source_name, sentiment, count(*) AS n FROM h GROUP BY ALL),
den AS (SELECT source_name, count(DISTINCT news_id) AS a FROM h GROUP BY ALL)
SELECT den.source_name, c.sentiment AS category, den.a AS articles,
       coalesce(num.n, 0) / den.a AS score
FROM den CROSS JOIN c
LEFT JOIN num ON num.source_name = den.source_name AND num.sentiment = c.sentiment
"""

HEAD_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY news_id, position, sentiment) AS INTEGER) AS row,
       news_id, word, sentiment
FROM (SELECT * FROM ({EMOTION_HITS_SQL}) ORDER BY news_id, position, sentiment LIMIT 6)
"""
