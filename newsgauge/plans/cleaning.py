"""Profiling and cleaning of the raw article feed.

The feed holds junk records whose publisher field is a number, records that
lack all four engagement counts, repeated records and untrimmed publisher
names.  ``clean_articles`` is the table every engagement analysis starts from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.columns import above_label, all_null, not_in_keep_null, trimmed, yes_no
from newsgauge.operators.relational import rows_at_max
from newsgauge.schema import (COMMENT_COUNT, COMMENTS, JUNK_SOURCE, PLUGIN_COMMENTS, RAW_COUNTS,
                              REACTIONS, SHARES)

TOTAL = "total_engagements"
INTERESTED = "interested"


def articles_per_source(raw: DataFrame) -> DataFrame:
    """Records per trimmed publisher name, junk and repeats included."""
    return raw.groupBy(trimmed("source_name").alias("source_name")).agg(
        F.count(F.lit(1)).alias("n"))


def junk_source_rows(raw: DataFrame, junk: str = JUNK_SOURCE) -> DataFrame:
    """The records whose trimmed publisher field equals the junk value."""
    return raw.where(trimmed("source_name") == F.lit(junk))


def without_junk(raw: DataFrame, junk: str = JUNK_SOURCE) -> DataFrame:
    """Records of real publishers (a null publisher is dropped too)."""
    return raw.where(trimmed("source_name") != F.lit(junk))


def rows_missing_all_counts(raw: DataFrame, junk: str = JUNK_SOURCE) -> DataFrame:
    """Non-junk records lacking all four engagement counts."""
    return (without_junk(raw, junk).where(all_null(RAW_COUNTS))
            .select("news_id", trimmed("source_name").alias("source_name")))


def missing_engagement_count(raw: DataFrame, junk: str = JUNK_SOURCE) -> DataFrame:
    """One row: how many non-junk records lack all four counts."""
    return without_junk(raw, junk).agg(F.count_if(all_null(RAW_COUNTS)).alias("n"))


def comment_count(comments: str = COMMENTS, plugin: str = PLUGIN_COMMENTS):
    """Comments plus plugin comments; missing when either is missing."""
    return F.col(comments).cast("long") + F.col(plugin).cast("long")


def derive_comment_count(raw: DataFrame) -> DataFrame:
    """Every record's id with its combined comment count."""
    return raw.select("news_id", comment_count().alias(COMMENT_COUNT))


def clean_articles(raw: DataFrame, junk: str = JUNK_SOURCE) -> DataFrame:
    """The clean article table.

    Junk records and records without any count are removed; the rest, repeats
    included, keep their columns with the publisher name trimmed, the counts
    as whole numbers, the top flag as ``'Yes'``/``'No'`` and an added
    ``comment_count``.
    """
    kept = without_junk(raw, junk).where(~all_null(RAW_COUNTS))
    return kept.select(
        "news_id", "source_id", trimmed("source_name").alias("source_name"), "author", "title",
        "description", "url", "url_to_image", "published_at", "content",
        yes_no("top_article").alias("top_article"),
        *[F.col(c).cast("long").alias(c) for c in RAW_COUNTS],
        comment_count().alias(COMMENT_COUNT))


def with_totals(clean: DataFrame, threshold: float = 0) -> DataFrame:
    """Add ``total_engagements`` (the three measures added) and ``interested``.

    ``interested`` is ``'Yes'`` when the total is above the threshold, null
    when the total is unknown.
    """
    total = F.col(REACTIONS) + F.col(COMMENT_COUNT) + F.col(SHARES)
    return (clean.withColumn(TOTAL, total)
            .withColumn(INTERESTED, above_label(F.col(TOTAL), threshold)))


def labelled_articles(raw: DataFrame) -> DataFrame:
    """Every record, whatever its counts, with its total engagement and label."""
    return with_totals(raw.withColumn(COMMENT_COUNT, comment_count()))


def filter_sources(raw: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Records whose trimmed publisher is none of ``excluded`` (null dropped)."""
    src = trimmed("source_name")
    return raw.where(~src.isin(list(excluded))).select("news_id", src.alias("source_name"))


def drop_bylines(raw: DataFrame, bylines: Sequence[str]) -> DataFrame:
    """Records whose author is not one of ``bylines``; unsigned ones stay."""
    return raw.where(not_in_keep_null("author", bylines)).select("news_id", "author")


def rows_at_max_shares(raw: DataFrame) -> DataFrame:
    """Every record holding the feed's largest share count."""
    return rows_at_max(raw, SHARES).select(
        "news_id", "source_name", F.col(SHARES).cast("long").alias("shares"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


# --- SQL statements of the same results, for DuckDB over the raw tables ------

# The clean article table.
CLEAN_ARTICLES_SQL = """
SELECT news_id, source_id, trim(source_name) AS source_name, author, title, description, url,
       url_to_image, published_at, content,
       CASE WHEN top_article = 1 THEN 'Yes' WHEN top_article = 0 THEN 'No' END AS top_article,
       CAST(engagement_reaction_count AS BIGINT) AS engagement_reaction_count,
       CAST(engagement_comment_count AS BIGINT) AS engagement_comment_count,
       CAST(engagement_share_count AS BIGINT) AS engagement_share_count,
       CAST(engagement_comment_plugin_count AS BIGINT) AS engagement_comment_plugin_count,
       CAST(engagement_comment_count AS BIGINT)
         + CAST(engagement_comment_plugin_count AS BIGINT) AS comment_count
FROM articles
WHERE trim(source_name) <> '917.0'
  AND NOT (engagement_reaction_count IS NULL AND engagement_comment_count IS NULL
           AND engagement_share_count IS NULL AND engagement_comment_plugin_count IS NULL)
"""

# Clean articles with total engagement and the interested label.
TOTALS_SQL = f"""
SELECT *, CASE WHEN total_engagements > 0 THEN 'Yes'
               WHEN total_engagements <= 0 THEN 'No' END AS interested
FROM (SELECT *, engagement_reaction_count + comment_count + engagement_share_count
                AS total_engagements
      FROM ({CLEAN_ARTICLES_SQL}))
"""

ARTICLES_PER_SOURCE_SQL = """
SELECT trim(source_name) AS source_name, count(*) AS n FROM articles GROUP BY 1
"""

JUNK_SOURCE_ROWS_SQL = "SELECT * FROM articles WHERE trim(source_name) = '917.0'"

MISSING_ENGAGEMENT_COUNT_SQL = """
SELECT count(*) FILTER (WHERE engagement_reaction_count IS NULL AND engagement_comment_count IS NULL
                        AND engagement_share_count IS NULL
                        AND engagement_comment_plugin_count IS NULL) AS n
FROM articles WHERE trim(source_name) <> '917.0'
"""

ROWS_MISSING_ALL_COUNTS_SQL = """
SELECT news_id, trim(source_name) AS source_name FROM articles
WHERE trim(source_name) <> '917.0' AND engagement_reaction_count IS NULL
  AND engagement_comment_count IS NULL AND engagement_share_count IS NULL
  AND engagement_comment_plugin_count IS NULL
"""

SELECT_BY_NAME_SQL = "SELECT news_id, source_name AS source, title AS headline FROM articles"

SELECT_BY_POSITION_SQL = """
SELECT source_id, source_name, author, title, description, url, url_to_image, published_at,
       content, top_article FROM articles
"""

DERIVE_COMMENT_COUNT_SQL = """
SELECT news_id, CAST(engagement_comment_count AS BIGINT)
                + CAST(engagement_comment_plugin_count AS BIGINT) AS comment_count FROM articles
"""

FILTER_SOURCE_COMPARE_SQL = """
SELECT news_id, trim(source_name) AS source_name FROM articles
WHERE trim(source_name) NOT IN ('917.0', 'Tallis Sports')
"""

FILTER_NOT_IN_KEEP_NULL_SQL = """
SELECT news_id, author FROM articles
WHERE author IS NULL OR author NOT IN ('Meridian Daily Staff', 'The Velden Times Staff')
"""

ROWS_AT_GLOBAL_MAX_SQL = """
SELECT news_id, source_name, CAST(engagement_share_count AS BIGINT) AS shares FROM articles
WHERE engagement_share_count = (SELECT max(engagement_share_count) FROM articles)
"""

COUNT_ROWS_SQL = "SELECT count(*) AS n FROM articles"

NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) FILTER (WHERE news_id IS NULL) AS news_id,
                count(*) FILTER (WHERE source_id IS NULL) AS source_id,
                count(*) FILTER (WHERE source_name IS NULL) AS source_name,
                count(*) FILTER (WHERE author IS NULL) AS author,
                count(*) FILTER (WHERE title IS NULL) AS title,
                count(*) FILTER (WHERE description IS NULL) AS description,
                count(*) FILTER (WHERE url IS NULL) AS url,
                count(*) FILTER (WHERE url_to_image IS NULL) AS url_to_image,
                count(*) FILTER (WHERE published_at IS NULL) AS published_at,
                count(*) FILTER (WHERE content IS NULL) AS content,
                count(*) FILTER (WHERE top_article IS NULL) AS top_article,
                count(*) FILTER (WHERE engagement_reaction_count IS NULL) AS engagement_reaction_count,
                count(*) FILTER (WHERE engagement_comment_count IS NULL) AS engagement_comment_count,
                count(*) FILTER (WHERE engagement_share_count IS NULL) AS engagement_share_count,
                count(*) FILTER (WHERE engagement_comment_plugin_count IS NULL)
                  AS engagement_comment_plugin_count
         FROM articles)
ON COLUMNS(*) INTO NAME name VALUE n_null
"""
