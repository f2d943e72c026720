"""Data-quality reports and repairs for the raw feed.

The feed repeats some records in full (same ``news_id``) and re-crawls some
stories under a new ``news_id`` with the same URL and newer counts.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.operators.ranking import add_row_id
from newsgauge.plans.cleaning import CLEAN_ARTICLES_SQL
from newsgauge.storage import PartedTables
from newsgauge.schema import COMMENT_COUNT, REACTIONS, SHARES

STORY_COLUMNS = ["url", "news_id", "source_name", REACTIONS, COMMENT_COUNT, SHARES, "records"]
STORY_SCHEMA = ", ".join(f"{c} {'string' if c in ('url', 'source_name') else 'bigint'}" for c in STORY_COLUMNS)


def distinct_article_records(raw: DataFrame) -> DataFrame:
    """One copy of each record.

    Copies share their ``news_id`` and are identical, so deduplicating on the
    id alone is enough; it is a partial aggregation, so a heavily repeated id
    collapses inside each task before the shuffle.
    """
    return raw.dropDuplicates(["news_id"])


def repeated_article_rows(raw: DataFrame) -> DataFrame:
    """Record ids occurring on more than one row, with their number of copies."""
    return (raw.groupBy("news_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def repeated_urls(raw: DataFrame) -> DataFrame:
    """URLs carried by more than one distinct record id."""
    ids = raw.where(F.col("url").isNotNull()).select("url", "news_id").distinct()
    return (ids.groupBy("url").agg(F.count(F.lit(1)).alias("records"),
                                   F.min("news_id").alias("first_news_id"),
                                   F.max("news_id").alias("last_news_id"))
            .where(F.col("records") > 1))


@dataclass
class StoryTable:
    """The per-story table and the ``(url, news_id)`` pairs already merged."""

    stories: DataFrame
    ids: DataFrame


def _latest(rows: DataFrame) -> DataFrame:
    record = F.struct("news_id", "source_name", REACTIONS, COMMENT_COUNT, SHARES)
    return rows.groupBy("url").agg(F.max_by(record, "news_id").alias("_r"))


def new_story_ids(current: StoryTable | None, clean_rows: DataFrame) -> DataFrame:
    """``url, news_id`` of the records that the table hasn't merged yet."""
    ids = clean_rows.where(F.col("url").isNotNull()).select("url", "news_id").distinct()
    return ids if current is None else ids.join(current.ids, ["url", "news_id"], "left_anti")


def upsert_stories(current: StoryTable | None, clean_rows: DataFrame) -> StoryTable:
    """Merge newly arrived clean records into the per-story table.

    Each URL keeps the record with the largest ``news_id`` (the newest crawl)
    and counts its distinct record ids.  Ids already merged are not counted
    again, so merging the feed in parts gives the same table as merging it
    at once.
    """
    rows = clean_rows.where(F.col("url").isNotNull())
    new_ids = new_story_ids(current, rows)
    added = new_ids.groupBy("url").agg(F.count(F.lit(1)).alias("_added"))
    latest = _latest(rows)
    if current is not None:
        old = current.stories.select(
            "url", F.struct("news_id", "source_name", REACTIONS, COMMENT_COUNT, SHARES).alias("_r"),
            F.col("records").alias("_old"))
        merged = old.join(latest.withColumnRenamed("_r", "_n"), "url", "full_outer")
        pick = F.when(F.col("_n").isNull(), F.col("_r")).when(F.col("_r").isNull(), F.col("_n")) \
            .when(F.col("_n.news_id") >= F.col("_r.news_id"), F.col("_n")).otherwise(F.col("_r"))
        merged = merged.select("url", pick.alias("_r"), F.coalesce("_old", F.lit(0)).alias("_old"))
    else:
        merged = latest.withColumn("_old", F.lit(0).cast("long"))
    stories = (merged.join(added, "url", "left")
               .select("url", "_r.*",
                       (F.col("_old") + F.coalesce("_added", F.lit(0))).cast("long").alias("records"))
               .select(*STORY_COLUMNS))
    ids = new_ids if current is None else current.ids.unionByName(new_ids)
    return StoryTable(stories=stories, ids=ids)


def latest_counts_per_url(clean: DataFrame) -> DataFrame:
    """One current row per story (URL) with the newest record's counts."""
    return upsert_stories(None, clean).stories


class StoryStore:
    """The per-story table kept in a folder, in parts by a hash of the URL.

    An upsert reads and rewrites only the parts that its URLs fall in; the ids of
    merged records are added to, not rewritten.  A folder's number of ``parts`` must
    stay the same; choose it so that a part is some hundred megabytes.
    """

    def __init__(self, spark, folder: str, parts: int = 32):
        self.tables = PartedTables(spark, folder)
        self.parts = parts

    def current(self, parts: Collection[int] | None = None) -> StoryTable:
        """The stored table, or some parts of it."""
        return StoryTable(stories=self.tables.read("stories", STORY_SCHEMA, parts),
                          ids=self.tables.read("ids", "url string, news_id bigint", parts))

    def upsert(self, clean_rows: DataFrame) -> DataFrame:
        """Merge clean records into the table; return the new current stories."""
        part = F.pmod(F.xxhash64("url"), F.lit(self.parts)).cast("int").alias("part")
        touched = {row.part for row in clean_rows.where(F.col("url").isNotNull()).select(part).distinct().collect()}
        if touched:
            current = self.current(touched)
            merged = upsert_stories(current, clean_rows)
            self.tables.commit({"stories": (merged.stories.select("*", part), touched)},
                               {"ids": new_story_ids(current, clean_rows).select("*", part)})
        return self.current().stories


def renumber_clean_articles(clean: DataFrame) -> DataFrame:
    """Fresh consecutive 1-based ids for clean articles in record order."""
    return add_row_id(clean.select("news_id", "source_name"), "news_id").select(
        "row_id", "news_id", "source_name")


# --- SQL statements of the same results, for DuckDB over the raw tables ------

DISTINCT_ARTICLE_RECORDS_SQL = "SELECT DISTINCT ON (news_id) * FROM articles"

REPEATED_ARTICLE_ROWS_SQL = """
SELECT news_id, count(*) AS copies FROM articles GROUP BY news_id HAVING count(*) > 1
"""

REPEATED_URLS_SQL = """
SELECT url, count(DISTINCT news_id) AS records, min(news_id) AS first_news_id,
       max(news_id) AS last_news_id
FROM articles WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT news_id) > 1
"""


LATEST_COUNTS_PER_URL_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ARTICLES_SQL}) WHERE url IS NOT NULL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY news_id DESC) AS k FROM c),
     ids AS (SELECT url, count(DISTINCT news_id) AS records FROM c GROUP BY url)
SELECT r.url, r.news_id, r.source_name, r.engagement_reaction_count, r.comment_count,
       r.engagement_share_count, ids.records
FROM ranked r JOIN ids USING (url) WHERE r.k = 1
"""

RENUMBER_CLEAN_ARTICLES_SQL = f"""
SELECT row_number() OVER (ORDER BY news_id) AS row_id, news_id, source_name
FROM ({CLEAN_ARTICLES_SQL})
"""
