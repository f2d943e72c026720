"""Daily engagement per publisher with its seven-day average, kept as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgauge.plans.cleaning import TOTAL, TOTALS_SQL
from newsgauge.storage import PartedTables

WEEK = 7
# Days that one part of the stored table covers.
DAYS_PER_PART = 28

TREND_SCHEMA = ("source_name string, day date, articles bigint, average double, week_average double, "
                "known bigint, total bigint")


def utc_day(timestamp: str):
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def _part(day):
    return F.floor(F.unix_date(day) / DAYS_PER_PART).cast("int")


class EngagementTrend:
    """The daily table in a folder, which deliveries update.

    A delivery may hold late articles and records that arrived before.  It reads and
    rewrites only the four-week parts with days that it changes: those on which its new
    articles were published, and the six days after each.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = PartedTables(spark, folder)

    def current(self) -> DataFrame:
        """``source_name, day, articles, average, week_average`` of every day with articles."""
        return self.tables.read("days", TREND_SCHEMA).drop("known", "total")

    def add(self, totals: DataFrame) -> DataFrame:
        """Merge clean articles with their totals; return the new current table."""
        articles = totals.where(F.col("published_at").isNotNull()).select(
            "news_id", "source_name", utc_day("published_at").alias("day"), TOTAL).dropDuplicates(["news_id"])
        parts = {row.part for row in articles.select(_part("day").alias("part")).distinct().collect()}
        known = self.tables.read("ids", "news_id bigint", parts)
        new = articles.join(known, "news_id", "left_anti")
        sums = new.groupBy("source_name", "day").agg(
            F.count("*").alias("articles"), F.count(TOTAL).alias("known"), F.sum(TOTAL).alias("total"))
        # The days after a change may lie in the next part, those that an average looks back on in the one before.
        changed = parts | {row.part for row in articles.select(
            _part(F.date_add("day", WEEK - 1)).alias("part")).distinct().collect()}
        near = self.tables.read("days", TREND_SCHEMA, changed | {part - 1 for part in changed})
        columns = ["source_name", "day", "articles", "known", "total"]
        days = near.select(*columns).unionByName(sums).groupBy("source_name", "day").agg(
            *[F.sum(c).alias(c) for c in columns[2:]])
        week = Window.partitionBy("source_name").orderBy(F.unix_date("day")).rangeBetween(1 - WEEK, 0)
        days = days.select(
            "source_name", "day", "articles", F.try_divide("total", "known").alias("average"),
            F.try_divide(F.sum("total").over(week), F.sum("known").over(week)).alias("week_average"), "known", "total",
            _part("day").alias("part")).where(F.col("part").isin(sorted(changed)))
        if parts:
            self.tables.commit({"days": (days, changed)}, {"ids": new.select("news_id", _part("day").alias("part"))})
        return self.current()


# The same table from the whole feed, for DuckDB over the raw tables.
ENGAGEMENT_TREND_SQL = f"""
WITH a AS (SELECT DISTINCT ON (news_id) source_name, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  total_engagements AS total
           FROM ({TOTALS_SQL}) WHERE published_at IS NOT NULL),
     d AS (SELECT source_name, day, count(*) AS articles, avg(total) AS average FROM a GROUP BY ALL)
SELECT d.*, (SELECT avg(total) FROM a WHERE a.source_name = d.source_name
             AND a.day BETWEEN d.day - 6 AND d.day) AS week_average
FROM d
"""
