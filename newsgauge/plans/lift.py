"""Which authors, publishing hours and single articles draw more than their publisher usually gets.

Publishers differ in audience, so an article is held against its own
publisher: by the distance from the publisher's mean on a logarithmic scale, or
by the usual range of its articles in the weeks before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.columns import trimmed
from newsgauge.operators.quantiles import group_positions, interpolated_quantile, quantile_summary, saved_counts
from newsgauge.plans.cleaning import CLEAN_ARTICLES_SQL, TOTAL, TOTALS_SQL
from newsgauge.plans.quality import LATEST_COUNTS_PER_URL_SQL
from newsgauge.plans.trend import utc_day
from newsgauge.schema import COMMENT_COUNT, REACTIONS, SHARES

# Days before an article that show what its publisher usually gets, and the articles they need.
USUAL_DAYS = 28
USUAL_ARTICLES = 10
# Totals this close to a threshold, relative to it, equal it.
ROUNDING = 1e-9


def _known_articles(totals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Articles with a known total, each once."""
    return (totals.where(F.col(TOTAL).isNotNull()).select("news_id", "source_name", TOTAL, *columns)
            .dropDuplicates(["news_id"]))


def _with_lift(articles: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``articles, publishers, average, interested_share, lift``.

    ``rows`` are the articles under their keys.  They are added up per publisher
    before the publishers' means join, so the join sees no single articles.
    """
    level = F.log10(F.col(TOTAL) + 1)
    usual = articles.groupBy("source_name").agg(F.avg(level).alias("usual"))
    sums = rows.groupBy(*keys, "source_name").agg(
        F.count("*").alias("n"), F.sum(TOTAL).alias("total"), F.count_if(F.col(TOTAL) > 0).alias("interested"),
        F.avg(level).alias("level"))
    n = F.sum("n")
    return sums.join(usual, "source_name").groupBy(*keys).agg(
        n.alias("articles"), F.count("*").alias("publishers"), (F.sum("total") / n).alias("average"),
        (F.sum("interested") / n).alias("interested_share"),
        (F.sum(F.col("n") * (F.col("level") - F.col("usual"))) / n).alias("lift"))


def author_engagement(totals: DataFrame) -> DataFrame:
    """Engagement per author: ``author, articles, publishers, average, lift``.

    ``lift`` is the mean distance of the author's articles from their publishers'
    means of log10(1 + total).  A byline names its authors between commas; each
    counts in full, once per article.  Unsigned articles only count towards
    their publisher's mean.
    """
    articles = _known_articles(totals, ["author"])
    names = F.array_distinct(F.transform(F.split("author", ","), trimmed))
    signed = articles.select("source_name", TOTAL, F.explode(names).alias("author")).where("author <> ''")
    return _with_lift(articles, signed, ["author"]).select("author", "articles", "publishers", "average", "lift")


def engagement_by_publish_hour(totals: DataFrame) -> DataFrame:
    """Engagement per weekday (1 is Monday) and hour of publication in UTC.

    ``articles``, the share of them with any engagement, their median total and
    ``lift``, the mean distance from their publishers' means of log10(1 + total).
    Articles without a time of publication are left out.
    """
    keys = ["weekday", "hour"]
    hours = F.floor(F.unix_seconds("published_at") / 3600)
    articles = _known_articles(totals.where(F.col("published_at").isNotNull()), [
        (F.weekday(utc_day("published_at")) + 1).alias("weekday"), F.pmod(hours, F.lit(24)).cast("int").alias("hour")])
    medians = quantile_summary(articles, keys, TOTAL, {"median": 0.5}).select(*keys, "median")
    return _with_lift(articles, articles, keys).join(medians, keys).select(
        *keys, "articles", "interested_share", "median", "lift")


def breakout_articles(stories: DataFrame, clean: DataFrame) -> DataFrame:
    """Stories that drew far more than their publisher's articles of the four weeks before.

    ``stories`` holds the newest counts of each story, ``clean`` the records that
    they come from.  The threshold of a publisher's day is the upper fence of a box
    plot, on a logarithmic scale, over the totals above 0 of the 28 days before;
    days with fewer than ten such totals have none.  A total on the threshold is
    not above it.
    """
    keys = ["source_name", "day"]
    times = (clean.where(F.col("published_at").isNotNull())
             .select("news_id", utc_day("published_at").alias("day")).dropDuplicates(["news_id"]))
    articles = saved_counts(
        stories.withColumn("total", F.col(REACTIONS) + F.col(COMMENT_COUNT) + F.col(SHARES))
        .where("total > 0").join(times, "news_id").select("news_id", "url", *keys, "total"))
    # Each day's totals also stand under the days after it, if the publisher has articles there.
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", USUAL_DAYS))).alias("day")
    before = (articles.groupBy(*keys, "total").agg(F.count("*").alias("n"))
              .select("source_name", later, F.log10("total").alias("level"), "n")
              .join(articles.select(*keys).distinct(), keys, "left_semi")
              .groupBy(*keys, "level").agg(F.sum("n").alias("_c")))
    usual = group_positions(saved_counts(before), keys, "level").groupBy(*keys, "_n").agg(
        interpolated_quantile(0.25, "level").alias("q1"), interpolated_quantile(0.75, "level").alias("q3"))
    thresholds = usual.where(F.col("_n") >= USUAL_ARTICLES).select(
        *keys, F.pow(F.lit(10.0), F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("threshold"))
    return (articles.join(thresholds, keys).where(F.col("total") > F.col("threshold") * (1 + ROUNDING))
            .select("news_id", "url", *keys, "total", "threshold"))


# --- SQL statements of the same results, for DuckDB over the raw tables ------

_LEVELS_SQL = """
SELECT *, log10(1 + total_engagements) - avg(log10(1 + total_engagements)) OVER (PARTITION BY source_name) AS excess
FROM (SELECT DISTINCT ON (news_id) * FROM ({rows}) WHERE total_engagements IS NOT NULL {also})
"""

AUTHOR_ENGAGEMENT_SQL = f"""
WITH names AS (SELECT DISTINCT news_id, source_name, total_engagements, excess,
                      trim(unnest(string_split(author, ','))) AS author
               FROM ({_LEVELS_SQL.format(rows=TOTALS_SQL, also="")}))
SELECT author, count(*) AS articles, count(DISTINCT source_name) AS publishers,
       avg(total_engagements) AS average, round(avg(excess), 9) AS lift
FROM names WHERE author <> '' GROUP BY author
"""

ENGAGEMENT_BY_PUBLISH_HOUR_SQL = f"""
SELECT CAST(isodow(published_at) AS INTEGER) AS weekday, CAST(hour(published_at) AS INTEGER) AS hour,
       count(*) AS articles, avg(CAST(total_engagements > 0 AS INTEGER)) AS interested_share,
       median(total_engagements) AS median, round(avg(excess), 9) AS lift
FROM ({_LEVELS_SQL.format(rows=TOTALS_SQL, also="AND published_at IS NOT NULL")}) GROUP BY ALL
"""

BREAKOUT_ARTICLES_SQL = f"""
WITH a AS (SELECT s.news_id, s.url, s.source_name, CAST(c.published_at AS DATE) AS day,
                  s.engagement_reaction_count + s.comment_count + s.engagement_share_count AS total
           FROM ({LATEST_COUNTS_PER_URL_SQL}) s
           JOIN (SELECT DISTINCT ON (news_id) * FROM ({CLEAN_ARTICLES_SQL})) c USING (news_id)
           WHERE c.published_at IS NOT NULL),
t AS (SELECT d.source_name, d.day, count(*) AS n, quantile_cont(log10(b.total), 0.25) AS q1,
             quantile_cont(log10(b.total), 0.75) AS q3
      FROM (SELECT DISTINCT source_name, day FROM a) d
      JOIN a b ON b.source_name = d.source_name AND b.total > 0 AND b.day BETWEEN d.day - 28 AND d.day - 1
      GROUP BY ALL)
SELECT news_id, url, source_name, day, total, pow(10, q3 + 1.5 * (q3 - q1)) AS threshold
FROM a JOIN t USING (source_name, day) WHERE n >= 10 AND total > threshold * (1 + 1e-9)
"""
