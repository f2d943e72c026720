"""Tables that deliveries update: parts, versions, folded sums, stories and the daily trend."""

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compare import assert_same
from newsgauge.plans import cleaning, quality, title_terms, trend
from newsgauge.sources.articles import read_articles, read_table
from newsgauge.sources.word_lists import stop_word_table
from newsgauge.storage import COMPLETE, PartedTables, RunningTotals


def files_under(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_an_upsert_leaves_most_parts_alone(spark, sf_small, tmp_path):
    clean = cleaning.clean_articles(read_articles(spark, sf_small))
    store = quality.StoryStore(spark, str(tmp_path), parts=8)
    store.upsert(clean)
    before = {piece for piece in store.tables.pieces() if piece[0] == "stories"}
    files = files_under(tmp_path / "data")
    one = clean.where(F.col("url").isNotNull()).limit(1)
    newest = one.withColumn("news_id", F.lit(10**9)).withColumn("source_name", F.lit("made up"))
    stories = store.upsert(newest)
    assert rows(stories.where("source_name = 'made up'").select("news_id")) == [(10**9,)]
    assert stories.count() == quality.latest_counts_per_url(clean).count()
    after = {piece for piece in store.tables.pieces() if piece[0] == "stories"}
    assert len(before) == len(after) == 8 and len(before & after) == 7
    assert files <= files_under(tmp_path / "data")


def test_an_unfinished_version_is_not_current(spark, tmp_path):
    tables = PartedTables(spark, str(tmp_path))
    part = lambda value: spark.createDataFrame([(value, 0)], "value int, part int")
    tables.commit(added={"t": part(1)})
    tables.commit({"t": (part(2), {0})})
    assert rows(tables.read("t", "value int")) == [(2,)]
    # A move that stopped before its end leaves no marker.
    os.remove(os.path.join(tables._path(2), COMPLETE))
    assert tables.version() == 1 and rows(tables.read("t", "value int")) == [(1,)]
    tables.commit({"t": (part(3), {0})})
    assert tables.version() == 2 and rows(tables.read("t", "value int")) == [(3,)]


def test_running_totals_stay_in_few_pieces(spark, tmp_path):
    tables = PartedTables(spark, str(tmp_path))
    totals = RunningTotals(tables, "sums", ["key"], "key string, n bigint", most_pieces=3)
    for batch in range(9):
        sums = spark.createDataFrame([("a", 1), (None, batch)], "key string, n bigint")
        for _ in range(1 + (batch == 4)):  # one batch is replayed
            totals.add(sums, F.lit(0), batch)
        assert len(tables.pieces()) <= 4
    assert rows(totals.current()) == [("a", 9), (None, 36)]


def test_trend_is_the_same_however_the_feed_arrives(spark, sf_small, tmp_path):
    totals = cleaning.with_totals(cleaning.clean_articles(read_articles(spark, sf_small)))
    whole = trend.EngagementTrend(spark, str(tmp_path / "whole")).add(totals)
    assert_same(whole, sf_small, trend.ENGAGEMENT_TREND_SQL)
    parts = [totals.where(F.pmod(F.xxhash64("news_id"), F.lit(4)) == i) for i in (2, 0, 3, 1)]
    stored = trend.EngagementTrend(spark, str(tmp_path / "parts"))
    for i, part in enumerate(parts):
        stored.add(reduce(DataFrame.unionByName, parts[max(0, i - 1):i], part))  # half of it arrives again
    assert rows(stored.current()) == rows(whole)
    stored.add(totals.limit(0))
    assert rows(stored.current()) == rows(whole)


def test_a_late_article_changes_seven_days(spark, tmp_path):
    """Days around the end of a part, in another time zone; missing totals count as articles only."""
    feed = lambda *made_up: spark.createDataFrame(made_up, "news_id long, source_name string, at string, total_engagements long") \
        .withColumn("published_at", F.to_timestamp("at"))
    first = 28 * 650 - 3  # three days before a part ends
    day = lambda i: f"{trend_day(first + i)} 23:30:00+00:00"
    stored = trend.EngagementTrend(spark, str(tmp_path))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        stored.add(feed(*[(i, "p", day(i), 10) for i in range(1, 9)], (20, "p", day(8), None)))
        before = {str(row.day): row for row in stored.current().collect()}
        after = {str(row.day): row for row in stored.add(feed((30, "p", day(0), 80), (1, "p", day(1), 10))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    changed = [d for d in sorted(after) if before.get(d) != after[d]]
    assert changed == [str(trend_day(first + i)) for i in range(7)]
    last = after[str(trend_day(first + 8))]
    assert (last.articles, last.average, last.week_average) == (2, 10, 10)
    assert after[str(trend_day(first + 6))].week_average == pytest.approx((80 + 6 * 10) / 7)


def trend_day(number):
    import datetime as dt
    return dt.date(1970, 1, 1) + dt.timedelta(days=number)


def test_weeks_are_utc_in_every_session(spark, sf_small):
    clean = cleaning.clean_articles(read_articles(spark, sf_small))
    stop = stop_word_table(read_table(spark, sf_small, "stop_words"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(title_terms.rising_title_words(clean, stop), sf_small, title_terms.RISING_TITLE_WORDS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
