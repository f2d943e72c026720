"""Authors, hours, breakouts and distinctive words, each held against its publisher."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from newsgauge import reports
from newsgauge.plans import lift, vocabulary
from newsgauge.sources.word_lists import stop_word_table

CASES = {
    "author_engagement": lift.AUTHOR_ENGAGEMENT_SQL,
    "engagement_by_publish_hour": lift.ENGAGEMENT_BY_PUBLISH_HOUR_SQL,
    "breakout_articles_job": lift.BREAKOUT_ARTICLES_SQL,
    "distinctive_words_per_source": vocabulary.DISTINCTIVE_WORDS_PER_SOURCE_SQL,
}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir", "sf_medium"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    found = getattr(reports, name)(spark, path)
    if "lift" in found.columns:  # distances may cancel out, which leaves rounding errors
        found = found.withColumn("lift", F.round("lift", 9))
    assert_same(found, path, CASES[name])


def test_authors_are_held_against_their_publishers(spark):
    rows = [(1, "A", "Ann, Bob,Ann ,", 99), (2, "A", None, 0), (3, "B", "Bob", 9), (3, "B", "Bob", 9), (4, "B", "Cy", None)]
    totals = spark.createDataFrame(rows, "news_id long, source_name string, author string, total_engagements long")
    found = {row.author: row[1:] for row in lift.author_engagement(totals).collect()}
    assert found == {"Ann": (1, 1, 99.0, 1.0), "Bob": (2, 2, 54.0, 0.5)}


def test_hours_are_in_utc(spark):
    rows = [(1, "A", dt.datetime(2024, 1, 7, 23, 59, tzinfo=dt.timezone.utc), 0),
            (2, "A", dt.datetime(2024, 1, 8, 0, 0, tzinfo=dt.timezone.utc), 99), (3, "A", None, 5)]
    totals = spark.createDataFrame(rows, "news_id long, source_name string, published_at timestamp, total_engagements long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        found = sorted(map(tuple, lift.engagement_by_publish_hour(totals).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [(1, 0, 1, 1.0, 99.0, 1.0), (7, 23, 1, 0.0, 0.0, -1.0)]


def test_a_breakout_needs_ten_earlier_articles_and_more_than_the_threshold(spark):
    start = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    # Ten equal totals make the threshold that total: one more is a breakout, the same isn't.
    days = [(i, 100) for i in range(10)] + [(10, 100), (10, 101), (40, 5000)]
    rows = [(i, f"u{i}", "A", start + dt.timedelta(days=day), total, 0, 0) for i, (day, total) in enumerate(days)]
    clean = spark.createDataFrame(rows, "news_id long, url string, source_name string, published_at timestamp, "
                                  "engagement_reaction_count long, comment_count long, engagement_share_count long")
    found = lift.breakout_articles(clean.drop("published_at"), clean).collect()
    assert [(row.news_id, str(row.day), row.total) for row in found] == [(11, "2024-03-11", 101)]
    assert found[0].threshold == pytest.approx(100)


def test_one_publisher_has_no_distinctive_words(spark):
    texts = spark.createDataFrame([(1, "A", "river river bank"), (2, "B", None)], "news_id long, source_name string, text string")
    stop = stop_word_table(spark.createDataFrame([], "word string"))
    assert vocabulary.distinctive_words_per_source(texts, stop).count() == 0
    both = texts.union(spark.createDataFrame([(3, "B", "bank 12 bank")], texts.schema))
    found = {(row.source_name, row.word): (row.n, row.n_other) for row in
             vocabulary.distinctive_words_per_source(both, stop).collect()}
    assert found == {("A", "river"): (2, 0), ("B", "bank"): (2, 1)}
