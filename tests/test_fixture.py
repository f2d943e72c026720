"""Known answers on the eight-row feed."""

import pytest
from pyspark.sql import functions as F

from fixture_articles import EMOTION, JUNK, POLARITY, STOP, articles, words
from newsgauge.plans import cleaning, emotion, engagement, polarity, title_terms
from newsgauge.sources.word_lists import lexicon_table, lexicon_classes, stop_word_table


@pytest.fixture(scope="module")
def raw(spark):
    return articles(spark)


@pytest.fixture(scope="module")
def totals(raw):
    return cleaning.with_totals(cleaning.clean_articles(raw, JUNK))


@pytest.fixture(scope="module")
def lists(spark):
    return (stop_word_table(words(spark, plain=STOP)), lexicon_table(words(spark, EMOTION)),
            lexicon_table(words(spark, POLARITY)))


def test_clean_articles_and_totals(totals):
    got = {r.news_id: r.total_engagements for r in totals.collect()}
    assert got == {0: 21, 1: 150, 2: 0, 3: 51, 4: 3, 5: 0}


def test_missing_counts_and_junk(raw):
    assert cleaning.missing_engagement_count(raw, JUNK).first().n == 1
    assert [r.news_id for r in cleaning.junk_source_rows(raw, JUNK).collect()] == [7]


def test_source_engagement_sums_and_rank(totals):
    rows = engagement.source_engagement(totals).collect()
    sums = {r.source_name: r["sum"] for r in rows}
    assert sums["Alpha"] == pytest.approx(57)
    assert sums["Beta"] == pytest.approx(27)
    assert sums["Gamma"] == pytest.approx(0)
    ranks = {r.source_name: r.level_rank for r in rows}
    assert ranks == {"Gamma": 1, "Beta": 2, "Alpha": 3}
    assert len(rows) == 9


def test_welch_reactions(totals):
    row = [r for r in engagement.top_article_t_tests(totals).collect()
           if r.measure == "engagement_reaction_count"][0]
    assert row.mean_yes == pytest.approx(16.666667, rel=1e-6)
    assert row.mean_no == pytest.approx(34)
    assert row.t == pytest.approx(-0.493473, rel=1e-5)
    assert row.df == pytest.approx(2.521231, rel=1e-5)
    assert row.ci_low < row.mean_yes - row.mean_no < row.ci_high


def test_max_engagement_gap(totals):
    rows = engagement.max_engagement_gap(totals, excluded="none").collect()
    got = {(r.source_name, r.category): r.difference for r in rows}
    assert [got[("Alpha", c)] for c in ("Comment", "Reaction", "Share")] == [-15, -90, -24]
    assert [got[("Beta", c)] for c in ("Comment", "Reaction", "Share")] == [8, 38, 2]
    assert [got[("Gamma", c)] for c in ("Comment", "Reaction", "Share")] == [None] * 3


def test_most_reacted_uses_global_maximum(totals):
    assert [r.news_id for r in engagement.most_reacted_article(totals, "Alpha").collect()] == [1]
    assert engagement.most_reacted_article(totals, "Beta").count() == 0


def test_correlation_overall(totals):
    rows = engagement.engagement_correlation(totals).where(F.col("top_article") == "All").collect()
    got = {(r.x, r.y): r.r for r in rows}
    assert got[("engagement_reaction_count", "comment_count")] == pytest.approx(0.989090, rel=1e-5)
    assert got[("engagement_reaction_count", "engagement_share_count")] == pytest.approx(0.929086, rel=1e-5)
    assert got[("comment_count", "engagement_share_count")] == pytest.approx(0.926414, rel=1e-5)


def test_total_summary(totals):
    r = engagement.total_engagement_summary(totals).first()
    assert (r["min"], r.q1, r.median, r.mean, r.q3, r["max"]) == (0, 0.75, 12, 37.5, 43.5, 150)


def test_bigrams_with_ties(totals, lists):
    stop = lists[0]
    rows = title_terms.top_title_bigrams(totals, stop, n=2, drop_phrases=["wall street"]).collect()
    assert {r.ngram: r.n for r in rows} == {"storm century": 2, "century ends": 1,
                                           "street rally": 1, None: 1}


def test_emotion_means_by_top(totals, lists):
    stop, emo, _ = lists
    hits = emotion.emotion_hits(emotion.article_text(totals), stop, emo)
    classes = lexicon_classes(emo)
    counts = emotion.article_class_counts(hits, classes)
    got = {r.category: (r.Yes, r.No) for r in emotion.emotion_by_top(counts, classes).collect()}
    expected = {"fear": (1 / 3, 2), "joy": (2 / 3, 0), "negative": (1 / 3, 1), "positive": (4 / 3, 0)}
    for k, (yes, no) in expected.items():
        assert got[k][0] == pytest.approx(yes)
        assert got[k][1] == pytest.approx(no)


def test_top_sentiment_words(totals, lists):
    stop, _, pol = lists
    hits = polarity.polarity_hits(emotion.article_text(totals), stop, pol)
    got = {(r.sentiment, r.word): r.n for r in polarity.top_sentiment_words(hits).collect()}
    assert got == {("positive", "great"): 2, ("positive", "win"): 2,
                   ("negative", "bad"): 1, ("negative", "loss"): 1}


@pytest.mark.parametrize("fallback,expected", [
    (False, {0: 3, 1: -1, 3: 1, 5: -1}),
    (True, {0: 3, 1: -1, 2: -2, 3: 1, 5: -1}),
])
def test_article_polarity(totals, lists, fallback, expected):
    stop, _, pol = lists
    hits = polarity.polarity_hits(emotion.article_text(totals, fallback=fallback), stop, pol)
    got = {r.news_id: r.diff for r in polarity.article_polarity(hits).collect()}
    assert got == expected


def test_explain_polarity_adds_up(totals, lists):
    stop, _, pol = lists
    texts = emotion.article_text(totals)
    scores = polarity.article_polarity(polarity.polarity_hits(texts, stop, pol))
    rows = polarity.explain_polarity(scores, texts, stop, pol).collect()
    assert {r.news_id for r in rows} == {1}
    diff = sum(1 if r.sentiment == "positive" else -1 for r in rows)
    assert diff == -1


def test_one_missing_count_survives_cleaning(spark, raw):
    extra = spark.createDataFrame(
        [(8, "alpha", "Alpha", "author8", "Half counted", "d8", "https://x.example/8", None,
          None, "win", 1.0, 5.0, None, 2.0, 0.0)], raw.schema)
    totals = cleaning.with_totals(cleaning.clean_articles(raw.unionByName(extra), JUNK))
    row = totals.where(F.col("news_id") == 8).first()
    assert row is not None
    assert (row.comment_count, row.total_engagements, row.interested) == (None, None, None)
    means = {r.category: r["count"] for r in engagement.source_engagement(totals)
             .where(F.col("source_name") == "Alpha").collect()}
    assert means["average_comment_count"] == pytest.approx((5 + 20 + 0) / 3)
    assert means["average_reaction_count"] == pytest.approx((10 + 100 + 0 + 5) / 4)


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from newsgauge import reports
    from newsgauge.sources.articles import read_articles
    one = sorted(map(tuple, engagement.source_engagement(
        cleaning.clean_articles(read_articles(spark, sf_small).coalesce(1))).collect()))
    many = sorted(map(tuple, engagement.source_engagement(
        cleaning.clean_articles(read_articles(spark, sf_small).repartition(13))).collect()))
    assert one == many == sorted(map(tuple, reports.source_engagement(spark, sf_small).collect()))
