"""Approximate reports stay within their stated error bounds."""

import bisect

from pyspark.sql import functions as F

from newsgauge import reports
from newsgauge.plans import cleaning, title_terms
from newsgauge.sources.word_lists import read_word_lists, stop_word_table


def test_distinct_authors_within_five_percent(spark, sf_medium):
    clean = reports.clean_articles(spark, sf_medium)
    exact = {r.source_name: r.n for r in clean.where(F.col("author").isNotNull())
             .groupBy("source_name").agg(F.countDistinct(F.trim("author")).alias("n")).collect()}
    approx = {r.source_name: r.authors for r in
              reports.approx_distinct_authors_per_source(spark, sf_medium).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_quartiles_within_one_percent_rank(spark, sf_medium):
    totals = cleaning.with_totals(reports.clean_articles(spark, sf_medium))
    values = {}
    for r in totals.where(F.col("total_engagements").isNotNull()) \
            .select("source_name", "total_engagements").collect():
        values.setdefault(r.source_name, []).append(r.total_engagements)
    got = reports.approx_total_engagement_quantiles(spark, sf_medium).collect()
    assert {r.source_name for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.source_name])
        n = len(vs)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in vs
            lo, hi = bisect.bisect_left(vs, q), bisect.bisect_right(vs, q) - 1
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_words_bounds(spark, sf_medium):
    totals = cleaning.with_totals(reports.clean_articles(spark, sf_medium))
    stop = read_word_lists(spark, sf_medium, emotion=False, polarity=False).stop
    exact = {r.word: r.n for r in title_terms.title_word_counts(totals, stop).collect()}
    cut = sorted(exact.values(), reverse=True)[199]
    got = {r.word: r.n for r in title_terms.approx_top_title_words(totals, stop).collect()}
    assert got == {word: n for word, n in exact.items() if n >= cut}


def test_a_small_sketch_keeps_the_leading_words(spark):
    """Far more words than the sketch tracks; the leading ones stay within the stated error."""
    rows = spark.range(40_000).selectExpr(
        "concat('top', id % 5, ' the rare', id) AS title", "'Yes' AS interested", "id AS news_id")
    stop = stop_word_table(spark.createDataFrame([("the", "x")], "word string, lexicon string"))
    got = {r.word: r.n for r in title_terms.approx_top_title_words(rows, stop, n=5, tracked=4096).collect()}
    assert sorted(got) == [f"top{i}" for i in range(5)]
    assert all(abs(n - 8000) <= 3.5 / 4096 * 80_000 for n in got.values())
