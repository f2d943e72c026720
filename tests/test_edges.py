"""Hand-worked answers for edges of the reports, on rows made up for the tests."""

import gzip

import numpy as np
from pyspark.sql import functions as F

from newsgauge.functions.columns import trimmed
from newsgauge.operators.statistics import kde_density
from newsgauge.operators.text import words_of_texts
from newsgauge.plans import emotion, engagement, jobs, models, polarity
from newsgauge.schema import ARTICLE_SCHEMA
from newsgauge.sources.articles import read_articles_csv
from newsgauge.sources.word_lists import stop_word_table


def test_all_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\t Daily\r\n",), ("917.0\n",)], "s string")
    assert [r.s for r in df.select(trimmed("s").alias("s")).collect()] == ["Daily", "917.0"]


def test_density_of_equal_values(spark):
    df = spark.createDataFrame([("a", 0.47712125471966244)] * 9, "g string, v double")
    peak = kde_density(df, ["g"], "v").agg(F.max("density")).first()[0]
    bandwidth = 0.9 * 0.47712125471966244 * 9 ** -0.2
    assert abs(peak - 0.3989422804014327 / bandwidth) < 1e-9


def logit(spark, rows):
    names = "top_article string, engagement_reaction_count long, comment_count long, engagement_share_count long"
    return [r.coefficient for r in models.top_article_logit(spark.createDataFrame(rows, names)).collect()]


def test_logit_tells_separated_from_steep_classes(spark):
    noise = [(i * 7 % 5, i * 3 % 4) for i in range(400)]
    separated = [("Yes" if i % 2 else "No", a, b, 1000 + i if i % 2 else 0) for i, (a, b) in enumerate(noise)]
    assert logit(spark, separated) == [None] * 4
    steep = [("Yes" if (i > 200) != (i in (195, 199, 203, 207)) else "No", a, b, 1000 + i)
             for i, (a, b) in enumerate(noise)]
    assert logit(spark, steep)[3] > 25


def test_rows_with_extra_fields_are_reported(spark, tmp_path):
    names = [f.name for f in ARTICLE_SCHEMA.fields]
    good, long = ["1"] + ["NA"] * 14, ["2"] + ["NA"] * 14 + ["surplus"]
    path = tmp_path / "feed.csv.gz"
    path.write_bytes(gzip.compress("\n".join(",".join(row) for row in (names, good, long)).encode()))
    read = read_articles_csv(spark, str(path))
    assert [r.news_id for r in read.articles.collect()] == [1]
    assert [(r.news_id, r.reason) for r in read.malformed.collect()] == [(2, "too_many_fields")]


def test_long_stop_lists_are_used_whole(spark):
    words = spark.createDataFrame([("the",), ("and",)], "word string")
    texts = spark.createDataFrame([(1, "The fox and the hen"), (2, "and"), (3, ""), (4, None)], "id long, text string")
    for limit in (1, 50_000):
        stop = stop_word_table(words, inline_limit=limit)
        assert (stop.inline is None) == (limit == 1)
        found = {row.id: row.words for row in words_of_texts(texts, "text", ["id"], stop).collect()}
        assert found == {1: ["fox", "hen"], 2: [], 3: []}


def test_resumed_report_builds_only_what_is_missing(spark, tmp_path):
    sink = jobs.TableSink(spark, str(tmp_path), resume=True)
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    sink.write("numbers", build)
    assert sink.write("numbers", build).count() == 3 and len(calls) == 1
    (tmp_path / "numbers" / "_complete").unlink()
    assert sink.write("numbers", build).count() == 3 and len(calls) == 2


def test_strict_means_and_median_order(spark):
    rows = [("a", 1, 2, 3, 6), ("a", 3, None, 5, 8), ("b", 1, 1, 1, 3), ("c", None, 1, 1, None)]
    df = spark.createDataFrame(rows, "source_name string, engagement_reaction_count long, comment_count long, "
                                     "engagement_share_count long, total_engagements long")
    strict = {(r.source_name, r.category): (r.missing, r.average, r.maximum)
              for r in engagement.strict_source_engagement(df).collect()}
    assert strict["a", "engagement_reaction_count"] == (0, 2.0, 3)
    assert strict["a", "comment_count"] == (1, None, None)
    order = engagement.sources_by_median_engagement(df).orderBy("level_rank").collect()
    assert [(r.source_name, r.n, r.median) for r in order] == [("c", 0, None), ("b", 1, 3.0), ("a", 2, 7.0)]


def test_polarity_and_emotion_per_group(spark):
    scores = spark.createDataFrame(
        [("Yes", "No", 1), ("No", "No", 3), ("Yes", "Yes", 5), ("No", "Yes", 8)],
        "top_article string, interested string, diff long")
    by_interest = polarity.polarity_by_interest_t_test(scores).first()
    by_top = polarity.polarity_t_test_by_top(scores).first()
    assert (by_interest.mean_yes, by_interest.mean_no) == (6.5, 2.0)
    assert (by_top.mean_yes, by_top.mean_no) == (3.0, 5.5)
    profile = spark.createDataFrame([("a", "joy", 3.0), ("b", "joy", 0.0)],
                                    "source_name string, category string, score double")
    matrix = {r.series: (r.joy, r.fear) for r in emotion.source_emotion_matrix(profile).collect()}
    assert matrix == {"max": (2.5, 2.5), "min": (0.0, 0.0), "a": (3.0, None), "b": (0.0, None)}


def test_top_effect_equals_a_regression_with_publisher_intercepts(spark):
    rows = [(i, "abc"[i % 3], "Yes" if i % 4 == 0 and i % 3 < 2 else "No", i * i % 37) for i in range(14)]
    names = "news_id long, source_name string, top_article string, total_engagements long"
    got = engagement.top_effect_within_source(spark.createDataFrame([*rows, rows[3]], names)).first()
    x = np.array([[s == "a", s == "b", s == "c", top == "Yes"] for _, s, top, _ in rows], dtype=float)
    y = np.log10([1 + total for *_, total in rows])
    fit, (residual,), *_ = np.linalg.lstsq(x, y)
    error = np.sqrt(residual / 10 * np.linalg.inv(x.T @ x)[3, 3])
    assert (got.n, got.df) == (14, 10)
    # 3.16927 is the 0.995 quantile of Student's t with 10 degrees of freedom.
    expected = [fit[3], error, fit[3] - 3.169272673 * error, fit[3] + 3.169272673 * error]
    assert np.allclose([got.effect, got.standard_error, got.ci_low, got.ci_high], expected, rtol=1e-8)
    one_kind = spark.createDataFrame([r for r in rows if r[2] == "No"], names)
    assert list(engagement.top_effect_within_source(one_kind).first())[1:] == [None] * 5
    assert engagement.top_effect_within_source(one_kind.limit(0)).first().n == 0
