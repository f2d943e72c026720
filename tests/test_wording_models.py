"""The engagement forecast and the topic model."""

import random
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from newsgauge.plans import cleaning, emotion, forecast, jobs, topics
from newsgauge.schema import ARTICLE_SCHEMA, RAW_COUNTS
from newsgauge.sources.articles import read_table, table_path
from newsgauge.sources.word_lists import stop_word_table


def test_forecast_job(spark, sf_small, tmp_path):
    """Forecasts are mostly right, and counts after the cutoff don't move them."""
    data = tmp_path / "data"
    articles = read_table(spark, sf_small, "themed_articles")
    new = F.col("published_at") >= F.lit(forecast.CUTOFF)
    changed = articles.select(*[
        F.when(~new, F.col(c)).otherwise(F.lit(7.0)).alias(c) if c in RAW_COUNTS else F.col(c) for c in articles.columns])
    read_table(spark, sf_small, "stop_words").write.parquet(table_path(str(data), "stop_words"))
    changed.write.parquet(table_path(str(data), "themed_articles"))
    run = lambda folder, out: jobs.run_job(spark, "engagement_forecast_job", folder, str(tmp_path / out))
    found = {row.news_id: row for row in run(sf_small, "a").collect()}
    assert len(found) == articles.where(new).count()
    again = {row.news_id: row for row in run(str(data), "b").collect()}
    assert {i: row.forecast for i, row in again.items()} == {i: row.forecast for i, row in found.items()}
    assert all(again[i].probability == pytest.approx(row.probability, abs=1e-9) for i, row in found.items())
    quality = spark.read.parquet(str(tmp_path / "a" / "forecast_quality")).first()
    assert quality.right >= 0.75 > quality.commoner_label and 0 < quality.articles <= len(found)

    saved = next(path for path in (tmp_path / "a").iterdir() if path.name.startswith("interest_model"))
    stop = stop_word_table(read_table(spark, sf_small, "stop_words"))
    some = articles.where(new).withColumn("title", F.upper("title")).withColumn("content", F.upper("content"))
    later = forecast.forecast_interest(PipelineModel.load(str(saved)), some, stop)
    assert {row.news_id: row.forecast for row in later.collect()} == {i: row.forecast for i, row in found.items()}
    empty = articles.withColumn("title", F.lit(None).cast("string")).withColumn("content", F.lit(None).cast("string"))
    assert forecast.forecast_interest(PipelineModel.load(str(saved)), empty, stop).count() == articles.count()


def _made_up_articles(spark):
    """Articles of four invented themes with words of their own among common ones."""
    rng = random.Random(3)
    themes = [[f"{name}{i}" for i in range(25)] for name in ("sport", "money", "film", "sea")]
    made_up = []
    for i in range(240):
        words = rng.choices(themes[i % 4], k=14) + rng.choices([f"common{j}" for j in range(60)], k=10)
        made_up.append((i, " ".join(words), float(100 * (i % 4))))
    articles = spark.createDataFrame(made_up, "news_id long, content string, engagement_reaction_count double")
    for field in ARTICLE_SCHEMA:
        if field.name not in articles.columns:
            value = 0.0 if field.name in RAW_COUNTS else None
            articles = articles.withColumn(field.name, F.lit(value).cast(field.dataType))
    return articles


def test_topics_of_made_up_articles_are_found(spark):
    articles = _made_up_articles(spark)
    stop = stop_word_table(spark.createDataFrame([("the", "x")], "word string, lexicon string"))
    totals = cleaning.labelled_articles(articles)
    by_article, words = topics.article_topics(totals, stop, topics=4, words_shown=20)
    counts = by_article.groupBy("topic", (F.col("news_id") % 4).alias("theme")).count().collect()
    assert sum(max(row["count"] for row in counts if row.theme == theme) for theme in range(4)) >= 0.95 * 240
    assert len({max((row for row in counts if row.theme == theme), key=lambda row: row["count"]).topic for theme in range(4)}) == 4
    drawn = topics.topic_engagement(totals, by_article, words).orderBy("average").collect()
    named = [Counter(word.rstrip("0123456789") for word in row.words if "common" not in word) for row in drawn]
    assert [names.most_common(1)[0][0] for names in named] == ["sport", "money", "film", "sea"]


def test_topics_do_not_depend_on_how_articles_are_stored(spark):
    """Other files, copies under new ids and articles without a word leave each article's topic as it is."""
    articles = _made_up_articles(spark)
    stop = stop_word_table(spark.createDataFrame([("the", "x")], "word string, lexicon string"))
    topics_of = lambda rows: {row.news_id: row.topic for row in topics.article_topics(rows, stop, topics=4)[0].collect()}
    first = topics_of(articles.repartition(2))
    assert topics_of(articles.repartition(7, "content")) == first
    copies = [articles.withColumn("news_id", F.col("news_id") + 1000 * i) for i in range(3)]
    empty = articles.limit(5).withColumn("news_id", -1 - F.col("news_id")).withColumn("content", F.lit(None).cast("string"))
    more = topics_of(copies[0].union(copies[1]).union(copies[2]).union(empty))
    assert len(more) == 3 * 240 + 5 and all(topic is None for news_id, topic in more.items() if news_id < 0)
    assert all(more[news_id + 1000 * i] == more[news_id] for news_id in first for i in (1, 2))
    assert sum(more[news_id] == topic for news_id, topic in first.items()) >= 0.95 * 240


def test_head_rows_tag_few_articles(spark):
    texts = spark.createDataFrame([(i, "word" if i % 3 else "") for i in range(1000)], "news_id long, text string")
    tagged = []

    def tag(some):
        tagged.append(some.count())
        return some.where("text <> ''").select("news_id", F.col("text").alias("word"), F.lit("joy").alias("sentiment"),
                                               F.lit(1).alias("position"))

    found = emotion.head_rows(texts, tag, first=4).collect()
    assert [(row.row, row.news_id) for row in found] == [*enumerate((1, 2, 4, 5, 7, 8), 1)]
    assert tagged == [4, 40]
    assert emotion.head_rows(texts.limit(3), tag).count() == 2
