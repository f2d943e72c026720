"""The regression of engagement on article traits, and articles for further reading."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsgauge import reports
from newsgauge.functions.text import word_tokens
from newsgauge.plans import cleaning, drivers, related
from newsgauge.sources.articles import read_articles, read_table
from newsgauge.sources.word_lists import stop_word_table


def plain_fit(x, groups, y):
    """Least squares with a column for each group, its standard errors and degrees of freedom."""
    design = np.column_stack([x, *[(groups == g).astype(float) for g in np.unique(groups)]])
    found, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    df = len(y) - rank
    inverse = np.linalg.pinv(design.T @ design)
    return found, np.sqrt(np.diag(inverse) * ((y - design @ found) ** 2).sum() / df), df


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_drivers_match_a_plain_regression(spark, request, folder):
    path = request.getfixturevalue(folder)
    stop = {row.word.strip().lower() for row in read_table(spark, path, "stop_words").collect()}
    classes = defaultdict(set)
    for row in read_table(spark, path, "emotion_lexicon").collect():
        classes[row.word.strip().lower()].add(row.sentiment)
    names = sorted(set().union(*classes.values()))
    totals = cleaning.with_totals(cleaning.clean_articles(read_articles(spark, path)))
    articles = {}
    for row in totals.withColumn("words", word_tokens("content")).collect():
        if None in (row.content, row.top_article, row.total_engagements):
            continue
        words = [word for word in row.words if word not in stop]
        hits = Counter(name for word in words for name in classes.get(word, ()))
        if hits:
            articles[row.news_id] = (row.source_name, math.log10(1 + row.total_engagements),
                                     [row.top_article == "Yes", len(words), *[hits[name] for name in names]])
    sources, y, x = zip(*articles.values())
    coefficients, errors, _ = plain_fit(np.array(x, dtype=float), np.array(sources), np.array(y))
    found = {row.term: row for row in reports.engagement_drivers_job(spark, path).collect()}
    assert set(found) == {"top", "words", *names}
    for term, coefficient, error in zip(["top", "words", *names], coefficients, errors):
        assert found[term].coefficient == pytest.approx(coefficient, rel=1e-6, abs=1e-9)
        assert found[term].standard_error == pytest.approx(error, rel=1e-6)
        assert found[term].ci_low < found[term].coefficient < found[term].ci_high


def test_terms_that_cannot_be_told_apart_have_no_effect(spark):
    rng = np.random.default_rng(4)
    rows = [(f"g{i % 3}", int(a), int(2 * a + i % 3), int(b), 7, float(a + 3 * b + i % 3 + e)) for i, (a, b, e) in enumerate(
        zip(rng.integers(0, 9, 60), rng.integers(0, 9, 60), rng.normal(size=60)))]
    df = spark.createDataFrame(rows, "g string, a long, twice long, b long, same long, y double")
    terms = {name: name for name in ("a", "twice", "b", "same")}
    found = {row.term: row for row in drivers.effects_within_groups(df, "g", "y", terms).collect()}
    assert all(found[name][1:] == (None,) * 4 for name in ("a", "twice", "same"))
    x, groups, y = np.array([[r[1], r[3]] for r in rows], float), np.array([r[0] for r in rows]), np.array([r[5] for r in rows])
    coefficients, errors, df_left = plain_fit(x, groups, y)
    assert df_left == 55 and found["b"].coefficient == pytest.approx(coefficients[1])
    assert found["b"].standard_error == pytest.approx(errors[1])
    assert found["b"].ci_high - found["b"].coefficient == pytest.approx(2.668 * errors[1], rel=1e-3)

    few = df.where("b is not null").limit(0).union(spark.createDataFrame(
        [("g", 0, 0, 1, 0, 1.0), ("g", 0, 0, 3, 0, 5.0)], df.schema))
    found = {row.term: row[1:] for row in drivers.effects_within_groups(few, "g", "y", terms).collect()}
    assert found["b"] == (pytest.approx(2.0), None, None, None) and found["a"] == (None,) * 4
    assert all(row[1:] == (None,) * 4 for row in drivers.effects_within_groups(df.limit(0), "g", "y", terms).collect())


def plain_similarities(spark, path):
    """All cosines of the articles' word weights, computed from their texts."""
    stop = {row.word.strip().lower() for row in read_table(spark, path, "stop_words").collect()}
    text = F.concat_ws(" ", "title", "description", "content")
    rows = read_table(spark, path, "themed_articles").select("news_id", word_tokens(text).alias("words")).collect()
    counts = [Counter(w for w in row.words if w not in stop and not w.isdigit()) for row in rows]
    spread = Counter(word for count in counts for word in count)
    number = {word: i for i, word in enumerate(spread)}
    weights = np.zeros((len(rows), len(number)))
    for i, count in enumerate(counts):
        for word, n in count.items():
            weights[i, number[word]] = n * math.log(len(rows) / spread[word])
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)
    similarities = weights @ weights.T
    np.fill_diagonal(similarities, 0)
    return {row.news_id: i for i, row in enumerate(rows)}, similarities


def test_related_articles_are_nearly_the_closest(spark, sf_small):
    place, exact = plain_similarities(spark, sf_small)
    best = np.sort(exact, axis=1)[:, -5:].sum()
    stop = stop_word_table(read_table(spark, sf_small, "stop_words"))
    weights = related.word_weights(read_table(spark, sf_small, "themed_articles"), stop).checkpoint()
    small_blocks = related.related_articles(weights, block_articles=50)
    for found, share in ((reports.related_articles_job(spark, sf_small), 0.98), (small_blocks, 0.9)):
        rows = found.collect()
        assert len({row[:2] for row in rows}) == len(rows)
        assert max(Counter(row.news_id for row in rows).values()) <= 5
        assert all(row.similarity == pytest.approx(exact[place[row.news_id], place[row.related_id]], rel=1e-9) for row in rows)
        assert sum(row.similarity for row in rows) >= share * best


def test_related_articles_of_odd_texts(spark):
    """Texts without words, copies, and articles that share no word with any other."""
    texts = [(1, "storm river bank"), (2, "Storm river bank"), (3, None), (4, ""), (5, "12 34"), (6, "alone here"), (7, "river film")]
    articles = spark.createDataFrame([(i, None, None, text) for i, text in texts],
                                     "news_id long, title string, description string, content string")
    stop = stop_word_table(spark.createDataFrame([], "word string"))
    found = {row[:2]: row.similarity for row in related.related_articles(related.word_weights(articles, stop)).collect()}
    assert set(found) == {(1, 2), (2, 1), (1, 7), (7, 1), (2, 7), (7, 2)} and found[1, 2] == pytest.approx(1)
    assert related.related_articles(related.word_weights(articles.limit(0), stop)).count() == 0
