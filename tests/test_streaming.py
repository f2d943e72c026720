"""Streaming reports: same results as the batch reports, across a restart."""

import os

import pytest

from compare import assert_same
from newsgauge import reports
from newsgauge.plans import cleaning, emotion, engagement, title_terms
from newsgauge.sources.articles import read_articles
from newsgauge.sources.word_lists import lexicon_classes, read_word_lists
from newsgauge.streaming import feed


def _split_feed(spark, data_dir, folder, parts=4):
    """Write the feed as ``parts`` files, oldest first, and return their paths."""
    raw = read_articles(spark, data_dir)
    probs = ", ".join(str(i / parts) for i in range(1, parts))
    bounds = list(raw.selectExpr(f"percentile(news_id, array({probs}))").first()[0])
    edges = [None] + bounds + [None]
    paths = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = "true"
        if lo is not None:
            cond += f" AND news_id > {lo}"
        if hi is not None:
            cond += f" AND news_id <= {hi}"
        path = os.path.join(folder, f"stage{i}")
        raw.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(stage_path, feed_dir, index):
    os.makedirs(feed_dir, exist_ok=True)
    part = [f for f in os.listdir(stage_path) if f.endswith(".parquet")][0]
    os.rename(os.path.join(stage_path, part), os.path.join(feed_dir, f"part-{index:03d}.parquet"))


@pytest.fixture()
def staged(spark, sf_small, tmp_path):
    stages = _split_feed(spark, sf_small, str(tmp_path / "stages"))
    feed_dir = str(tmp_path / "feed")
    run = feed.StreamRun(out_dir=str(tmp_path / "out"), checkpoint_dir=str(tmp_path / "ck"))
    return stages, feed_dir, run


def _run_in_two_parts(staged, start):
    stages, feed_dir, run = staged
    for i in (0, 1):
        _publish(stages[i], feed_dir, i)
    start(feed_dir, run)
    for i in (2, 3):
        _publish(stages[i], feed_dir, i)
    return start(feed_dir, run)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_stream_restart(spark, sf_small, staged):
    result = _run_in_two_parts(staged, lambda d, r: feed.stream_clean_articles(spark, d, r))
    assert_same(result, sf_small, cleaning.CLEAN_ARTICLES_SQL)
    run = staged[2]
    quarantine = spark.read.parquet(run.output("quarantine"))
    raw = read_articles(spark, sf_small)
    assert quarantine.count() + result.count() == raw.count()
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= \
        {"junk_source", "no_counts"}


def test_source_engagement_stream_restart(spark, sf_small, staged):
    result = _run_in_two_parts(staged, lambda d, r: feed.stream_source_engagement(spark, d, r))
    assert_same(result, sf_small, engagement.SOURCE_ENGAGEMENT_SQL)


def test_emotion_stream_restart(spark, sf_small, staged):
    lists = read_word_lists(spark, sf_small, polarity=False)
    classes = lexicon_classes(lists.emotion)
    result = _run_in_two_parts(staged, lambda d, r: feed.stream_emotion_by_top(
        spark, d, r, lists.stop, lists.emotion, classes))
    assert_same(result, sf_small, emotion.EMOTION_BY_TOP_SQL)


def test_bigram_stream_restart(spark, sf_small, staged):
    lists = read_word_lists(spark, sf_small, emotion=False, polarity=False)
    result = _run_in_two_parts(staged, lambda d, r: feed.stream_title_bigram_counts(
        spark, d, r, lists.stop))
    assert_same(result, sf_small, title_terms.BIGRAM_COUNTS_SQL)


def test_rerun_without_new_files_changes_nothing(spark, sf_small, staged):
    stages, feed_dir, run = staged
    for i in range(4):
        _publish(stages[i], feed_dir, i)
    first = _rows(feed.stream_source_engagement(spark, feed_dir, run))
    assert _rows(feed.stream_source_engagement(spark, feed_dir, run)) == first
    assert first == _rows(reports.source_engagement(spark, sf_small))
