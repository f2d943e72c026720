"""Whole jobs: outputs, reruns and resuming a stopped report."""

import os
import re

from pyspark.sql import functions as F

from newsgauge import reports
from newsgauge.plans import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_question_job_returns_report_and_rerun_overwrites(spark, sf_small, tmp_path):
    out = str(tmp_path / "q1")
    first = _rows(jobs.run_job(spark, "source_engagement_job", sf_small, out))
    assert first == _rows(reports.source_engagement(spark, sf_small))
    again = jobs.run_job(spark, "source_engagement_job", sf_small, out)
    assert _rows(again) == first
    aside = os.listdir(os.path.join(out, "_replaced"))
    assert any(name.startswith("source_engagement-") for name in aside)
    for name in ["articles_per_source", "junk_source_rows", "missing_engagement_count",
                 "clean_articles", "source_engagement"]:
        assert os.path.isdir(os.path.join(out, name))
    assert spark.read.parquet(os.path.join(out, "clean_articles")).count() == \
        reports.clean_articles(spark, sf_small).count()


def test_full_report_resumes_after_a_stop(spark, sf_small, tmp_path):
    whole = {r.result: r.rows for r in
             jobs.full_report(spark, sf_small, str(tmp_path / "whole")).collect()}
    assert {"source_engagement", "top_article_t_tests", "top_title_bigrams",
            "emotion_profile_matrix", "article_polarity", "explain_polarity"} <= set(whole)

    out = str(tmp_path / "stopped")
    # A run that stopped after the first two question jobs, leaving a partly
    # written table in the staging folder.
    ctx = jobs.JobContext(spark, sf_small, jobs.TableSink(spark, out, resume=True))
    jobs.source_engagement_job(ctx)
    jobs.top_vs_other_job(ctx)
    spark.range(3).write.parquet(os.path.join(out, "_staging", "top_title_words-stopped"))
    finished = _part_files(os.path.join(out, "source_engagement"))

    resumed = {r.result: r.rows for r in jobs.full_report(spark, sf_small, out).collect()}
    assert resumed == whole
    assert _part_files(os.path.join(out, "source_engagement")) == finished
    top_words = spark.read.parquet(os.path.join(out, "top_title_words"))
    assert top_words.count() == whole["top_title_words"]
    assert "id" not in top_words.columns


def test_report_counts_match_reports(spark, sf_small, tmp_path):
    summary = {r.result: r.rows for r in
               jobs.full_report(spark, sf_small, str(tmp_path / "r")).collect()}
    for name in ["top_sentiment_words", "emotion_by_top", "polarity_range",
                 "extreme_polarity_articles", "max_engagement_gap"]:
        assert summary[name] == getattr(reports, name)(spark, sf_small).count(), name
    assert summary["explain_polarity"] == reports.explain_polarity(spark, sf_small).count()
    assert summary["totals"] == summary["clean_articles"]
    assert spark.read.parquet(str(tmp_path / "r" / "article_polarity")) \
        .where(F.col("diff").isNull()).count() == 0


def test_full_report_tokenizes_bodies_once(spark, sf_small, tmp_path, monkeypatch):
    plans = {}
    write = jobs.TableSink.write

    def noted(sink, name, build, listed=True):
        def build_noted():
            df = build()
            plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
            return df
        return write(sink, name, build_noted, listed)

    monkeypatch.setattr(jobs.TableSink, "write", noted)
    jobs.full_report(spark, sf_small, str(tmp_path / "once"))
    from_bodies = [name for name, plan in plans.items() if re.search(r"regexp_extract_all\(lower\((content|text)#", plan)]
    assert from_bodies == ["tagged_words"]


def test_concurrent_table_writes(spark, sf_small, tmp_path):
    sink = jobs.TableSink(spark, str(tmp_path / "c"), resume=True, threads=3)
    result = jobs.top_vs_other_job(jobs.JobContext(spark, sf_small, sink))
    assert _rows(result) == _rows(reports.top_article_t_tests(spark, sf_small))
    assert set(sink.written) == {
        "clean_articles", "silent_top_articles", "engagement_box_by_top", "max_engagement_gap",
        "most_reacted_article", "engagement_correlation", "top_article_t_tests"}


def test_write_once_skips_a_replayed_write(spark, tmp_path):
    from newsgauge.storage import FileStore
    store = FileStore(spark)
    target = str(tmp_path / "t" / "batch=0")
    assert store.write_once(spark.range(3), target, str(tmp_path / "t" / "_staging"))
    assert not store.write_once(spark.range(5), target, str(tmp_path / "t" / "_staging"))
    assert spark.read.parquet(target).count() == 3
