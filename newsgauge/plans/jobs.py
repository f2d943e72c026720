"""Whole jobs: each answers one question end to end and writes its tables.

A job reads the raw feed (and word lists), writes every table it produces as
Parquet under one output folder, and returns its main result read back from
what it wrote.  Intermediate tables that later steps reuse (the clean
articles, the tagged tokens) are written once and read back, which also cuts
the lineage: a lost executor recomputes from the written table, not from the
raw feed.

Every table is written to a staging folder and renamed into place when
complete, so a table either exists whole or not at all.  Two modes exist.
By default a rerun replaces a job's tables: the previous version is moved
aside into ``_replaced/`` (nothing is deleted) and the new one takes its
place.  The full report resumes instead: a restarted run skips the tables
that already exist.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.plans import (cleaning, drivers, emotion, engagement, forecast, lift, polarity, quality, related,
                             title_terms, topics, trend)
from newsgauge.session import work_dir
from newsgauge.storage import FileStore
from newsgauge.sources.articles import read_articles, read_table
from newsgauge.sources.word_lists import (lexicon_classes, lexicon_table,
                                          stop_word_table)

DEFAULT_REACTION_SOURCE = "Meridian Daily"


class TableSink:
    """Writes named tables as Parquet folders under one output folder."""

    def __init__(self, spark: SparkSession, out_dir: str, resume: bool = False,
                 threads: int = 1):
        self.spark = spark
        self.threads = threads
        self.run_id = uuid.uuid4().hex[:12]
        self._lock = threading.Lock()
        self.out_dir = out_dir.rstrip("/")
        self.resume = resume
        self.written: list[str] = []
        self.store = FileStore(spark)

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def exists(self, name: str) -> bool:
        return self.store.exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, build: Callable[[], DataFrame], listed: bool = True) -> DataFrame:
        """Write what ``build`` returns as table ``name`` and return the written table.

        A resumed run calls ``build`` only for tables that aren't complete.

        ``listed`` tables are reported in :meth:`summary`; working tables that
        only feed later steps are written but not listed.
        """
        final = self.path(name)
        if self.resume:
            if not self.store.complete(final):
                self.store.write_once(build(), final, f"{self.out_dir}/_staging")
        else:
            self.store.replace(build(), final, f"{self.out_dir}/_staging",
                               f"{self.out_dir}/_replaced/{name}-{self.run_id}")
        table = self.read(name)
        if listed:
            with self._lock:
                if name not in self.written:
                    self.written.append(name)
        return table

    def write_all(self, tables: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Write independent tables; return the written tables by name.

        Each table is its own Spark job.  With ``threads`` above 1 they are
        submitted together, so the scheduler can fill idle cores with the
        next job's tasks; one thread (the default) writes them in turn, which
        measured faster for small inputs on one machine.
        """
        if len(tables) <= 1 or self.threads <= 1:
            return {name: self.write(name, df) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=min(self.threads, len(tables))) as pool:
            futures = {name: pool.submit(self.write, name, df) for name, df in tables.items()}
            return {name: future.result() for name, future in futures.items()}

    def summary(self) -> DataFrame:
        """One row per table written (or found) in this run: ``result, rows``.

        The counts are one Spark job over the written tables' files.
        """
        parts = [self.read(name).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(name).alias("result"), "rows") for name in self.written]
        if not parts:
            return self.spark.createDataFrame([], "result string, rows bigint")
        return reduce(DataFrame.unionByName, parts)


@dataclass
class JobContext:
    """Inputs, the sink and the shared intermediate tables of a run."""

    spark: SparkSession
    input_dir: str
    sink: TableSink
    reaction_source: str = DEFAULT_REACTION_SOURCE
    lexicons_together: tuple[str, ...] = ()
    _tables: dict = field(default_factory=dict)

    def raw(self) -> DataFrame:
        return read_articles(self.spark, self.input_dir)

    def _once(self, name: str, build, listed: bool = True) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.sink.write(name, build, listed)
        return self._tables[name]

    def clean(self) -> DataFrame:
        return self._once("clean_articles", lambda: cleaning.clean_articles(self.raw()))

    def totals(self) -> DataFrame:
        return self._once("totals", lambda: cleaning.with_totals(self.clean()))

    def stop(self):
        if "_stop" not in self._tables:
            self._tables["_stop"] = stop_word_table(read_table(self.spark, self.input_dir, "stop_words"))
        return self._tables["_stop"]

    def tagged(self, *names: str) -> DataFrame:
        """Body words with the classes that the named lexicons give them, in one working table.

        Bodies are tokenized once for all of these lexicons.
        """
        names = self.lexicons_together or names
        return self._once("tagged_words", lambda: emotion.words_with_classes(
            emotion.article_text(self.totals()), self.stop(), {name: self.lexicon(name) for name in names}), listed=False)

    def lexicon(self, name: str):
        key = f"_lexicon_{name}"
        if key not in self._tables:
            self._tables[key] = lexicon_table(read_table(self.spark, self.input_dir, f"{name}_lexicon"))
        return self._tables[key]


def source_engagement_job(ctx: JobContext) -> DataFrame:
    """Question one: which publisher draws the most engagement."""
    raw = ctx.raw()
    clean = ctx.clean()
    return ctx.sink.write_all({
        "articles_per_source": lambda: cleaning.articles_per_source(raw),
        "junk_source_rows": lambda: cleaning.junk_source_rows(raw),
        "missing_engagement_count": lambda: cleaning.missing_engagement_count(raw),
        "source_engagement": lambda: engagement.source_engagement(clean),
    })["source_engagement"]


def top_vs_other_job(ctx: JobContext) -> DataFrame:
    """Question two: do top articles draw more, and which others beat them."""
    clean = ctx.clean()
    return ctx.sink.write_all({
        "silent_top_articles": lambda: engagement.silent_top_articles(ctx.raw()),
        "engagement_box_by_top": lambda: engagement.engagement_box_by_top(clean),
        "max_engagement_gap": lambda: engagement.max_engagement_gap(clean),
        "most_reacted_article": lambda: engagement.most_reacted_article(clean, ctx.reaction_source),
        "engagement_correlation": lambda: engagement.engagement_correlation(clean),
        "top_article_t_tests": lambda: engagement.top_article_t_tests(clean),
    })["top_article_t_tests"]


def title_terms_job(ctx: JobContext) -> DataFrame:
    """Question three: which headline words and phrases occur in engaged articles."""
    totals = ctx.totals()
    return ctx.sink.write_all({
        "total_engagement_summary": lambda: engagement.total_engagement_summary(totals),
        "interested_counts": lambda: engagement.interested_counts(totals),
        "top_title_words": lambda: title_terms.top_title_words(totals, ctx.stop()),
        "top_title_bigrams": lambda: title_terms.top_title_bigrams(totals, ctx.stop()),
    })["top_title_bigrams"]


def emotion_profile_job(ctx: JobContext) -> DataFrame:
    """Question four: does emotional vocabulary differ between article groups."""
    classes = lexicon_classes(ctx.lexicon("emotion"))
    hits = ctx.tagged("emotion").where("lexicon = 'emotion'")
    tagged = ctx.sink.write("emotion_words", lambda: emotion.emotion_words(hits))
    counts = emotion.article_class_counts(tagged, classes)
    by_top = emotion.emotion_by_top(counts, classes)
    by_interest = emotion.emotion_by_interest(counts, classes)
    return ctx.sink.write_all({
        "emotion_by_top": lambda: by_top,
        "emotion_by_interest": lambda: by_interest,
        "emotion_interest_matrix": lambda: emotion.emotion_profile_matrix(by_interest),
        "emotion_profile_matrix": lambda: emotion.emotion_profile_matrix(by_top),
    })["emotion_profile_matrix"]


def polarity_job(ctx: JobContext) -> DataFrame:
    """Question five: dominant polarity words and per-article polarity."""
    hits = ctx.tagged("polarity").where("lexicon = 'polarity'").drop("lexicon")
    scores = ctx.sink.write("article_polarity", lambda: polarity.article_polarity(hits))
    ctx.sink.write_all({
        "top_sentiment_words": lambda: polarity.top_sentiment_words(hits),
        "polarity_box_by_source": lambda: polarity.polarity_box_by_source(scores),
        "polarity_range": lambda: polarity.polarity_range(scores),
        "extreme_polarity_articles": lambda: polarity.extreme_polarity_articles(scores, ctx.clean()),
        "explain_polarity": lambda: hits.where(F.col("news_id") == polarity.lowest_article(scores))
                                .select("news_id", "word", "sentiment"),
    })
    return scores


def engagement_trend_job(ctx: JobContext) -> DataFrame:
    """Daily engagement per publisher; a later run adds its delivery to the stored table."""
    return trend.EngagementTrend(ctx.spark, ctx.sink.path("engagement_trend")).add(
        cleaning.with_totals(cleaning.clean_articles(ctx.raw())))


def engagement_forecast_job(ctx: JobContext, cutoff: dt.datetime = forecast.CUTOFF) -> DataFrame:
    """Learn from articles before the cutoff which wording draws engagement; forecast the others.

    The fitted model is saved beside the forecasts, for later deliveries.
    """
    articles = cleaning.labelled_articles(read_table(ctx.spark, ctx.input_dir, "themed_articles"))
    before = F.col("published_at") < F.lit(cutoff)
    path = f"{ctx.sink.path('interest_model')}-{ctx.sink.run_id}"
    forecast.fit_interest_model(articles.where(before), ctx.stop()).save(path)
    model = PipelineModel.load(path)
    forecasts = ctx.sink.write(
        "forecasts", lambda: forecast.forecast_interest(model, articles.where(~before), ctx.stop()))
    ctx.sink.write("forecast_quality", lambda: forecast.forecast_quality(forecasts, articles))
    return forecasts


def topic_engagement_job(ctx: JobContext) -> DataFrame:
    """Find the topics that articles are about and compare the engagement that each draws."""
    articles = cleaning.labelled_articles(read_table(ctx.spark, ctx.input_dir, "themed_articles"))
    by_article, words = topics.article_topics(articles, ctx.stop())
    by_article = ctx.sink.write("article_topics", lambda: by_article)
    return ctx.sink.write("topic_engagement", lambda: topics.topic_engagement(articles, by_article, words))


def breakout_articles_job(ctx: JobContext) -> DataFrame:
    """Find the stories that drew far more than their publisher's of the four weeks before."""
    clean = cleaning.clean_articles(ctx.raw())
    return ctx.sink.write("breakout_articles", lambda: lift.breakout_articles(quality.latest_counts_per_url(clean), clean))


def engagement_drivers_job(ctx: JobContext) -> DataFrame:
    """Does emotional wording go with more engagement, publisher, top flag and length held equal."""
    emotions = ctx.lexicon("emotion")
    classes = lexicon_classes(emotions)
    totals = cleaning.with_totals(cleaning.clean_articles(ctx.raw()))
    traits = ctx.sink.write("article_traits", lambda: drivers.article_traits(totals, ctx.stop(), emotions, classes))
    return ctx.sink.write("engagement_drivers", lambda: drivers.engagement_drivers(traits, classes))


def related_articles_job(ctx: JobContext) -> DataFrame:
    """Find the five articles closest in wording to each article, for further reading."""
    articles = read_table(ctx.spark, ctx.input_dir, "themed_articles")
    weights = ctx.sink.write("word_weights", lambda: related.word_weights(articles, ctx.stop()))
    return ctx.sink.write("related_articles", lambda: related.related_articles(weights))


QUESTION_JOBS = {
    "source_engagement_job": source_engagement_job,
    "top_vs_other_job": top_vs_other_job,
    "title_terms_job": title_terms_job,
    "emotion_profile_job": emotion_profile_job,
    "polarity_job": polarity_job,
}


# Jobs that stand beside the five questions of the full report.
MORE_JOBS = {
    "engagement_trend_job": engagement_trend_job,
    "engagement_forecast_job": engagement_forecast_job,
    "topic_engagement_job": topic_engagement_job,
    "breakout_articles_job": breakout_articles_job,
    "engagement_drivers_job": engagement_drivers_job,
    "related_articles_job": related_articles_job,
}


def run_job(spark: SparkSession, job: str, input_dir: str, out_dir: str) -> DataFrame:
    """Run one job, overwriting its tables under ``out_dir``; the trend is updated instead."""
    work_dir(spark)
    ctx = JobContext(spark, input_dir, TableSink(spark, out_dir, resume=False))
    return (QUESTION_JOBS | MORE_JOBS)[job](ctx)


def full_report(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Run all five question jobs into one folder, resuming a stopped run.

    Returns one row per table of the report with its row count.
    """
    work_dir(spark)
    ctx = JobContext(spark, input_dir, TableSink(spark, out_dir, resume=True),
                     lexicons_together=("emotion", "polarity"))
    for job in QUESTION_JOBS.values():
        job(ctx)
    return ctx.sink.summary()
