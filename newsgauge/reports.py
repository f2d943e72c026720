"""Ready-to-run reports over a data folder.

Each function takes a session and a folder holding the article feed
(``articles.parquet``) and, where needed, the word lists (``stop_words``,
``emotion_lexicon``, ``polarity_lexicon``), and returns the report as a
DataFrame.  Reports that read an intermediate result several times write it to
the shared work folder first.  They compose the plan functions with the default parameters of
the analyses; use the plan functions directly to change parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsgauge.operators import profile as prof
from newsgauge.operators import relational as rel
from newsgauge.plans import (cleaning, emotion, engagement, jobs, lift, models, polarity, quality,
                             title_terms, vocabulary)
from newsgauge.plans.engagement import measures_long
from newsgauge.schema import EXCLUDED_SOURCE, JUNK_SOURCE, STAFF_BYLINES
from newsgauge.session import fresh_folder, work_dir
from newsgauge.sources.articles import articles_source, read_articles, read_table
from newsgauge.streaming import feed
from newsgauge.sources import word_lists
from newsgauge.sources.word_lists import lexicon_classes, read_word_lists

# Publisher whose most-reacted articles are reported by default.
DEFAULT_REACTION_SOURCE = "Meridian Daily"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_articles(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_articles(_raw(spark, data_dir))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_totals(_clean(spark, data_dir))


# --- the raw feed -----------------------------------------------------------

def articles_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per trimmed publisher name in the raw feed, junk and repeats included."""
    return cleaning.articles_per_source(_raw(spark, data_dir))


def junk_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records whose publisher field is the junk value '917.0'."""
    return cleaning.junk_source_rows(_raw(spark, data_dir), JUNK_SOURCE)


def missing_engagement_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many non-junk records lack all four engagement counts."""
    return cleaning.missing_engagement_count(_raw(spark, data_dir))


def rows_missing_all_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-junk records that lack all four engagement counts."""
    return cleaning.rows_missing_all_counts(_raw(spark, data_dir))


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean article table every engagement analysis starts from."""
    return _clean(spark, data_dir)


def profile_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type, row count and an example value of every feed column."""
    return prof.profile_table(_raw(spark, data_dir), "news_id")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw feed."""
    return prof.null_counts(_raw(spark, data_dir))


def select_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record id, publisher and headline under new names."""
    return rel.select_by_name(_raw(spark, data_dir),
                              {"news_id": "news_id", "source": "source_name", "headline": "title"})


def select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's 2nd to 11th columns, by position."""
    return rel.select_by_position(_raw(spark, data_dir), range(2, 12))


def derive_comment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's comments plus plugin comments."""
    return cleaning.derive_comment_count(_raw(spark, data_dir))


def filter_source_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every publisher but the junk value and the excluded sports publisher."""
    return cleaning.filter_sources(_raw(spark, data_dir), [JUNK_SOURCE, EXCLUDED_SOURCE])


def filter_not_in_keep_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a staff byline; unsigned records stay."""
    return cleaning.drop_bylines(_raw(spark, data_dir), STAFF_BYLINES)


def rows_at_global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records holding the feed's largest share count."""
    return cleaning.rows_at_max_shares(_raw(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of raw records."""
    return cleaning.count_rows(_raw(spark, data_dir))


def distinct_article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each raw record."""
    return quality.distinct_article_records(_raw(spark, data_dir))


def repeated_article_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids that occur more than once, with their copies."""
    return quality.repeated_article_rows(_raw(spark, data_dir))


def repeated_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories crawled under several record ids."""
    return quality.repeated_urls(_raw(spark, data_dir))


def latest_counts_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per story with the newest crawl's counts."""
    store = quality.StoryStore(spark, fresh_folder(spark, "stories"))
    return store.upsert(_clean(spark, data_dir))


def renumber_clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh gap-free ids for clean articles in record order."""
    return quality.renumber_clean_articles(_clean(spark, data_dir))


# --- engagement ---------------------------------------------------------------

def source_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reactions, comments and shares per publisher, ranked by their sum."""
    return engagement.source_engagement(_clean(spark, data_dir))


def strict_source_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and maxima per publisher that any missing count makes missing."""
    return engagement.strict_source_engagement(_clean(spark, data_dir))


def sources_by_median_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishers ordered by their median total engagement."""
    return engagement.sources_by_median_engagement(_totals(spark, data_dir))


def source_engagement_sum_over_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher, each measure's sum over its row count."""
    return engagement.source_engagement_sum_over_n(_clean(spark, data_dir))


def silent_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher, top articles that drew no engagement at all."""
    return engagement.silent_top_articles(_raw(spark, data_dir))


def engagement_box_by_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of log10 counts per measure and top flag."""
    return engagement.engagement_box_by_top(_clean(spark, data_dir))


def top_article_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch tests of top minus other articles for each measure."""
    return engagement.top_article_t_tests(_clean(spark, data_dir))


def welch_tests_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch tests of top minus other articles per publisher and measure."""
    return engagement.welch_tests_by_source(_clean(spark, data_dir))


def top_effect_within_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of being a top article on engagement, with the publisher held fixed."""
    return engagement.top_effect_within_source(_totals(spark, data_dir))


def max_engagement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher and measure, best top article minus best other article."""
    return engagement.max_engagement_gap(_clean(spark, data_dir), EXCLUDED_SOURCE)


def most_reacted_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default publisher's articles holding the feed's largest reaction count."""
    return engagement.most_reacted_article(_clean(spark, data_dir), DEFAULT_REACTION_SOURCE)


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the measures, overall and per top flag."""
    return engagement.engagement_correlation(_clean(spark, data_dir))


def engagement_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel densities of log10 counts per measure and top flag."""
    return engagement.engagement_density(_clean(spark, data_dir))


def engagement_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per cell of a log-log grid of two measures."""
    return engagement.engagement_pair_bins(_clean(spark, data_dir))


def count_by_source_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean articles per publisher and top flag."""
    return engagement.count_by_source_flag(_clean(spark, data_dir))


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three measures of every clean article as rows."""
    return measures_long(_clean(spark, data_dir))


def log10_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, counts kept and dropped by the log transform, and their log sum."""
    return engagement.log10_summary(_clean(spark, data_dir))


def total_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of total engagement."""
    return engagement.total_engagement_summary(_totals(spark, data_dir))


def interested_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles labelled interested and not interested."""
    return engagement.interested_counts(_totals(spark, data_dir))


def interest_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher, the share of articles labelled interested."""
    return engagement.interest_by_source(_totals(spark, data_dir))


def box_stats_total_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of total engagement per publisher."""
    return engagement.box_stats_total_by_source(_totals(spark, data_dir))


def approx_total_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of total engagement per publisher."""
    return engagement.approx_total_engagement_quantiles(_totals(spark, data_dir))


def approx_distinct_authors_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct bylines per publisher."""
    return engagement.approx_distinct_authors_per_source(_clean(spark, data_dir))


# --- headline terms -----------------------------------------------------------

def normalize_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied word lists as one normalised lookup table."""
    return word_lists.normalize_word_lists(read_table(spark, data_dir, "stop_words"),
                                           read_table(spark, data_dir, "emotion_lexicon"),
                                           read_table(spark, data_dir, "polarity_lexicon"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per headline token."""
    return title_terms.title_words(_raw(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline tokens that are not stop words."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return title_terms.title_words_without_stop(_raw(spark, data_dir), lists.stop)


def tag_emotion_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline tokens tagged with each of their emotion classes."""
    lists = read_word_lists(spark, data_dir, polarity=False)
    return title_terms.title_emotion_tags(_raw(spark, data_dir), lists.stop, lists.emotion)


def tokenize_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline bigrams formed after stop-word removal."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return title_terms.title_bigrams(_raw(spark, data_dir), lists.stop)


def top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent headline words of interested articles, ties kept."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return title_terms.top_title_words(_totals(spark, data_dir), lists.stop)


def author_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which authors draw more engagement than their publishers usually get."""
    return lift.author_engagement(_totals(spark, data_dir))


def engagement_by_publish_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which weekday and hour articles draw the most engagement, publishers held equal."""
    return lift.engagement_by_publish_hour(_totals(spark, data_dir))


def title_word_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per headline word, how often articles with and without it draw engagement."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return title_terms.title_word_engagement(_totals(spark, data_dir), lists.stop)


def rising_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 headline words of each week that rose most since the week before."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return title_terms.rising_title_words(_clean(spark, data_dir), lists.stop)


def top_title_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent headline bigrams of interested articles, ties kept."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return title_terms.top_title_bigrams(_totals(spark, data_dir), lists.stop)


def top_bigrams_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher, the 10 most frequent interested-headline bigrams."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return title_terms.top_bigrams_per_source(_totals(spark, data_dir), lists.stop)


# --- emotion -----------------------------------------------------------------

def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The body text to score per clean article."""
    return emotion.article_text(_totals(spark, data_dir)).select(
        "news_id", "source_name", "top_article", "interested", "text")


def article_text_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The body text, else the teaser, per clean article."""
    return emotion.article_text(_totals(spark, data_dir), fallback=True).select(
        "news_id", "source_name", "top_article", "interested", "text")


def _emotion_hits(spark: SparkSession, data_dir: str):
    lists = read_word_lists(spark, data_dir, polarity=False)
    texts = emotion.article_text(_totals(spark, data_dir))
    return emotion.emotion_hits(texts, lists.stop, lists.emotion), lexicon_classes(lists.emotion)


def emotion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-stop body token tagged with each of its emotion classes."""
    hits, _ = _emotion_hits(spark, data_dir)
    return emotion.emotion_words(hits)


def article_emotion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled emotion-class hits per matched article."""
    hits, classes = _emotion_hits(spark, data_dir)
    return emotion.article_emotion_scores(hits, classes)


def emotion_by_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean emotion-class hits per article, top against other articles."""
    hits, classes = _emotion_hits(spark, data_dir)
    return emotion.emotion_by_top(emotion.article_class_counts(hits, classes), classes)


def emotion_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean emotion-class hits per article, interested against other articles."""
    hits, classes = _emotion_hits(spark, data_dir)
    return emotion.emotion_by_interest(emotion.article_class_counts(hits, classes), classes)


def emotion_profile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-flag emotion means as profile rows under bound rows."""
    return emotion.emotion_profile_matrix(emotion_by_top(spark, data_dir))


def emotion_interest_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest-label emotion means as profile rows under bound rows."""
    return emotion.emotion_profile_matrix(emotion_by_interest(spark, data_dir))


def source_emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean emotion-class hits per article for each publisher."""
    hits, classes = _emotion_hits(spark, data_dir)
    return emotion.source_emotion_profile(hits, classes)


def source_emotion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's emotion means as profile rows under bound rows."""
    return emotion.source_emotion_matrix(source_emotion_profile(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six tagged body tokens, for inspection."""
    lists = read_word_lists(spark, data_dir, polarity=False)
    return emotion.head_rows(emotion.article_text(_totals(spark, data_dir)),
                             lambda texts: emotion.emotion_hits(texts, lists.stop, lists.emotion))


# --- polarity ------------------------------------------------------------------

def _polarity_inputs(spark: SparkSession, data_dir: str):
    lists = read_word_lists(spark, data_dir, emotion=False)
    texts = emotion.article_text(_totals(spark, data_dir))
    return texts, lists


def _article_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    texts, lists = _polarity_inputs(spark, data_dir)
    return polarity.article_polarity(polarity.polarity_hits(texts, lists.stop, lists.polarity))


def _saved_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article polarity in the shared checkpoint folder, for reports that read it several times."""
    work_dir(spark)
    return _article_polarity(spark, data_dir).checkpoint()


def top_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent positive and negative body words, ties kept."""
    texts, lists = _polarity_inputs(spark, data_dir)
    return polarity.top_sentiment_words(polarity.polarity_hits(texts, lists.stop, lists.polarity))


def article_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched article, positive hits minus negative hits."""
    return _article_polarity(spark, data_dir)


def polarity_box_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of article polarity per publisher."""
    return polarity.polarity_box_by_source(_article_polarity(spark, data_dir))


def polarity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest and highest article polarity."""
    return polarity.polarity_range(_article_polarity(spark, data_dir))


def extreme_polarity_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles at either polarity extreme, with publisher and address."""
    return polarity.extreme_polarity_articles(_saved_polarity(spark, data_dir),
                                              _clean(spark, data_dir))


def explain_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word hits behind the lowest-id article at the minimum polarity."""
    texts, lists = _polarity_inputs(spark, data_dir)
    return polarity.explain_polarity(_saved_polarity(spark, data_dir), texts, lists.stop, lists.polarity)


def polarity_t_test_by_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test of article polarity, top minus other articles."""
    return polarity.polarity_t_test_by_top(_article_polarity(spark, data_dir))


def polarity_by_interest_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test of article polarity, interested minus other articles."""
    return polarity.polarity_by_interest_t_test(_article_polarity(spark, data_dir))


def top_words_per_sentiment_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's 20 most frequent positive and negative body words, ties kept."""
    texts, lists = _polarity_inputs(spark, data_dir)
    return polarity.top_words_per_sentiment_per_source(
        polarity.polarity_hits(texts, lists.stop, lists.polarity))


def distinctive_words_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 body words that most set each publisher apart from all others, ties kept."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return vocabulary.distinctive_words_per_source(emotion.article_text(_totals(spark, data_dir)), lists.stop)


# --- whole jobs ------------------------------------------------------------------
# Each writes its tables to a fresh folder under the session's work folder.

def source_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question one as a job: clean the feed and rank publishers."""
    return jobs.run_job(spark, "source_engagement_job", data_dir,
                        fresh_folder(spark, "source_engagement_job"))


def top_vs_other_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question two as a job: top against other articles."""
    return jobs.run_job(spark, "top_vs_other_job", data_dir, fresh_folder(spark, "top_vs_other_job"))


def title_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question three as a job: headline words and phrases of engaged articles."""
    return jobs.run_job(spark, "title_terms_job", data_dir, fresh_folder(spark, "title_terms_job"))


def emotion_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question four as a job: emotional vocabulary by article group."""
    return jobs.run_job(spark, "emotion_profile_job", data_dir,
                        fresh_folder(spark, "emotion_profile_job"))


def polarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question five as a job: polarity words, scores and extremes."""
    return jobs.run_job(spark, "polarity_job", data_dir, fresh_folder(spark, "polarity_job"))


def full_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five jobs into one folder; returns each table's row count."""
    return jobs.full_report(spark, data_dir, fresh_folder(spark, "full_report"))


def engagement_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily engagement per publisher with its seven-day average, in a stored table."""
    return jobs.run_job(spark, "engagement_trend_job", data_dir, fresh_folder(spark, "engagement_trend"))


def engagement_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each newer article will draw engagement, forecast from older ones' wording."""
    return jobs.run_job(spark, "engagement_forecast_job", data_dir, fresh_folder(spark, "forecast"))


def topic_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics that articles are about, with the engagement that each draws."""
    return jobs.run_job(spark, "topic_engagement_job", data_dir, fresh_folder(spark, "topics"))


def breakout_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that drew far more than their publisher's articles of the four weeks before."""
    return jobs.run_job(spark, "breakout_articles_job", data_dir, fresh_folder(spark, "breakouts"))


def engagement_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether emotional wording goes with more engagement among otherwise equal articles."""
    return jobs.run_job(spark, "engagement_drivers_job", data_dir, fresh_folder(spark, "drivers"))


def related_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five articles closest in wording to each article."""
    return jobs.run_job(spark, "related_articles_job", data_dir, fresh_folder(spark, "related"))


# --- streams -----------------------------------------------------------------------
# Each reads the feed as a stream into a fresh folder under the work folder and
# returns the result once all available input is processed.

def _stream_run(spark: SparkSession, name: str) -> feed.StreamRun:
    base = fresh_folder(spark, name)
    return feed.StreamRun(out_dir=f"{base}/out", checkpoint_dir=f"{base}/checkpoints")


def streaming_clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as a stream: clean rows kept, rejected rows quarantined."""
    return feed.stream_clean_articles(spark, articles_source(data_dir),
                                      _stream_run(spark, "streaming_clean_articles"))


def streaming_source_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-publisher mean engagement kept current over the streamed feed."""
    return feed.stream_source_engagement(spark, articles_source(data_dir),
                                         _stream_run(spark, "streaming_source_engagement"))


def streaming_emotion_by_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion means by top flag kept current over the streamed feed."""
    lists = read_word_lists(spark, data_dir, polarity=False)
    return feed.stream_emotion_by_top(spark, articles_source(data_dir),
                                      _stream_run(spark, "streaming_emotion_by_top"),
                                      lists.stop, lists.emotion, lexicon_classes(lists.emotion))


def streaming_title_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interested-headline bigram counts kept current over the streamed feed."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return feed.stream_title_bigram_counts(spark, articles_source(data_dir),
                                           _stream_run(spark, "streaming_title_bigram_counts"),
                                           lists.stop)


# --- models and approximations ---------------------------------------------------------

def top_article_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of the top flag on log engagement."""
    return models.top_article_logit(_clean(spark, data_dir))


def interest_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A word-based model of whether an article draws engagement, scoring every article."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return models.interest_text_classifier(_totals(spark, data_dir), lists.stop)


def approx_top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top headline words of interested articles, for very large feeds."""
    lists = read_word_lists(spark, data_dir, emotion=False, polarity=False)
    return title_terms.approx_top_title_words(_totals(spark, data_dir), lists.stop)
