"""Each report against an independent DuckDB statement of its result."""

import pytest

from compare import assert_same
from newsgauge import reports
from newsgauge.plans import cleaning, emotion, engagement, polarity, quality, title_terms, trend

CASES = {
    "articles_per_source": cleaning.ARTICLES_PER_SOURCE_SQL,
    "junk_source_rows": cleaning.JUNK_SOURCE_ROWS_SQL,
    "missing_engagement_count": cleaning.MISSING_ENGAGEMENT_COUNT_SQL,
    "rows_missing_all_counts": cleaning.ROWS_MISSING_ALL_COUNTS_SQL,
    "clean_articles": cleaning.CLEAN_ARTICLES_SQL,
    "null_counts": cleaning.NULL_COUNTS_SQL,
    "select_by_name": cleaning.SELECT_BY_NAME_SQL,
    "select_by_position": cleaning.SELECT_BY_POSITION_SQL,
    "derive_comment_count": cleaning.DERIVE_COMMENT_COUNT_SQL,
    "filter_source_compare": cleaning.FILTER_SOURCE_COMPARE_SQL,
    "filter_not_in_keep_null": cleaning.FILTER_NOT_IN_KEEP_NULL_SQL,
    "rows_at_global_max": cleaning.ROWS_AT_GLOBAL_MAX_SQL,
    "count_rows": cleaning.COUNT_ROWS_SQL,
    "distinct_article_records": quality.DISTINCT_ARTICLE_RECORDS_SQL,
    "repeated_article_rows": quality.REPEATED_ARTICLE_ROWS_SQL,
    "repeated_urls": quality.REPEATED_URLS_SQL,
    "latest_counts_per_url": quality.LATEST_COUNTS_PER_URL_SQL,
    "renumber_clean_articles": quality.RENUMBER_CLEAN_ARTICLES_SQL,
    "source_engagement": engagement.SOURCE_ENGAGEMENT_SQL,
    "source_engagement_sum_over_n": engagement.SOURCE_ENGAGEMENT_SUM_OVER_N_SQL,
    "silent_top_articles": engagement.SILENT_TOP_ARTICLES_SQL,
    "count_by_source_flag": engagement.COUNT_BY_SOURCE_FLAG_SQL,
    "unpivot_measures": engagement.UNPIVOT_MEASURES_SQL,
    "log10_positive": engagement.LOG10_POSITIVE_SQL,
    "interested_counts": engagement.INTERESTED_COUNTS_SQL,
    "interest_by_source": engagement.INTEREST_BY_SOURCE_SQL,
    "max_engagement_gap": engagement.MAX_ENGAGEMENT_GAP_SQL,
    "most_reacted_article": engagement.MOST_REACTED_ARTICLE_SQL,
    "total_engagement_summary": engagement.TOTAL_ENGAGEMENT_SUMMARY_SQL,
    "box_stats_total_by_source": engagement.BOX_STATS_TOTAL_BY_SOURCE_SQL,
    "engagement_box_by_top": engagement.ENGAGEMENT_BOX_BY_TOP_SQL,
    "engagement_pair_bins": engagement.ENGAGEMENT_PAIR_BINS_SQL,
    "engagement_density": engagement.ENGAGEMENT_DENSITY_SQL,
    "tokenize_words": title_terms.TOKENIZE_WORDS_SQL,
    "remove_stop_words": title_terms.REMOVE_STOP_WORDS_SQL,
    "tag_emotion_classes": title_terms.TAG_EMOTION_CLASSES_SQL,
    "tokenize_ngrams": title_terms.TOKENIZE_NGRAMS_SQL,
    "top_title_words": title_terms.TOP_TITLE_WORDS_SQL,
    "title_word_engagement": title_terms.TITLE_WORD_ENGAGEMENT_SQL,
    "rising_title_words": title_terms.RISING_TITLE_WORDS_SQL,
    "top_title_bigrams": title_terms.TOP_TITLE_BIGRAMS_SQL,
    "top_bigrams_per_source": title_terms.TOP_BIGRAMS_PER_SOURCE_SQL,
    "normalize_word_lists": title_terms.NORMALIZE_WORD_LISTS_SQL,
    "article_text": emotion.ARTICLE_TEXT_SQL,
    "article_text_with_fallback": emotion.ARTICLE_TEXT_WITH_FALLBACK_SQL,
    "emotion_words": emotion.EMOTION_WORDS_SQL,
    "article_emotion_scores": emotion.ARTICLE_EMOTION_SCORES_SQL,
    "emotion_by_top": emotion.EMOTION_BY_TOP_SQL,
    "emotion_by_interest": emotion.EMOTION_BY_INTEREST_SQL,
    "emotion_profile_matrix": emotion.EMOTION_PROFILE_MATRIX_SQL,
    "emotion_interest_matrix": emotion.EMOTION_INTEREST_MATRIX_SQL,
    "source_emotion_profile": emotion.SOURCE_EMOTION_PROFILE_SQL,
    "head_rows": emotion.HEAD_ROWS_SQL,
    "top_sentiment_words": polarity.TOP_SENTIMENT_WORDS_SQL,
    "article_polarity": polarity.ARTICLE_POLARITY_SQL,
    "polarity_range": polarity.POLARITY_RANGE_SQL,
    "polarity_box_by_source": polarity.POLARITY_BOX_BY_SOURCE_SQL,
    "extreme_polarity_articles": polarity.EXTREME_POLARITY_ARTICLES_SQL,
    "explain_polarity": polarity.EXPLAIN_POLARITY_SQL,
    "engagement_trend_job": trend.ENGAGEMENT_TREND_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf_small, name):
    assert_same(getattr(reports, name)(spark, sf_small), sf_small, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_dirty_copy(spark, odd_dir, name):
    assert_same(getattr(reports, name)(spark, odd_dir), odd_dir, CASES[name])
