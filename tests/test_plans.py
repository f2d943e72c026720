"""Physical plans: pruned scans, broadcast word lists, no Python on article rows."""

import contextlib
import io

from newsgauge import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_scan_is_pruned_and_filtered(spark, sf_small):
    text = plan(reports.source_engagement(spark, sf_small))
    schema_lines = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema_lines
    for line in schema_lines:
        for unused in ("content", "title", "description", "url", "author"):
            assert unused not in line
    assert "PushedFilters: [" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_word_lists_are_broadcast(spark, sf_small):
    for name in ("emotion_words", "article_polarity", "tag_emotion_classes"):
        text = plan(getattr(reports, name)(spark, sf_small))
        assert "BroadcastHashJoin" in text, name
        assert "SortMergeJoin" not in text, name
        assert not any(node in text for node in PYTHON_NODES), name


def test_small_stop_lists_need_no_join(spark, sf_small):
    for name in ("top_title_bigrams", "top_title_words", "remove_stop_words"):
        text = plan(getattr(reports, name)(spark, sf_small))
        assert "Join" not in text, name
        assert "Generate" in text, name


def test_rank_cut_is_applied_before_the_shuffle(spark, sf_small):
    text = plan(reports.top_title_words(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_no_python_on_article_rows(spark, sf_small):
    for name in ("clean_articles", "engagement_box_by_top", "top_article_t_tests",
                 "engagement_density", "emotion_by_top", "polarity_box_by_source",
                 "renumber_clean_articles", "latest_counts_per_url"):
        text = plan(getattr(reports, name)(spark, sf_small))
        assert not any(node in text for node in PYTHON_NODES), name
