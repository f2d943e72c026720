"""The command-line report and word-list normalisation."""

import os

from newsgauge import cli
from newsgauge.sources.word_lists import lexicon_table, normalize_word_lists, stop_word_table


def test_cli_runs_one_job(spark, sf_small, tmp_path, capsys):
    out = str(tmp_path / "report")
    assert cli.main(["--input", sf_small, "--output", out, "--job", "source_engagement_job"]) == 0
    assert "source_engagement_job:" in capsys.readouterr().out
    assert os.path.isdir(os.path.join(out, "source_engagement"))


def test_word_lists_are_normalised(spark):
    # Made-up lists with case, padding, blanks and repeats.
    stop = spark.createDataFrame([(" The ", "list_a"), ("the", "list_b"), ("  ", "list_a"),
                                  ("Of", "list_c")], "word string, lexicon string")
    emo = spark.createDataFrame([("Win", "joy"), ("win ", "joy"), ("win", "positive")],
                                "word string, sentiment string")
    pol = spark.createDataFrame([("bad", "negative"), ("BAD", "negative")],
                                "word string, sentiment string")
    rows = sorted(tuple(r) for r in normalize_word_lists(stop, emo, pol).collect())
    assert rows == [("emotion", "win", "joy"), ("emotion", "win", "positive"),
                    ("polarity", "bad", "negative"), ("stop", "of", None), ("stop", "the", None)]
    table = stop_word_table(stop)
    assert table.inline == ["of", "the"] and table.rows == 2 and table.bounded
    lex = lexicon_table(emo)
    assert lex.rows == 2
