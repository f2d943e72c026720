"""An eight-row article feed with known answers, and small word lists.

All rows, names and words are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from newsgauge.schema import ARTICLE_SCHEMA

_T0 = dt.datetime(2019, 9, 3, 0, 0, 0)

# news_id, source, top, reactions, comments, shares, plugin, title, description, content
ROWS = [
    (0, "Alpha", 1, 10, 4, 6, 1, "Storm of the century", "d0", "A great win, a great day"),
    (1, "Alpha", 0, 100, 20, 30, 0, "The storm century ends", "d1", "Fire and loss"),
    (2, "Alpha", 0, 0, 0, 0, 0, "Quiet day", "bad loss", None),
    (3, "Beta", 1, 40, 9, 2, 0, "Wall Street rally", "d3", "Win the fire"),
    (4, "Beta", 0, 2, 1, 0, 0, "Rally", "d4", "Nothing here"),
    (5, "Gamma", 1, 0, 0, 0, 0, None, "d5", "Bad day"),
    (6, "Beta", None, None, None, None, None, "Lost counts", "d6", "great"),
    (7, "460.0", None, None, None, None, None, None, None, None),
]

JUNK = "460.0"
STOP = ["a", "and", "of", "the"]
POLARITY = [("great", "positive"), ("win", "positive"), ("loss", "negative"), ("bad", "negative")]
EMOTION = POLARITY + [("fire", "fear"), ("loss", "fear"), ("win", "joy")]


def _f(v):
    return None if v is None else float(v)


def articles(spark):
    rows = []
    for (i, src, top, r, c, s, p, title, desc, content) in ROWS:
        rows.append((i, src.lower(), src, f"author{i}", title, desc, f"https://x.example/{i}",
                     None, _T0 + dt.timedelta(minutes=i), content, _f(top), _f(r), _f(c), _f(s),
                     _f(p)))
    return spark.createDataFrame(rows, ARTICLE_SCHEMA)


def words(spark, pairs=None, plain=None):
    if plain is not None:
        return spark.createDataFrame([(w, "test") for w in plain], "word string, lexicon string")
    return spark.createDataFrame(pairs, "word string, sentiment string")
