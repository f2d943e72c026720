"""Column names, measure lists and the article schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw article feed, in file order, with the types a CSV reader infers.
ARTICLE_SCHEMA = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("url_to_image", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
    T.StructField("top_article", T.DoubleType()),
    T.StructField("engagement_reaction_count", T.DoubleType()),
    T.StructField("engagement_comment_count", T.DoubleType()),
    T.StructField("engagement_share_count", T.DoubleType()),
    T.StructField("engagement_comment_plugin_count", T.DoubleType()),
])

ARTICLE_COLUMNS = [f.name for f in ARTICLE_SCHEMA.fields]

REACTIONS = "engagement_reaction_count"
COMMENTS = "engagement_comment_count"
SHARES = "engagement_share_count"
PLUGIN_COMMENTS = "engagement_comment_plugin_count"
COMMENT_COUNT = "comment_count"

# The four raw engagement counts of a record.
RAW_COUNTS = [REACTIONS, COMMENTS, SHARES, PLUGIN_COMMENTS]

# The three measures of engagement used after cleaning, in the order the
# tests report them.
MEASURES = [COMMENT_COUNT, REACTIONS, SHARES]

# Pairs of measures compared by correlation and on the log-log grid.
MEASURE_PAIRS = [(REACTIONS, COMMENT_COUNT), (REACTIONS, SHARES), (COMMENT_COUNT, SHARES)]

# The ten emotion classes of an emotion lexicon, in alphabetical order.
EMOTION_CLASSES = ["anger", "anticipation", "disgust", "fear", "joy", "negative",
                   "positive", "sadness", "surprise", "trust"]

# Default values of the analyses' parameters for the article feed.
JUNK_SOURCE = "917.0"
EXCLUDED_SOURCE = "Tallis Sports"
# Publisher names that appear in headlines as two-word phrases.
PUBLISHER_PHRASES = ["velden times", "harbor street", "street journal"]
# Staff bylines, used by the byline filter.
STAFF_BYLINES = ["Meridian Daily Staff", "The Velden Times Staff"]
