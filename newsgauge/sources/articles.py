"""Readers for the raw article feed.

The feed is one record per crawled article with the 15 columns of
:data:`newsgauge.schema.ARTICLE_SCHEMA`.  It arrives either as Parquet or as
gzip CSV files with a header whose first name is empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsgauge.functions.columns import trimmed
from newsgauge.schema import ARTICLE_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"
# A quoted field with the separator before it.
QUOTED_FIELD = r'(^|,)\s*"(?:[^"]|"")*"'


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def articles_source(data_dir: str) -> str:
    """A path pattern for the feed, whether one file or a folder of them.

    Streams take a single file only by a pattern; this one fits no other name.
    """
    return f"{data_dir.rstrip('/')}/articles.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw article feed of a data folder, read with the explicit schema."""
    return spark.read.schema(ARTICLE_SCHEMA).parquet(table_path(data_dir, "articles"))


@dataclass
class CsvRead:
    """Result of reading CSV files: the typed rows and the malformed records."""

    articles: DataFrame
    malformed: DataFrame


def read_articles_csv(spark: SparkSession, paths: str | list[str],
                      schema: T.StructType = ARTICLE_SCHEMA) -> CsvRead:
    """Read the article feed from (gzip) CSV files with a header row.

    The schema is explicit, never inferred: fields are read as text and cast
    to their types.  Quoted fields may hold commas, doubled quotes and line
    breaks; fields are trimmed of surrounding white space; empty fields and
    ``NA`` are null; a row with too few fields is padded with nulls.

    Records that do not fit are not dropped silently: a value that does not
    parse as its column's type, or a row with more fields than the schema,
    goes to ``malformed`` with its parsed fields, a ``reason`` and the raw
    ``record`` text when the reader kept it.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                               + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    raw = (spark.read
           .schema(text_schema)
           .option("header", True)
           .option("multiLine", True)
           .option("escape", '"')
           .option("nullValue", "NA")
           .option("ignoreLeadingWhiteSpace", True)
           .option("ignoreTrailingWhiteSpace", True)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
           .option("enforceSchema", True)
           .csv(paths))
    typed = []
    bad_values = []
    for field in schema.fields:
        text = trimmed(field.name)
        present = F.when(text != F.lit(""), text)
        if isinstance(field.dataType, T.StringType):
            typed.append(present.alias(field.name))
            continue
        value = present.try_cast(field.dataType)
        typed.append(value.alias(field.name))
        bad_values.append(present.isNotNull() & value.isNull())
    # The reader keeps the text of records whose number of fields is not the schema's.
    # Separators outside quotes count its fields, whatever these hold.
    separators = F.regexp_count(F.regexp_replace(CORRUPT_COLUMN, QUOTED_FIELD, "$1"), F.lit(","))
    too_many = F.coalesce(separators >= len(schema.fields), F.lit(False))
    bad_value = F.lit(False)
    for cond in bad_values:
        bad_value = bad_value | cond
    reason = F.when(too_many, F.lit("too_many_fields")).when(bad_value, F.lit("bad_value"))
    marked = raw.select(*typed, reason.alias("_reason"), F.col(CORRUPT_COLUMN).alias("_record"))
    names = [f.name for f in schema.fields]
    articles = marked.where(F.col("_reason").isNull()).select(*names)
    malformed = marked.where(F.col("_reason").isNotNull()).select(
        *names, F.col("_reason").alias("reason"), F.col("_record").alias("record"))
    return CsvRead(articles=articles, malformed=malformed)
