"""The CSV feed reader on quoting, padding, null and malformed-record cases."""

import datetime as dt
import gzip

from pyspark.sql import types as T

from newsgauge.sources.articles import read_articles_csv

SCHEMA = T.StructType([
    T.StructField("news_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("body", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("n", T.DoubleType()),
])

# Made-up records: a quoted line break, comma and doubled quotes; padding
# spaces; NA and empty fields; a short row; a bad timestamp; extra fields, the
# first of them empty or all of them.
TEXT = (',name,body,ts,n\n'
        '0,A,"x ""q""\ny, z",2019-09-03T16:22:20Z,1.0\n'
        '1, B ,NA,,\n'
        '2,460.0,"",2019-09-03T10:00:00.123456Z,NA\n'
        '3,short\n'
        '4,bad,x,not a time,1\n'
        '5,many,a,2019-09-03T10:00:00Z,2,extra\n'
        '6,many,a,2019-09-03T10:00:00Z,2,,late\n'
        '7,many,"a, ""b"", c",2019-09-03T10:00:00Z,2,\n'
        '8, "short, ""and"" quoted, with, many, commas"\n')


def test_reader_edge_cases(spark, tmp_path):
    path = tmp_path / "feed.csv.gz"
    with gzip.open(path, "wt") as f:
        f.write(TEXT)
    got = read_articles_csv(spark, str(path), SCHEMA)
    rows = {r.news_id: r for r in got.articles.collect()}
    assert sorted(rows) == [0, 1, 2, 3, 8]
    assert rows[0].body == 'x "q"\ny, z'
    assert rows[0].ts == dt.datetime(2019, 9, 3, 16, 22, 20)
    assert rows[0].n == 1.0
    assert (rows[1].name, rows[1].body, rows[1].ts, rows[1].n) == ("B", None, None, None)
    assert (rows[2].name, rows[2].body) == ("460.0", None)
    assert rows[2].ts == dt.datetime(2019, 9, 3, 10, 0, 0, 123456)
    assert (rows[3].name, rows[3].body, rows[3].ts, rows[3].n) == ("short", None, None, None)
    bad = {r.news_id: r.reason for r in got.malformed.collect()}
    assert bad == {4: "bad_value", **dict.fromkeys((5, 6, 7), "too_many_fields")}
