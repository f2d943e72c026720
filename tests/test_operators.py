"""Operators on small inputs built by the tests, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsgauge.functions.columns import not_in_keep_null
from newsgauge.functions.text import ngram_structs, word_tokens
from newsgauge.operators.partitioning import spread_rows
from newsgauge.operators.profile import null_counts, profile_table
from newsgauge.operators.quantiles import box_stats, global_quantile_summary, quantile_summary
from newsgauge.operators.ranking import add_row_id, rank_levels, top_n_with_ties
from newsgauge.operators.relational import count_by
from newsgauge.operators.reshape import pivot_values, transpose_table, union_rows, unpivot
from newsgauge.operators.text import tokenize_ngrams
from newsgauge.plans import cleaning, quality, title_terms
from newsgauge.sources.articles import read_articles
from newsgauge.sources.word_lists import read_word_lists, stop_word_table


def test_tokenizer_keeps_inner_apostrophes_dots_and_digits(spark):
    # Made-up headline with the awkward cases.
    text = "Trump's TRADE, iPhone 11 — 9/11 at 3.5%; U.S. johnson’s no-deal Ünïcode_x"
    got = spark.range(1).select(word_tokens(F.lit(text)).alias("t")).first().t
    assert got == ["trump's", "trade", "iphone", "11", "9", "11", "at", "3.5", "u.s",
                   "johnson’s", "no", "deal", "ünïcode_x"]


def test_tokenizer_null_and_empty(spark):
    row = spark.range(1).select(word_tokens(F.lit(None).cast("string")).alias("a"),
                                word_tokens(F.lit("... !")).alias("b")).first()
    assert row.a is None and row.b == []


@pytest.mark.parametrize("tokens,keep_empty,expected", [
    (["a", "b", "c"], True, [(1, "a b"), (2, "b c")]),
    (["a"], True, [(None, None)]),
    ([], True, [(None, None)]),
    (["a"], False, []),
])
def test_ngram_structs(spark, tokens, keep_empty, expected):
    arr = F.array(*[F.lit(t) for t in tokens]) if tokens else F.array().cast("array<string>")
    got = spark.range(1).select(ngram_structs(arr, 2, keep_empty).alias("g")).first().g
    assert [(g.position, g.ngram) for g in got] == expected


def test_bigrams_span_removed_stop_words(spark):
    stop = stop_word_table(spark.createDataFrame([("the",), ("of",)], "word string"))
    df = spark.createDataFrame([(1, "Storm of the century ends"), (2, "The rally"), (3, None)],
                               "id long, t string")
    got = sorted((r.id, r.position, r.ngram) for r in tokenize_ngrams(df, "t", ["id"], stop).collect())
    assert got == [(1, 1, "storm century"), (1, 2, "century ends"), (2, None, None)]


def test_stop_list_join_path_equals_inline_path(spark, sf_small):
    raw = read_articles(spark, sf_small)
    inline = read_word_lists(spark, sf_small, emotion=False, polarity=False).stop
    joined = stop_word_table(spark.read.parquet(f"{sf_small}/stop_words.parquet"),
                             inline_limit=0, broadcast_limit=0)
    assert joined.inline is None and not joined.bounded
    a = sorted(map(tuple, title_terms.title_bigrams(raw, inline).collect()), key=repr)
    b = sorted(map(tuple, title_terms.title_bigrams(raw, joined).collect()), key=repr)
    assert a == b
    w1 = sorted(map(tuple, title_terms.title_words_without_stop(raw, inline).collect()))
    w2 = sorted(map(tuple, title_terms.title_words_without_stop(raw, joined).collect()))
    assert w1 == w2
    clean = cleaning.with_totals(cleaning.clean_articles(raw))
    for report in (title_terms.title_word_engagement, title_terms.rising_title_words):
        assert sorted(map(tuple, report(clean, inline).collect()), key=repr) == \
            sorted(map(tuple, report(clean, joined).collect()), key=repr)


def test_row_ids_with_a_hot_key(spark):
    rows = [(7, "hot")] * 300 + [(i, f"k{i}") for i in range(600)] + [(None, "none")] * 5
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k long, v string").repartition(6)
    got = add_row_id(df, "k", buckets=5).collect()
    ids = sorted(r.row_id for r in got)
    assert ids == list(range(1, len(rows) + 1))
    ordered = [r.k for r in sorted(got, key=lambda r: r.row_id)]
    keyed = [(-1 if k is None else k) for k in ordered]
    assert keyed == sorted(keyed)


def test_upsert_in_parts_equals_one_run(spark, sf_small):
    clean = cleaning.clean_articles(read_articles(spark, sf_small))
    whole = sorted(map(tuple, quality.latest_counts_per_url(clean).collect()))
    first = clean.where("news_id < 150")
    rest = clean.where("news_id >= 150")
    # Records of the first part arrive again with the rest.
    again = clean.where("news_id >= 100")
    state = quality.upsert_stories(None, first)
    state = quality.StoryTable(state.stories.checkpoint(), state.ids.checkpoint())
    state = quality.upsert_stories(state, rest.unionByName(again))
    assert sorted(map(tuple, state.stories.collect())) == whole


def test_pivot_and_unpivot_round_trip(spark):
    wide = spark.createDataFrame([("a", 1, None), ("b", 3, 4)], "id string, x int, y int")
    long = unpivot(wide, ["id"], ["x", "y"], "key", "value")
    assert long.count() == 4
    back = pivot_values(long, ["id"], "key", "value", ["x", "y"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, wide.collect()), key=repr)
    filled = pivot_values(long.where("value is not null"), ["id"], "key", "value", ["x", "y"], fill=0)
    assert sorted(map(tuple, filled.collect())) == [("a", 1, 0), ("b", 3, 4)]


def test_pivot_rejects_repeated_cells(spark):
    long = spark.createDataFrame([("a", "x", 1), ("a", "x", 2)], "id string, key string, value int")
    with pytest.raises(Exception, match="repeated key"):
        pivot_values(long, ["id"], "key", "value", ["x"]).collect()


def test_transpose(spark):
    df = spark.createDataFrame([("Yes", 1.0, 2.0), ("No", 3.0, 4.0)], "g string, a double, b double")
    got = {r.series: (r.Yes, r.No) for r in transpose_table(df, "g", ["a", "b"], ["Yes", "No"]).collect()}
    assert got == {"a": (1.0, 3.0), "b": (2.0, 4.0)}


def test_profile_and_null_counts(spark):
    df = spark.createDataFrame([(3, None, float("nan")), (1, None, 2.0), (2, "", None)],
                               "id long, s string, d double")
    prof = {r.name: r for r in profile_table(df, "id").collect()}
    assert prof["s"].example == "" and prof["s"].position == 2 and prof["s"].type == "string"
    assert prof["d"].example == "2.0" and prof["id"].example == "1" and prof["id"].rows == 3
    nulls = {r.name: r.n_null for r in null_counts(df).collect()}
    assert nulls == {"id": 0, "s": 2, "d": 1}


def test_not_in_keeps_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "x string")
    assert sorted(df.where(not_in_keep_null("x", ["a"])).collect(), key=repr) == \
        sorted([(None,), ("b",)], key=repr)


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 1), (None, 3)], "w string, n long")
    assert sorted(r.w or "" for r in top_n_with_ties(df, 2, "n").collect()) == ["", "a", "b", "c"]
    assert top_n_with_ties(df, 1, "n").count() == 1


def test_rank_levels_by_median(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 0.0), ("a", 1.0), ("b", 2.0), ("c", 2.0)],
                               "f string, x double")
    got = [(r.f, r.level_rank) for r in rank_levels(df, "f", "x").orderBy("level_rank").collect()]
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_box_stats_match_numpy_with_a_hot_group(spark):
    rnd = np.random.default_rng(5)
    hot = rnd.integers(0, 50, 3000).tolist()
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in [1, 2, 3, 4, 100]] \
        + [("cold", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in box_stats(df, ["g"], "v").collect()}
    assert set(got) == {"hot", "cold"}
    for g, vals in (("hot", hot), ("cold", [1, 2, 3, 4, 100])):
        v = np.array(vals, dtype=float)
        q1, q2, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert (r.n, r.q1, r.median, r.q3) == (len(v), q1, q2, q3)
        assert r.lower == v[v >= lo].min() and r.upper == v[v <= hi].max()
        assert r.n_outliers == int(((v < lo) | (v > hi)).sum())
    summary = quantile_summary(df, [], "v").first()
    allv = np.array(hot + [1, 2, 3, 4, 100], dtype=float)
    assert summary.n == len(allv) and summary.median == np.quantile(allv, 0.5)


def test_global_quantiles_over_buckets(spark):
    rnd = np.random.default_rng(11)
    vals = rnd.integers(-40, 400, 5000).tolist() + [17] * 2500
    df = spark.createDataFrame([(int(v),) for v in vals] + [(None,)], "v long").repartition(5)
    probs = {"p10": 0.1, "q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    got = global_quantile_summary(df, "v", probs, buckets=7).first()
    arr = np.array(vals, dtype=float)
    assert got.n == len(vals) and got["min"] == arr.min() and got["max"] == arr.max()
    assert got.total == int(arr.sum())
    for name, p in probs.items():
        assert got[name] == pytest.approx(np.quantile(arr, p), abs=1e-9), name
    empty = global_quantile_summary(df.where("v is null"), "v", probs, buckets=3)
    assert empty.count() == 0


def test_count_by_and_union_rows(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), (None, 2)], "k string, v int")
    b = spark.createDataFrame([(3, "y"), (1, "x")], "v int, k string")
    both = union_rows(a, b)
    assert both.count() == 5 and both.columns == ["k", "v"]
    got = sorted(((r.k or ""), r.n) for r in count_by(both, ["k"]).collect())
    assert got == [("", 1), ("x", 3), ("y", 1)]


def test_story_store_upserts_in_parts(spark, sf_small, tmp_path):
    clean = cleaning.clean_articles(read_articles(spark, sf_small))
    whole = sorted(map(tuple, quality.latest_counts_per_url(clean).collect()))
    store = quality.StoryStore(spark, str(tmp_path / "stories"))
    assert store.current().stories.isEmpty()
    store.upsert(clean.where("news_id < 120"))
    # Later rows arrive together with copies of records already merged.
    latest = store.upsert(clean.where("news_id >= 80"))
    assert sorted(map(tuple, latest.collect())) == whole
    assert sorted(map(tuple, store.current().stories.collect())) == whole


def test_spread_rows_only_when_partitions_are_few(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    spread = spread_rows(few)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    many = spark.range(100).repartition(cores + 3)
    assert spread_rows(many).rdd.getNumPartitions() == cores + 3
