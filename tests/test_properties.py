"""Property tests on generated inputs: operators against brute force."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsgauge.operators.quantiles import box_stats, quantile_summary
from newsgauge.operators.ranking import top_n_with_ties

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_box_stats_match_numpy(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v long").repartition(parts)
    got = {r.g: r for r in box_stats(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        v = np.array(vals, dtype=float)
        q1, q2, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert r.n == len(v)
        assert np.isclose([r.q1, r.median, r.q3], [q1, q2, q3]).all()
        assert r.lower == v[v >= lo].min() and r.upper == v[v <= hi].max()
        assert r.n_outliers == int(((v < lo) | (v > hi)).sum())


@SETTINGS
@given(rows=ROWS)
def test_whole_table_quantiles_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    vals = np.array([v for _, v in rows if v is not None], dtype=float)
    got = quantile_summary(df, [], "v", {"p": 0.3, "median": 0.5}, buckets=3).collect()
    if len(vals) == 0:
        assert got == []
        return
    r = got[0]
    assert r.n == len(vals) and r.total == int(vals.sum())
    assert np.isclose([r.p, r.median], np.quantile(vals, [0.3, 0.5])).all()


@SETTINGS
@given(rows=ROWS, n=st.integers(1, 4))
def test_top_n_keeps_exactly_the_ranked_rows(spark, rows, n):
    counts = {}
    for g, _ in rows:
        counts[g] = counts.get(g, 0) + 1
    df = spark.createDataFrame(sorted(counts.items()), "w string, c long")
    got = {r.w for r in top_n_with_ties(df, n, "c").collect()}
    expected = {w for w, c in counts.items() if 1 + sum(1 for x in counts.values() if x > c) <= n}
    assert got == expected
