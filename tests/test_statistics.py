"""Statistical reports against brute-force computations on collected rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsgauge import reports
from newsgauge.operators.statistics import welch_t_test
from newsgauge.plans import cleaning, models
from newsgauge.schema import COMMENT_COUNT, MEASURE_PAIRS, MEASURES, REACTIONS, SHARES


def _t_two_sided_p(t, df, steps=4000):
    """Two-sided tail probability of Student's t by Simpson's rule on the density."""
    c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)

    def dens(x):
        return math.exp(c - (df + 1) / 2 * math.log1p(x * x / df))
    a = abs(t)
    h = a / steps
    s = dens(0) + dens(a) + sum((4 if i % 2 else 2) * dens(i * h) for i in range(1, steps))
    return max(0.0, 1.0 - 2 * s * h / 3)


@pytest.fixture(scope="module")
def clean(spark, sf_medium):
    return reports.clean_articles(spark, sf_medium)


def _values(clean, measure, flag):
    return np.array([r[0] for r in clean.where((F.col("top_article") == flag)
                                               & F.col(measure).isNotNull())
                     .select(measure).collect()], dtype=float)


def test_welch_tests_match_brute_force(spark, sf_medium, clean):
    got = {r.measure: r for r in reports.top_article_t_tests(spark, sf_medium).collect()}
    assert set(got) == set(MEASURES)
    for m in MEASURES:
        x, y = _values(clean, m, "Yes"), _values(clean, m, "No")
        a, b = x.var(ddof=1) / len(x), y.var(ddof=1) / len(y)
        t = (x.mean() - y.mean()) / math.sqrt(a + b)
        df = (a + b) ** 2 / (a * a / (len(x) - 1) + b * b / (len(y) - 1))
        r = got[m]
        assert r.mean_yes == pytest.approx(x.mean(), rel=1e-9)
        assert r.mean_no == pytest.approx(y.mean(), rel=1e-9)
        assert r.t == pytest.approx(t, rel=1e-9)
        assert r.df == pytest.approx(df, rel=1e-9)
        assert r.p_value == pytest.approx(_t_two_sided_p(t, df), rel=1e-4, abs=1e-12)
        assert r.ci_low < x.mean() - y.mean() < r.ci_high


def test_swapping_groups_negates_t(clean):
    ab = {r.measure: r for r in welch_t_test(clean, "top_article", "Yes", "No", MEASURES).collect()}
    ba = {r.measure: r for r in welch_t_test(clean, "top_article", "No", "Yes", MEASURES).collect()}
    for m in MEASURES:
        assert ba[m].t == pytest.approx(-ab[m].t)
        assert ba[m].p_value == pytest.approx(ab[m].p_value)
        assert ba[m].ci_low == pytest.approx(-ab[m].ci_high)


def test_welch_null_rules(spark):
    df = spark.createDataFrame([("Yes", 1.0), ("Yes", 1.0), ("No", 1.0), ("No", 1.0), ("No", 2.0)],
                               "g string, v double")
    r = welch_t_test(df, "g", "Yes", "No", ["v"]).first()
    assert r.t is not None
    same = welch_t_test(df.where("v = 1.0"), "g", "Yes", "No", ["v"]).first()
    assert (same.t, same.df, same.p_value, same.ci_low) == (None, None, None, None)
    single = welch_t_test(df.where("g = 'No' or v = 1.0").limit(3), "g", "Yes", "No", ["v"]).first()
    assert single.mean_yes == 1.0


def test_welch_by_source_matches_brute_force(spark, sf_medium, clean):
    rows = reports.welch_tests_by_source(spark, sf_medium).where(
        F.col("source_name") == "Meridian Daily").collect()
    got = {r.measure: r for r in rows}
    part = clean.where(F.col("source_name") == "Meridian Daily")
    for m in MEASURES:
        x, y = _values(part, m, "Yes"), _values(part, m, "No")
        assert got[m].mean_yes == pytest.approx(x.mean())
        a, b = x.var(ddof=1) / len(x), y.var(ddof=1) / len(y)
        assert got[m].t == pytest.approx((x.mean() - y.mean()) / math.sqrt(a + b))


def test_correlations_match_numpy(spark, sf_medium, clean):
    got = {(r.top_article, r.x, r.y): r for r in reports.engagement_correlation(spark, sf_medium).collect()}
    assert len(got) == 9
    for group in ("All", "Yes", "No"):
        part = clean if group == "All" else clean.where(F.col("top_article") == group)
        for x, y in MEASURE_PAIRS:
            pairs = np.array([(r[0], r[1]) for r in part.select(x, y).dropna().collect()], dtype=float)
            r = np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1]
            row = got[(group, x, y)]
            assert row.n == len(pairs)
            assert row.r == pytest.approx(r, rel=1e-9)
            n = len(pairs)
            t = r * math.sqrt((n - 2) / (1 - r * r))
            assert row.p_value == pytest.approx(_t_two_sided_p(t, n - 2), rel=1e-4, abs=1e-12)


def test_density_matches_brute_force(spark, sf_small):
    clean = reports.clean_articles(spark, sf_small)
    got = reports.engagement_density(spark, sf_small).where(
        (F.col("category") == SHARES) & (F.col("top_article") == "No")).orderBy("point").collect()
    v = np.log10(_values(clean.where(F.col(SHARES) > 0), SHARES, "No"))
    n = len(v)
    q1, q3 = np.quantile(v, [0.25, 0.75])
    lo = min(v.std(ddof=1), (q3 - q1) / 1.34) or v.std(ddof=1)
    h = 0.9 * lo * n ** -0.2
    xs = v.min() + np.arange(512) * (v.max() - v.min()) / 511
    dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 512
    assert [r.x for r in got] == pytest.approx(list(xs), rel=1e-12)
    assert [r.density for r in got] == pytest.approx(list(dens), rel=1e-9)


def test_logit_matches_newton(spark, sf_small):
    clean = reports.clean_articles(spark, sf_small)
    rows = clean.where(F.col("top_article").isNotNull()).select(
        "top_article", REACTIONS, COMMENT_COUNT, SHARES).dropna().collect()
    y = np.array([1.0 if r[0] == "Yes" else 0.0 for r in rows])
    X = np.array([[1.0, math.log10(1 + r[1]), math.log10(1 + r[2]), math.log10(1 + r[3])]
                  for r in rows])
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (y - p)
        hess = X.T @ (X * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(hess, grad)
    got = {r.term: r.coefficient for r in models.top_article_logit(clean).collect()}
    assert [got[t] for t in ["intercept", "log_reactions", "log_comments", "log_shares"]] == \
        pytest.approx(list(beta), rel=1e-5, abs=1e-7)


def test_logit_separable_gives_null(spark, sf_small):
    clean = reports.clean_articles(spark, sf_small)
    separated = clean.withColumn(
        "top_article", F.when(F.col(REACTIONS) > 5, "Yes").otherwise("No"))
    got = models.top_article_logit(separated).collect()
    assert len(got) == 4 and all(r.coefficient is None for r in got)


def test_classifier_scores_every_article(spark, sf_medium):
    scored = reports.interest_text_classifier(spark, sf_medium)
    clean_rows = reports.clean_articles(spark, sf_medium).count()
    assert scored.count() == clean_rows
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0
    acc = models.held_out_accuracy(scored).first()
    assert acc.articles > 100
    # Invented prose carries little signal; the model must not do worse
    # than always answering the majority label by more than a few points.
    assert acc.accuracy >= acc.majority_rate - 0.05


def test_totals_and_interest(spark, sf_small):
    totals = cleaning.with_totals(reports.clean_articles(spark, sf_small))
    assert totals.where(F.col("interested").isNull() != F.col("total_engagements").isNull()).count() == 0
