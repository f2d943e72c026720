"""The t distribution expressions against published test results."""

import pytest
from pyspark.sql import functions as F

from newsgauge.functions.distributions import t_critical, t_two_sided_p

# (mean_yes, mean_no, t, df, p, ci_low, ci_high) of three published Welch tests
# at 99% confidence; inputs are rounded, so a relative error of 1e-3 is allowed.
PUBLISHED = [
    (311.2073, 100.3862, 3.5356, 1195.8, 0.0004225, 56.98244, 364.65967),
    (815.3929, 326.5356, 3.0275, 1359.4, 0.002512, 72.34738, 905.36718),
    (622.2478, 142.3861, 7.4985, 1192.1, 1.256e-13, 314.7582, 644.9653),
]


@pytest.mark.parametrize("case", PUBLISHED)
def test_published_p_values_and_intervals(spark, case):
    m1, m2, t, df, p, lo, hi = case
    diff = m1 - m2
    se = diff / t
    row = spark.range(1).select(
        t_two_sided_p(F.lit(t), F.lit(df)).alias("p"),
        t_critical(F.lit(df), 0.99).alias("c")).first()
    assert row.p == pytest.approx(p, rel=1e-3)
    assert diff - row.c * se == pytest.approx(lo, rel=1e-3)
    assert diff + row.c * se == pytest.approx(hi, rel=1e-3)


@pytest.mark.parametrize("df,q", [(1.0, 63.65674), (2.0, 9.924843), (10.0, 3.169273),
                                  (30.0, 2.749996)])
def test_critical_values(spark, df, q):
    c = spark.range(1).select(t_critical(F.lit(df), 0.99).alias("c")).first().c
    assert c == pytest.approx(q, rel=1e-6)


def test_null_inputs_give_null(spark):
    row = spark.range(1).select(
        t_two_sided_p(F.lit(None).cast("double"), F.lit(3.0)).alias("p"),
        t_critical(F.lit(None).cast("double"), 0.99).alias("c")).first()
    assert row.p is None and row.c is None
