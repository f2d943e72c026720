"""Student's t distribution as JVM-side column expressions.

Spark SQL has no t distribution, but the regularized incomplete beta function
of Apache Commons Math ships with Spark.  The two-sided tail probability of
``|T| >= t`` with ``df`` degrees of freedom is ``I(df / (df + t^2); df/2, 1/2)``.
Quantiles are found by bisection on that function inside ``aggregate``.  These
expressions run on aggregated rows (one per test), never per article.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bisection steps and bracket for quantiles.
_STEPS = 100
_UPPER = 1.0e7


def _reg_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta ``I(x; a, b)`` from Commons Math."""
    return F.call_function("reflect", F.lit("org.apache.commons.math3.special.Beta"),
                           F.lit("regularizedBeta"), x, a, b).cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic; null when either input is null."""
    t = t.cast("double")
    d = df.cast("double")
    p = _reg_beta(d / (d + t * t), d / 2.0, F.lit(0.5))
    return F.when(t.isNotNull() & d.isNotNull() & (d > 0), p)


def t_critical(df: Column, conf: float) -> Column:
    """The ``(1 + conf) / 2`` quantile of the t distribution with ``df`` degrees.

    Bisection on the two-sided tail probability, which falls monotonically
    from 1 at 0 towards 0; 100 halvings of ``[0, 1e7]`` reach double precision.
    """
    alpha = 1.0 - conf
    d = df.cast("double")

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        p = _reg_beta(d / (d + mid * mid), d / 2.0, F.lit(0.5))
        return F.when(p > alpha, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))) \
                .otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(_UPPER).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), start, step,
                        lambda acc: (acc["lo"] + acc["hi"]) / 2.0)
    return F.when(df.isNotNull() & (df > 0), found)
