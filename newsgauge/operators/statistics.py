"""Two-sample tests, correlations, kernel densities and log-grid counts.

Each test reduces the data with one aggregation of counts, means and
variances (partial aggregates per task, so skewed groups cost nothing extra)
and computes statistics, p-values and intervals on the aggregated rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.distributions import t_critical, t_two_sided_p
from newsgauge.operators.quantiles import (group_positions, interpolated_quantile, join_per_group,
                                           saved_counts, value_counts)
from newsgauge.operators.reshape import unpivot


def welch_t_test(df: DataFrame, label_col: str, first: str, second: str,
                 value_cols: Sequence[str], by: Sequence[str] = (), conf: float = 0.99,
                 measure_col: str = "measure") -> DataFrame:
    """Welch's unequal-variance t-test of ``first`` minus ``second``.

    One row per measure (and ``by`` group): ``mean_yes, mean_no, t, df,
    p_value, ci_low, ci_high`` where "yes" is the ``first`` label.  Only
    non-null values count.  t and what follows from it are null when a group
    has fewer than two values or both variances are zero.
    """
    by = list(by)
    long = unpivot(df.select(*by, label_col, *[F.col(c).cast("double").alias(c) for c in value_cols]),
                   by + [label_col], list(value_cols), measure_col, "_v")
    in_first = F.col(label_col) == F.lit(first)
    in_second = F.col(label_col) == F.lit(second)
    agg = long.groupBy(*by, measure_col).agg(
        F.count(F.when(in_first, F.col("_v"))).alias("n1"),
        F.avg(F.when(in_first, F.col("_v"))).alias("mean_yes"),
        F.var_samp(F.when(in_first, F.col("_v"))).alias("v1"),
        F.count(F.when(in_second, F.col("_v"))).alias("n2"),
        F.avg(F.when(in_second, F.col("_v"))).alias("mean_no"),
        F.var_samp(F.when(in_second, F.col("_v"))).alias("v2"),
    )
    return _welch_from_moments(agg, by + [measure_col], conf)


def _welch_from_moments(agg: DataFrame, keys: Sequence[str], conf: float) -> DataFrame:
    a = F.col("v1") / F.col("n1")
    b = F.col("v2") / F.col("n2")
    valid = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((F.col("v1") > 0) | (F.col("v2") > 0))
    with_ab = agg.withColumn("_a", F.when(valid, a)).withColumn("_b", F.when(valid, b))
    se = F.sqrt(F.col("_a") + F.col("_b"))
    diff = F.col("mean_yes") - F.col("mean_no")
    dof = (F.pow(F.col("_a") + F.col("_b"), 2)
           / (F.pow(F.col("_a"), 2) / (F.col("n1") - 1) + F.pow(F.col("_b"), 2) / (F.col("n2") - 1)))
    stats = (with_ab.withColumn("t", F.when(valid, diff / se))
             .withColumn("df", F.when(valid, dof))
             .withColumn("_se", F.when(valid, se)))
    stats = stats.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))
    stats = stats.withColumn("_crit", t_critical(F.col("df"), conf))
    return stats.select(
        *keys, "mean_yes", "mean_no", "t", "df", "p_value",
        (diff - F.col("_crit") * F.col("_se")).alias("ci_low"),
        (diff + F.col("_crit") * F.col("_se")).alias("ci_high"))


def correlation_matrix(df: DataFrame, pairs: Sequence[tuple[str, str]], group_col: str,
                       all_label: str = "All") -> DataFrame:
    """Pearson r with its two-sided p-value for each pair of columns.

    Rows come overall (``group_col`` = ``all_label``) and per non-null group
    value, from one pass: a rollup over the group column.  ``n`` counts rows
    where both values are present; r and p are null when ``n < 3`` or either
    column is constant over those rows.  p tests r = 0 with
    ``t = r sqrt((n - 2) / (1 - r^2))`` on ``n - 2`` degrees of freedom.
    """
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x).cast("double"))
        yv = F.when(both, F.col(y).cast("double"))
        aggs += [F.count(xv).alias(f"n{i}"), F.covar_samp(xv, yv).alias(f"c{i}"),
                 F.var_samp(xv).alias(f"vx{i}"), F.var_samp(yv).alias(f"vy{i}")]
    rolled = df.rollup(group_col).agg(*aggs, F.grouping_id().alias("_gid"))
    kept = rolled.where((F.col("_gid") == 1) | F.col(group_col).isNotNull())
    label = F.when(F.col("_gid") == 1, F.lit(all_label)).otherwise(F.col(group_col).cast("string"))
    rows = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").alias("n"),
                     F.col(f"c{i}").alias("c"), F.col(f"vx{i}").alias("vx"),
                     F.col(f"vy{i}").alias("vy"))
            for i, (x, y) in enumerate(pairs)]
    long = kept.select(label.alias(group_col), F.explode(F.array(*rows)).alias("_p")).select(
        group_col, "_p.*")
    ok = (F.col("n") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                                    F.col("c") / F.sqrt(F.col("vx") * F.col("vy")))))
    with_r = long.withColumn("r", r)
    t = F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r")))
    p = (F.when(F.col("r").isNull(), F.lit(None).cast("double"))
         .when(F.abs(F.col("r")) >= 1.0, F.lit(0.0))
         .otherwise(t_two_sided_p(t, (F.col("n") - 2).cast("double"))))
    return with_r.select(group_col, "x", "y", "n", "r", p.alias("p_value"))


def kde_bandwidth(sd, iqr, n, first_value):
    """Silverman's rule of thumb ``0.9 min(sd, iqr / 1.34) n^-0.2``.

    A zero spread falls back to sd, then to the magnitude of the (constant)
    value, then to 1.
    """
    lo = F.least(sd, iqr / 1.34)
    lo = F.when(lo == 0, sd).otherwise(lo)
    lo = F.when(lo == 0, F.abs(first_value)).otherwise(lo)
    lo = F.when(lo == 0, F.lit(1.0)).otherwise(lo)
    return 0.9 * lo * F.pow(n.cast("double"), F.lit(-0.2))


def kde_density(df: DataFrame, group_cols: Sequence[str], value_col: str,
                points: int = 512) -> DataFrame:
    """Gaussian kernel density of a value per group on an even grid.

    Grid point ``k`` (0 to ``points - 1``) sits at ``min + k (max - min) /
    (points - 1)``.  Values are collapsed to checkpointed distinct
    ``(value, count)`` rows.  The group's size, range, quartiles and mean come
    from one aggregation over their bucketed positions, the standard
    deviation from a second pass about that mean; both are one small row per
    group.  Each distinct value then meets the grid inside its own task (a
    generator, not a join) and the kernel sums are partially aggregated
    there, so only ``groups x points`` partial sums are shuffled.  Groups
    with fewer than two values are absent.
    """
    group_cols = list(group_cols)
    counts = saved_counts(value_counts(df, group_cols, value_col))
    positioned = group_positions(counts, group_cols, value_col)
    v = F.col(value_col).cast("double")
    first = positioned.groupBy(*group_cols, "_n").agg(
        F.min(v).alias("_min"), F.max(v).alias("_max"),
        (F.sum(v * F.col("_c")) / F.col("_n")).alias("_mean"),
        interpolated_quantile(0.25, value_col).alias("_q1"),
        interpolated_quantile(0.75, value_col).alias("_q3")).where(F.col("_n") >= 2)
    spread = join_per_group(counts, first, group_cols).groupBy(*group_cols).agg(
        F.first("_n").alias("_n"), F.first("_min").alias("_min"), F.first("_max").alias("_max"),
        F.first("_q1").alias("_q1"), F.first("_q3").alias("_q3"),
        # Equal values have no spread, whatever the rounding of their mean.
        F.when(F.first("_min") < F.first("_max"),
               F.sqrt(F.sum(F.col("_c") * F.pow(v - F.col("_mean"), 2)) / (F.first("_n") - 1)))
        .otherwise(0.0).alias("_sd"))
    stats = spread.select(*group_cols, "_n", "_min", "_max", kde_bandwidth(
        F.col("_sd"), F.col("_q3") - F.col("_q1"), F.col("_n"), F.col("_min")).alias("_h"))
    grid = join_per_group(counts, stats, group_cols).select(
        *group_cols, value_col, "_c", "_n", "_min", "_max", "_h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / F.lit(points - 1)
    z = (x - F.col(value_col)) / F.col("_h")
    kernel = F.col("_c") * F.exp(-0.5 * z * z)
    summed = grid.groupBy(*group_cols, "point", "_n", "_min", "_max", "_h").agg(
        F.sum(kernel).alias("_s"))
    return summed.select(
        *group_cols, F.col("point").cast("int").alias("point"), x.alias("x"),
        (F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def log_grid_counts(df: DataFrame, pairs: Sequence[tuple[str, str]], group_col: str,
                    width: float = 0.1) -> DataFrame:
    """Rows per cell of a log10 grid for each pair of positive measures.

    ``x_bin = floor(log10(x) / width)``; rows with a zero or null in the pair
    are left out.
    """
    rows = []
    for x, y in pairs:
        ok = (F.col(x) > 0) & (F.col(y) > 0)
        rows.append(F.when(ok, F.struct(
            F.lit(x).alias("x"), F.lit(y).alias("y"),
            F.floor(F.log10(F.col(x)) / F.lit(width)).cast("long").alias("x_bin"),
            F.floor(F.log10(F.col(y)) / F.lit(width)).cast("long").alias("y_bin"))))
    cells = df.select(group_col, F.explode(F.array(*rows)).alias("_cell")) \
        .where(F.col("_cell").isNotNull()).select(group_col, "_cell.*")
    return cells.groupBy(group_col, "x", "y", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("n"))
