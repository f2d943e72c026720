"""Exact quantiles, summaries and box statistics per group.

Values are first collapsed to ``(group, value, count)`` with a partial
aggregation, so a publisher holding a third of the feed still sends only its
distinct values through the shuffle; those counts are checkpointed once and
every later step reads them.

Ranking never puts a whole group into one task.  An approximate quantile
sketch per group (bounded in size) cuts the group's distinct values into
buckets; each bucket ranks its own values in a window, and the buckets'
sizes -- a few rows per group -- turn those local ranks into the group's
0-based order-statistic positions.  Quantiles, fences and outlier counts are
then aggregates with partial aggregation, joined to one small row per group.

Quantiles interpolate linearly between order statistics at position
``(n - 1) p`` (0-based), the usual "type 7" definition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.session import work_dir

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Value buckets per group at least, distinct values that a bucket should hold at
# most, and the accuracy of the sketch that places the buckets.
BUCKETS = 16
BUCKET_VALUES = 100_000
SKETCH_ACCURACY = 10_000

_ALL = "_all"


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """``group_cols, value, _c``: how often each non-null value occurs."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))


def saved_counts(counts: DataFrame) -> DataFrame:
    """Checkpoint a value-count table so each later pass reads it, not the input."""
    work_dir(counts.sparkSession)
    return counts.checkpoint(eager=True)


def join_per_group(rows: DataFrame, per_group: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Attach one small row per group to many rows, matching null keys too."""
    keys = list(keys)
    renamed = per_group.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                               *[c for c in per_group.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        term = F.col(k).eqNullSafe(F.col(f"_key{i}"))
        cond = term if cond is None else cond & term
    return rows.join(renamed, cond, how).drop(*[f"_key{i}" for i in range(len(keys))])


def buckets_for(counts: DataFrame, group_cols: Sequence[str]) -> int:
    """As many buckets as the group with the most distinct values needs."""
    largest = counts.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    return min(SKETCH_ACCURACY, max(BUCKETS, ceil(largest / BUCKET_VALUES)))


def group_positions(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                    buckets: int | None = None) -> DataFrame:
    """Add each value's 0-based position span ``[_lo, _hi)`` and the group size ``_n``.

    A row with a null value (a count of dropped values) takes no position.
    Without ``buckets`` their number follows the largest group.
    """
    group_cols = list(group_cols)
    buckets = buckets or buckets_for(counts, group_cols)
    v = F.col(value_col)
    cuts = [i / buckets for i in range(1, buckets)]
    sketch = (counts.where(v.isNotNull()).groupBy(*group_cols)
              .agg(F.percentile_approx(value_col, cuts, SKETCH_ACCURACY).alias("_bounds")))
    bucket = F.when(v.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.col("_bounds"), lambda b: b < v)))
    bucketed = (join_per_group(counts, sketch, group_cols, "left")
                .withColumn("_bucket", bucket.cast("int")).drop("_bounds"))
    kept = F.when(v.isNotNull(), F.col("_c"))
    sizes = bucketed.groupBy(*group_cols, "_bucket").agg(
        F.coalesce(F.sum(kept), F.lit(0)).alias("_size"))
    order = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = sizes.select(
        *group_cols, "_bucket",
        (F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_size")).alias("_offset"),
        F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding,
                                              Window.unboundedFollowing)).alias("_n"))
    local = F.sum(kept).over(Window.partitionBy(*group_cols, "_bucket").orderBy(value_col)
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    positioned = join_per_group(bucketed.withColumn("_local", local), offsets,
                                group_cols + ["_bucket"])
    return (positioned
            .withColumn("_hi", F.when(v.isNotNull(), F.col("_offset") + F.col("_local")))
            .withColumn("_lo", F.col("_hi") - F.col("_c"))
            .withColumn("_n", F.when(F.col("_n") > 0, F.col("_n")))
            .drop("_offset", "_local", "_bucket"))


def _at_position(position, value_col: str):
    """The value whose span ``[_lo, _hi)`` holds a 0-based position."""
    hit = (F.col("_lo") <= position) & (position < F.col("_hi"))
    return F.when(hit, F.col(value_col))


def interpolated_quantile(p: float, value_col: str):
    """Aggregate: the ``p`` quantile of a group, grouped by (group, ``_n``)."""
    pos = (F.col("_n") - 1) * F.lit(p)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    lo_value = F.max(_at_position(lo, value_col)).cast("double")
    hi_value = F.max(_at_position(hi, value_col)).cast("double")
    return lo_value + (pos - lo) * (hi_value - lo_value)


def quantile_summary(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: Mapping[str, float] = QUARTILES, buckets: int | None = None) -> DataFrame:
    """Per group: ``n``, ``min``, ``max``, ``total`` and each named quantile.

    ``total`` is the sum of the values (exact for integers).  Groups with no
    non-null value are absent; without groups the whole table is one group
    (one row, or none when there is no value).
    """
    group_cols = list(group_cols)
    source = df if group_cols else df.withColumn(_ALL, F.lit(1))
    keys = group_cols or [_ALL]
    counts = saved_counts(value_counts(source, keys, value_col))
    positioned = group_positions(counts, keys, value_col, buckets)
    aggs = [F.min(value_col).alias("min"), F.max(value_col).alias("max"),
            F.sum(F.col(value_col) * F.col("_c")).alias("total")]
    aggs += [interpolated_quantile(p, value_col).alias(name) for name, p in probs.items()]
    out = positioned.groupBy(*keys, "_n").agg(*aggs).withColumnRenamed("_n", "n")
    return out if group_cols else out.drop(_ALL)


def global_quantile_summary(df: DataFrame, value_col: str,
                            probs: Mapping[str, float] = QUARTILES,
                            buckets: int | None = None) -> DataFrame:
    """Exact quantiles of a whole column (see :func:`quantile_summary`)."""
    return quantile_summary(df, [], value_col, probs, buckets)


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per group: ``n, lower, q1, median, q3, upper, n_outliers``.

    With ``iqr = q3 - q1``, ``lower`` is the smallest value at or above
    ``q1 - 1.5 iqr``, ``upper`` the largest at or below ``q3 + 1.5 iqr``, and
    ``n_outliers`` counts values outside those fences.  Groups with no
    non-null value are absent.
    """
    return box_stats_from_counts(value_counts(df, group_cols, value_col), group_cols,
                                 value_col).drop("n_null")


def box_stats_from_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str,
                          buckets: int | None = None) -> DataFrame:
    """:func:`box_stats` from ``(group, value, _c)`` rows.

    Rows with a null value take no part in the statistics; their counts are
    added up in ``n_null``.  A group holding only such rows gets null
    statistics.
    """
    group_cols = list(group_cols)
    positioned = group_positions(saved_counts(counts), group_cols, value_col, buckets)
    v = F.col(value_col).cast("double")
    stats = positioned.groupBy(*group_cols, "_n").agg(
        interpolated_quantile(0.25, value_col).alias("q1"),
        interpolated_quantile(0.5, value_col).alias("median"),
        interpolated_quantile(0.75, value_col).alias("q3"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("n_null"))
    iqr = F.col("q3") - F.col("q1")
    fenced = (join_per_group(positioned.select(*group_cols, value_col, "_c"),
                             stats.withColumnRenamed("_n", "n"), group_cols)
              .withColumn("_flo", F.col("q1") - 1.5 * iqr)
              .withColumn("_fhi", F.col("q3") + 1.5 * iqr))
    outside = (v < F.col("_flo")) | (v > F.col("_fhi"))
    return fenced.groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        F.min(F.when(v >= F.col("_flo"), v)).alias("lower"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.max(F.when(v <= F.col("_fhi"), v)).alias("upper"),
        F.when(F.first("n") > 0, F.coalesce(F.sum(F.when(outside, F.col("_c"))), F.lit(0)))
         .cast("long").alias("n_outliers"),
        F.first("n_null").alias("n_null"),
    )
