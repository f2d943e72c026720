"""Rankings: top-n with ties, category order by median, consecutive row ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.operators.quantiles import quantile_summary
from newsgauge.session import work_dir


def top_n_with_ties(df: DataFrame, n: int, order_col: str,
                    partition_by: Sequence[str] = (), rank_col: str | None = None) -> DataFrame:
    """Rows whose rank by descending ``order_col`` is at most ``n``.

    The rank is 1 + the number of rows (in the same partition) with a larger
    value, so every row tied at the cut is kept.  Spark plans the rank filter
    as a per-task group limit ahead of the shuffle, so only candidate rows
    move.
    """
    window = Window.orderBy(F.desc(order_col))
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(F.desc(order_col))
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.rank().over(window)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def rank_levels(df: DataFrame, label_col: str, measure_col: str,
                partition_by: Sequence[str] = (), rank_col: str = "level_rank") -> DataFrame:
    """Order category labels by the median of a measure, ascending.

    Returns one row per label (and partition): the label, its median and its
    1-based position, ties broken by label.  The medians are exact and
    computed without holding any label's values in one task.
    """
    medians = quantile_summary(df, [*partition_by, label_col], measure_col,
                               {"median": 0.5}).select(*partition_by, label_col, "median")
    window = Window.orderBy("median", label_col)
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy("median", label_col)
    return medians.withColumn(rank_col, F.row_number().over(window))


def add_row_id(df: DataFrame, order_col: str, id_col: str = "row_id",
               buckets: int | None = None) -> DataFrame:
    """Consecutive 1-based ids in ``order_col`` order, without gaps.

    The table is range-partitioned on the order column (with a per-row
    tiebreak, so one heavily repeated value still spreads over tasks) and
    sorted inside each range, so every row's index within its range comes
    from its position in the task.  That layout is checkpointed to the shared
    checkpoint folder: range bounds are sampled anew on each evaluation, and
    the sizes of the ranges (one small row per range) must describe exactly
    the rows that get numbered.  No task ever holds more than its range,
    unlike a window over the whole table.
    """
    spark = df.sparkSession
    work_dir(spark)
    parts = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                           spark.sparkContext.defaultParallelism)
    order = [F.col(order_col).asc_nulls_first(), F.col("_tiebreak")]
    ranged = (df.withColumn("_tiebreak", F.monotonically_increasing_id())
              .repartitionByRange(parts, *order)
              .sortWithinPartitions(*order))
    # Within a task, monotonically_increasing_id is (partition << 33) + index.
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    numbered = (ranged.withColumn("_range", F.spark_partition_id())
                .withColumn("_local", local + 1)
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_range").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset"))
    # One row per range partition: a bounded table, broadcast to every task.
    joined = numbered.join(F.broadcast(offsets), "_range")
    return (joined.withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_offset", "_local", "_tiebreak"))
