"""Keeping every core busy on text work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over more tasks when the input has fewer than the cluster's cores.

    Tokenizing article bodies is the costliest step per row.  A feed stored
    in a few large files (one Parquet row group, one gzip file) arrives as a
    few tasks; a round-robin repartition then lets every core tokenize.  A
    feed already split finer than the cluster's parallelism is left as it
    is, so large inputs pay no extra shuffle.  Call it on scans and row-level
    transformations only: asking a plan with shuffles for its partition count
    would run those shuffles.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) leave the
        # layout to the server.
        return df
    if current >= target:
        return df
    return df.repartition(target)
