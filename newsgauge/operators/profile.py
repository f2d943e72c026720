"""Table profiling: shape, types, example values and missing-value counts.

Both operators read the table once with a single aggregation (partial
aggregates per task, one tiny shuffle), then turn the one wide result row into
one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.operators.reshape import unpivot


def profile_table(df: DataFrame, order_col: str) -> DataFrame:
    """One row per column: ``position, name, type, rows, example``.

    ``example`` is the column's value, as a string, on the row with the
    smallest ``order_col`` among rows where the value is present; null when
    the column is entirely null.  ``rows`` is the table's row count.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(fields):
        value = F.col(field.name).cast("string")
        key = F.when(F.col(field.name).isNotNull(), F.col(order_col))
        aggs.append(F.min_by(value, key).alias(f"_e{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("name"),
                     F.lit(f.dataType.simpleString()).alias("type"),
                     F.col(f"_e{i}").alias("example"))
            for i, f in enumerate(fields)]
    return (wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*rows)).alias("_c"))
            .select(F.col("_c.position").cast("int").alias("position"), "_c.name", "_c.type",
                    "rows", "_c.example"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``name, n_null``.  Empty strings and NaN count as present."""
    names = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)])
    renamed = wide.select(*[F.col(f"_n{i}").alias(c) for i, c in enumerate(names)])
    return unpivot(renamed, [], names, "name", "n_null")
