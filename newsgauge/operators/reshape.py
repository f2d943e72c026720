"""Reshaping between wide and long forms, and stacking tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], key: str,
            value: str) -> DataFrame:
    """Wide to long: one row per input row and value column, nulls kept.

    The value columns must share a type (cast them first otherwise).
    """
    return df.unpivot(list(ids), list(values), key, value)


def pivot_values(df: DataFrame, ids: Sequence[str], key: str, value: str,
                 keys: Sequence, fill=None, check_unique: bool = True) -> DataFrame:
    """Long to wide: one column per listed key value, one row per id set.

    An absent cell is null, or ``fill`` when given.  Like a spread, a repeated
    ``(ids, key)`` pair is an error when ``check_unique``; the check rides on
    the same aggregation as a per-cell row count.
    """
    grouped = df.groupBy(*ids).pivot(key, list(keys))
    if not check_unique:
        out = grouped.agg(F.first(value))
    else:
        wide = grouped.agg(F.first(value).alias("v"), F.count(F.lit(1)).alias("n"))
        cells = [str(k) for k in keys]
        dup = F.greatest(*[F.coalesce(F.col(f"{c}_n"), F.lit(0)) for c in cells]) \
            if len(cells) > 1 else F.coalesce(F.col(f"{cells[0]}_n"), F.lit(0))
        checked = wide.where(
            F.when(dup > 1, F.raise_error(F.lit("pivot_values: repeated key in one cell"))).isNull())
        out = checked.select(*ids, *[F.col(f"{c}_v").alias(c) for c in cells])
    if fill is not None:
        out = out.fillna(fill, subset=[str(k) for k in keys])
    return out


def transpose_table(df: DataFrame, label_col: str, value_cols: Sequence[str],
                    labels: Sequence[str], name_col: str = "series") -> DataFrame:
    """Swap rows and columns of a small aggregate.

    Each input row is named by ``label_col``; the output has one row per value
    column (named in ``name_col``) and one column per listed label.  It stays a
    distributed unpivot followed by a pivot.
    """
    long = unpivot(df.select(label_col, *value_cols), [label_col], list(value_cols),
                   name_col, "_value")
    return pivot_values(long, [name_col], label_col, "_value", list(labels))


def union_rows(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
