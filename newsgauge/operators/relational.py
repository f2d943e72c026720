"""Projections and filters that take more than one Spark call."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_by_name(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Keep named columns; a mapping renames ``{new: old}``."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(old).alias(new) for new, old in columns.items()])
    return df.select(*columns)


def select_by_position(df: DataFrame, positions: Sequence[int] | range,
                       drop: bool = False) -> DataFrame:
    """Keep (or drop) columns by 1-based position in the schema."""
    names = df.columns
    chosen = [names[p - 1] for p in positions]
    if drop:
        return df.drop(*chosen)
    return df.select(*chosen)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row equal to the whole table's maximum of ``column``.

    The maximum is a scalar subquery over the whole input, so filtering the
    result further (by source, say) never changes which value is the maximum.
    """
    top = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == top)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key set, null keys forming their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
