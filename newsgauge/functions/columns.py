"""Column expressions shared by the analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The value without leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def all_null(cols: Iterable[str | Column]) -> Column:
    """True when every listed column is null."""
    cond = None
    for c in cols:
        term = col(c).isNull()
        cond = term if cond is None else cond & term
    return cond


def not_in_keep_null(c: str | Column, values: Iterable) -> Column:
    """True unless the value is one of ``values``; a null value is kept.

    SQL's ``NOT IN`` is unknown for a null operand and drops the row; a
    membership test that is never unknown keeps it.
    """
    return ~F.coalesce(col(c).isin(list(values)), F.lit(False))


def yes_no(c: str | Column, yes=1, no=0) -> Column:
    """Recode two codes to ``'Yes'`` and ``'No'``; anything else is null."""
    value = col(c)
    return F.when(value == yes, F.lit("Yes")).when(value == no, F.lit("No"))


def above_label(c: str | Column, threshold) -> Column:
    """``'Yes'`` above the threshold, ``'No'`` otherwise, null when unknown."""
    value = col(c)
    return F.when(value > threshold, F.lit("Yes")).when(value <= threshold, F.lit("No"))


def log10_positive(c: str | Column) -> Column:
    """log10 of a positive value; null for zero, negative or missing values."""
    value = col(c)
    return F.when(value > 0, F.log10(value))

