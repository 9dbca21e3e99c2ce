"""Selecting versions by their current flag.

A row is current only when its flag is TRUE: a NULL flag is not current, and
the end column is never consulted. The complement keeps NULL-flag rows, which
``~flag`` alone would drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tempora.functions.columns import col


def is_current(flag: str) -> Column:
    """TRUE for current rows, FALSE otherwise (never NULL)."""
    return col(flag).eqNullSafe(True)


def current_rows(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    """Rows whose flag is TRUE, repeats kept, all columns unchanged."""
    return dim.where(is_current(flag))


def settled_rows(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    """Rows whose flag is FALSE or NULL: no merge ever changes them."""
    return dim.where(~is_current(flag))
