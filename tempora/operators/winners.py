"""Reducing a source batch to at most one row per business key.

Two policies:

* :func:`latest_per_key` keeps the row with the greatest ordering value per key
  (NULL loses), then the greatest tie-break values in order (NULL loses). It is
  written as ``max_by`` over an ordering struct, a hash aggregate with partial
  aggregation: every map task reduces its share of a key to one row before the
  shuffle, so a key that holds a third of the batch costs no more than any
  other. A ``row_number`` window would instead send every row of the hot key to
  one task.
* :func:`reject_repeated_keys` accepts a key only when all its rows are exact
  copies of one row; every row of a key with two or more distinct rows is
  rejected. Distinctness is decided by the minimum and maximum of the whole row
  per key, again a partially aggregated hash aggregate.

Strings order by UTF-8 bytes, which is code point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from tempora.functions.columns import col, cols

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"


def any_key_null(keys: Sequence[str]) -> Column:
    """TRUE when any key column is NULL."""
    out = None
    for k in keys:
        term = col(k).isNull()
        out = term if out is None else (out | term)
    return out


def split_null_keys(source: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every key part set, and rows with a NULL key part."""
    bad = any_key_null(keys)
    return source.where(~bad), source.where(bad)


def _orderable_form(c: Column, dtype: DataType) -> Column:
    """An expression with the same equality as ``c`` that Spark can order."""
    if isinstance(dtype, MapType):
        return F.array_sort(F.map_entries(c))
    return c


def _value_struct(df: DataFrame, names: Sequence[str]) -> Column:
    return F.struct(*[col(n).alias(n) for n in names])


def latest_per_key(
    source: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """One row per key: greatest ``order_by`` (NULL last), then greatest tie-breaks.

    Output has the source's columns in the source's order. Rows still tied on
    every ordering column are expected to be exact copies, so which copy is
    taken does not matter.
    """
    keys = list(keys)
    others = [c for c in source.columns if c not in keys]
    if not others:
        return source.select(*cols(keys)).distinct()
    order_fields = ([order_by] if order_by else []) + [c for c in tiebreak if c != order_by]
    if not order_fields:
        order_fields = others
    types = {f.name: f.dataType for f in source.schema.fields}
    ordering = F.struct(
        *[_orderable_form(col(c), types[c]).alias(f"o{i}") for i, c in enumerate(order_fields)]
    )
    winners = source.groupBy(*cols(keys)).agg(F.max_by(_value_struct(source, others), ordering).alias("__w"))
    by_name = {k: col(k) for k in keys}
    by_name.update({c: F.col("__w").getField(c).alias(c) for c in others})
    return winners.select(*[by_name[c] for c in source.columns])


def _comparable_row(df: DataFrame, names: Sequence[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[_orderable_form(col(n), types[n]).alias(n) for n in names])


def reject_repeated_keys(source: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split keys into accepted (one distinct row) and rejected (several).

    Returns ``(accepted, rejected)``: ``accepted`` has one row per accepted key
    with the source's columns; ``rejected`` has every source row of a rejected
    key, repeats kept, plus ``reason = 'repeated_key'``. NULL is equal to NULL
    and NaN to NaN when rows are compared.
    """
    keys = list(keys)
    others = [c for c in source.columns if c not in keys]
    if not others:
        return source.select(*cols(keys)).distinct(), source.limit(0).withColumn("reason", F.lit(REPEATED_KEY))
    row = _comparable_row(source, others)
    per_key = source.groupBy(*cols(keys)).agg(
        F.min(row).alias("__lo"),
        F.max(row).alias("__hi"),
        F.max_by(_value_struct(source, others), row).alias("__w"),
    )
    single = F.col("__lo").eqNullSafe(F.col("__hi"))
    by_name = {k: col(k) for k in keys}
    by_name.update({c: F.col("__w").getField(c).alias(c) for c in others})
    accepted = per_key.where(single).select(*[by_name[c] for c in source.columns])
    repeated = per_key.where(~single).select(*cols(keys))
    rejected = source.join(repeated, keys, "left_semi").withColumn("reason", F.lit(REPEATED_KEY))
    return accepted, rejected


def distinct_row_counts(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: ``rows`` (with repeats) and ``distinct_rows`` (NULL equal to NULL).

    Counting each distinct row first is a partially aggregated hash aggregate,
    so exact copies collapse on the map side before the shuffle.
    """
    per_row = df.groupBy(*cols(df.columns)).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy(*cols(group)).agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
