"""Opening and closing versions.

* :func:`open_versions` stamps winners as new current versions: start at the
  run's effective time, end NULL or the high date, flag TRUE.
* :func:`closing` marks rows as closed: end at the
  effective time, flag FALSE. Every other row passes through unchanged.
* :func:`expire_missing` is the soft delete: current rows whose key is absent
  from a full snapshot are closed.
* :func:`append_versions` is the bag union into the target's column order.

All of them are projections and joins on the key; none reads closed history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tempora.functions.columns import col, cols
from tempora.functions.timestamps import timestamp_literal
from tempora.operators.current import is_current


def _field_types(schema: StructType) -> dict:
    return {f.name: f.dataType for f in schema.fields}


def conform(df: DataFrame, target: StructType, fill_missing: bool = True) -> DataFrame:
    """Select ``target``'s columns by name, cast to its types.

    Target columns the frame lacks are NULL when ``fill_missing``; the frame's
    other columns are dropped. Columns are matched by name, never by position.
    """
    have = _field_types(df.schema)
    out = []
    for f in target.fields:
        if f.name in have:
            c = col(f.name)
            if have[f.name] != f.dataType:
                c = c.cast(f.dataType)
            out.append(c.alias(f.name))
        elif fill_missing:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"column {f.name!r} is missing")
    return df.select(*out)


def open_versions(
    rows: DataFrame,
    target: StructType,
    start_column: str,
    end_column: str,
    current_column: str,
    at: datetime | str,
    high_date: str | None = None,
) -> DataFrame:
    """New current versions of ``rows`` in ``target``'s schema."""
    types = _field_types(target)
    stamped = rows.select(
        *[col(c) for c in rows.columns if c not in (start_column, end_column, current_column)],
        timestamp_literal(at, types[start_column]).alias(start_column),
        timestamp_literal(high_date, types[end_column]).alias(end_column),
        F.lit(True).alias(current_column),
    )
    return conform(stamped, target)


def closing(df: DataFrame, end_column: str, current_column: str, at_value: Column, when: Column) -> DataFrame:
    """Set end to ``at_value`` and flag to FALSE where ``when`` holds."""
    return df.withColumns(
        {
            end_column: F.when(when, at_value).otherwise(col(end_column)),
            current_column: F.when(when, F.lit(False)).otherwise(col(current_column)),
        }
    )


def expire_missing(
    dim: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    end_column: str,
    current_column: str,
    at: datetime | str,
    small_source: bool = False,
) -> DataFrame:
    """Close current rows whose key equals no non-NULL key of ``source``.

    Rows with FALSE or NULL flags are untouched; no rows are added.
    """
    present = source.select(*cols(keys)).dropna().distinct().withColumn("__present", F.lit(True))
    if small_source:
        present = F.broadcast(present)
    types = _field_types(dim.schema)
    current = F.coalesce(is_current(current_column), F.lit(False))
    joined = dim.where(current).join(present, list(keys), "left")
    out = closing(joined, end_column, current_column, timestamp_literal(at, types[end_column]), F.col("__present").isNull())
    return dim.where(~current).unionByName(out.select(*cols(dim.columns)))


def append_versions(dim: DataFrame, *parts: DataFrame) -> DataFrame:
    """Bag union of ``dim`` and ``parts`` by column name, in ``dim``'s order."""
    out = dim
    for p in parts:
        out = out.unionByName(conform(p, dim.schema))
    return out
