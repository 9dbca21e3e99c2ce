"""Change detection between a source value and a stored value.

Two predicates are offered:

* ``null_safe`` (the default): a value differs from another unless both are
  equal or both are NULL. This is SQL's ``IS DISTINCT FROM`` (Spark's ``<=>``
  negated). Strings compare by exact bytes, doubles treat NaN as equal to NaN,
  arrays and structs compare element by element.
* ``legacy``: a literal SQL predicate found in older merge code, kept to
  reproduce histories written with it. A pair counts as changed when both
  sides are NULL, or both are non-NULL and differ; when exactly one side is
  NULL the pair counts as unchanged.

Maps cannot be compared with ``<=>``; they are compared through their sorted
entries. Hashing columns together (``xxhash64``/``concat_ws``) is deliberately
avoided because both skip NULLs, which would make ``('a', NULL)`` equal to
``(NULL, 'a')``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

NULL_SAFE = "null_safe"
LEGACY = "legacy"
MODES = (NULL_SAFE, LEGACY)


def _comparable(c: Column, dtype: DataType | None) -> Column:
    if isinstance(dtype, MapType):
        return F.array_sort(F.map_entries(c))
    return c


def null_safe_differs(a: Column, b: Column, dtype: DataType | None = None) -> Column:
    """TRUE when ``a`` and ``b`` differ, with NULL equal to NULL; never NULL."""
    return ~_comparable(a, dtype).eqNullSafe(_comparable(b, dtype))


def legacy_differs(a: Column, b: Column, dtype: DataType | None = None) -> Column:
    """The legacy predicate: both NULL, or both set and unequal."""
    a, b = _comparable(a, dtype), _comparable(b, dtype)
    both_null = a.isNull() & b.isNull()
    both_set_unequal = a.isNotNull() & b.isNotNull() & ~a.eqNullSafe(b)
    return both_null | both_set_unequal


def differs(a: Column, b: Column, mode: str = NULL_SAFE, dtype: DataType | None = None) -> Column:
    """Per-column change predicate under ``mode`` (``null_safe`` or ``legacy``)."""
    if mode == NULL_SAFE:
        return null_safe_differs(a, b, dtype)
    if mode == LEGACY:
        return legacy_differs(a, b, dtype)
    raise ValueError(f"unknown comparison mode {mode!r}; expected one of {MODES}")


def any_differs(pairs: Sequence[tuple[Column, Column, DataType | None]], mode: str = NULL_SAFE) -> Column:
    """OR of :func:`differs` over ``(source, stored, type)`` triples, grouped as one term."""
    if not pairs:
        raise ValueError("at least one tracked column is required")
    out = None
    for a, b, dtype in pairs:
        term = differs(a, b, mode, dtype)
        out = term if out is None else (out | term)
    return out
