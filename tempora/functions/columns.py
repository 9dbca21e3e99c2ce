"""Column references that survive unusual column names.

``F.col("a.b")`` reads a nested field and ``F.col("a b")`` is fine, but a name
with a dot must be quoted with backticks to mean a top-level column. Every
operator in the package goes through :func:`col` so that business keys and
attributes may carry any name.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=4096)
def col(name: str) -> Column:
    """A top-level column by its exact name.

    A column reference is an immutable, unresolved expression, so one object
    per name is reused; building it costs a round trip to the JVM.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def cols(names: Iterable[str]) -> list[Column]:
    """Top-level columns by exact name, in the given order."""
    return [col(n) for n in names]
