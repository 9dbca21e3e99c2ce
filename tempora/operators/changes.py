"""Matching winners to current versions and classifying them.

The change set of a batch has one row per winner with an ``action``:

* ``NEW``: the key has no current version (closed versions do not count);
* ``CHANGED``: a tracked column differs from at least one current version of
  the key, under the spec's comparison mode;
* ``NO_CHANGE``: otherwise. Untracked differences never open a version.

Keys match by plain equality on every key column, so a NULL key part never
matches and strings match by exact bytes. Null-safe key equality would change
the meaning and add a shuffle.

Plan shape. The current versions are the large side and the winners the small
one. When the caller has proven the batch small (``small_batch``), the current
rows are first cut down to the batch's keys by a broadcast semi join, so the
large side is never shuffled; otherwise both sides are hash partitioned on the
key, the per-key aggregate reuses that partitioning, and AQE may still switch a
join to broadcast at run time from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.columns import col, cols
from tempora.functions.compare import NULL_SAFE, differs
from tempora.operators.current import current_rows

NEW = "NEW"
CHANGED = "CHANGED"
NO_CHANGE = "NO_CHANGE"
ACTION = "action"
OPENING_ACTIONS = (NEW, CHANGED)


def _restrict_to_keys(current: DataFrame, winners: DataFrame, keys: Sequence[str], small_batch: bool) -> DataFrame:
    if not small_batch:
        return current
    return current.join(F.broadcast(winners.select(*cols(keys))), list(keys), "left_semi")


def join_current(
    winners: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    flag: str,
    dim_columns: Sequence[str],
    prefix: str = "dim_",
    small_batch: bool = False,
) -> DataFrame:
    """Each winner with every current version of its key; unmatched winners kept.

    Output: the winner's columns, then ``prefix + c`` for each of
    ``dim_columns`` from the current row (all NULL when unmatched), and
    ``__matched``.
    """
    current = _restrict_to_keys(current_rows(dim, flag), winners, keys, small_batch)
    right = current.select(
        *cols(keys),
        *[col(c).alias(prefix + c) for c in dim_columns],
        F.lit(True).alias("__matched"),
    )
    joined = winners.join(right, list(keys), "left")
    return joined.withColumn("__matched", F.coalesce(F.col("__matched"), F.lit(False)))


def change_flags(
    matched: DataFrame,
    tracked: Sequence[str],
    mode: str = NULL_SAFE,
    prefix: str = "dim_",
    suffix: str = "_changed",
) -> DataFrame:
    """Add one boolean per tracked column (``c + suffix``) and ``any_changed``."""
    types = {f.name: f.dataType for f in matched.schema.fields}
    flags = [
        differs(col(c), col(prefix + c), mode, types.get(c)).alias(c + suffix) for c in tracked
    ]
    out = matched.select("*", *flags)
    any_changed = None
    for c in tracked:
        term = col(c + suffix)
        any_changed = term if any_changed is None else (any_changed | term)
    return out.withColumn("any_changed", any_changed)


def change_set(
    winners: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    flag: str,
    mode: str = NULL_SAFE,
    small_batch: bool = False,
) -> DataFrame:
    """Winners with ``action`` NEW, CHANGED or NO_CHANGE against the current rows.

    Only keys and tracked columns of the current versions are read, so column
    pruning reaches the dimension scan.
    """
    keys, tracked = list(keys), list(tracked)
    types = {f.name: f.dataType for f in winners.schema.fields}
    current = _restrict_to_keys(current_rows(dim, flag), winners, keys, small_batch)
    right = current.select(*cols(keys), *[col(c).alias(f"__t{i}") for i, c in enumerate(tracked)])
    left = winners.select(*cols(keys), *[col(c).alias(f"__s{i}") for i, c in enumerate(tracked)])
    pair_changed = None
    for i, c in enumerate(tracked):
        term = differs(F.col(f"__s{i}"), F.col(f"__t{i}"), mode, types.get(c))
        pair_changed = term if pair_changed is None else (pair_changed | term)
    per_key = (
        left.join(right, keys, "inner")
        .groupBy(*cols(keys))
        .agg(F.max(pair_changed).alias("__changed"))
    )
    action = (
        F.when(F.col("__changed").isNull(), F.lit(NEW))
        .when(F.col("__changed"), F.lit(CHANGED))
        .otherwise(F.lit(NO_CHANGE))
    )
    return winners.join(per_key, keys, "left").select(*cols(winners.columns), action.alias(ACTION))
