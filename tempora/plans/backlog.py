"""Merging several waiting batches into a history in one pass.

Each key evolves on its own, so what a run of batches closes and opens follows
from the key's current rows and its winner in each batch, in order:

* the first winner opens a version if the key has no current row (new) or
  differs from one (changed), every later winner if it differs from the one
  before it;
* a changed winner closes what is current by then;
* a full snapshot may end the run; it closes what is current of absent keys.

Current rows and winners are shuffled by key once for the whole run, instead of
once per batch. The result still tells the batches apart: every row carries the
batch whose output it belongs to, so each batch can be published by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from tempora.functions.columns import col, cols
from tempora.functions.compare import NULL_SAFE, any_differs
from tempora.functions.timestamps import timestamp_literal
from tempora.operators.winners import NULL_KEY, latest_per_key, reject_repeated_keys, split_null_keys
from tempora.sources.store import SEG_CURRENT, SEG_OPENED, SEG_SETTLED, SEGMENT
from tempora.spec import REJECT, MergeSpec

#: The batch whose output a row belongs to.
BATCH = "__batch"

#: What a winner does, by number.
ACTIONS = ("new", "changed", "unchanged")
NEW, CHANGED, UNCHANGED = range(3)


def can_merge_together(spec: MergeSpec, source: StructType, target: StructType) -> bool:
    """Whether a winner equal to the one before it is also equal to the version that one left current."""
    spec.check_schemas(source, target)
    same_types = all(source[c].dataType.simpleString() == target[c].dataType.simpleString() for c in spec.tracked)
    return spec.compare == NULL_SAFE and same_types


def _winners(feed: DataFrame, spec: MergeSpec, target: StructType, batch_column: str) -> tuple[DataFrame, DataFrame]:
    """One row per batch and accepted key, and the rows set aside with their ``reason``."""
    ok, null_rows = split_null_keys(feed.withColumn(BATCH, col(batch_column).cast(LongType())), spec.keys)
    rejected, group = null_rows.withColumn("reason", F.lit(NULL_KEY)), [BATCH, *spec.keys]
    merged = [c for c in ok.columns if c not in spec.load_columns]
    if spec.repeated_keys == REJECT:
        accepted, repeated = reject_repeated_keys(ok, group)
        winners, rejected = accepted.select(*cols(merged)), rejected.unionByName(repeated)
    else:
        base = ok.select(*cols(merged))
        winners = latest_per_key(base, group, spec.order_by, spec.tiebreak_columns(base.drop(BATCH).schema))
    if spec.order_by and spec.order_by not in target.fieldNames():
        winners = winners.drop(spec.order_by)
    return winners, rejected


def merge_together(
    current: DataFrame,
    feed: DataFrame,
    effective: Sequence[tuple[int, datetime]],
    spec: MergeSpec,
    actions: Observation,
    closings: Observation,
    *,
    snapshot: bool,
    batch_column: str = "batch_id",
) -> tuple[DataFrame, DataFrame]:
    """What each of several batches stores, and the rows they set aside.

    ``effective``: id and effective time of the batches, both ascending; ``feed``
    holds their rows only. With ``spec.expire_missing`` the last one is a full
    snapshot. ``snapshot``: the last batch stores all current rows.
    ``actions`` collects ``new_<id>``, ``changed_<id>`` and ``unchanged_<id>`` per
    batch, ``closings`` ``current_before``, ``closed_missing`` and ``closed_<id>``.
    """
    keys, target, last = list(spec.keys), current.schema, F.lit(effective[-1][0]).cast(LongType())
    types = {f.name: f.dataType for f in target.fields}
    winners, rejected = _winners(feed, spec, target, batch_column)
    stored = [c for c in current.columns if c not in keys]
    sent = [c for c in winners.columns if c not in (BATCH, *keys)]
    c_type = StructType([StructField(name, types[name]) for name in stored])
    w_type = StructType([StructField(name, winners.schema[name].dataType) for name in sent])
    rows = current.select(
        *cols(keys), F.lit(None).cast(LongType()).alias(BATCH), F.struct(*cols(stored)).alias("__c"), F.lit(None).cast(w_type).alias("__w")
    ).unionByName(winners.select(*cols(keys), BATCH, F.lit(None).cast(c_type).alias("__c"), F.struct(*cols(sent)).alias("__w")))

    # A key's current rows come first, then its winners by batch.
    c, w, batch = F.col("__c"), F.col("__w"), F.col(BATCH)
    ordered = Window.partitionBy(*cols(keys)).orderBy(batch.asc_nulls_first())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def differ(a: Column, b: Column) -> Column:
        return any_differs([(a.getField(t), b.getField(t), types[t]) for t in spec.tracked], spec.compare)

    facts = rows.select(
        "*",
        F.lag(w).over(ordered).alias("__before"),
        F.first(w, ignorenulls=True).over(whole).alias("__first"),
        F.max(c.isNotNull()).over(whole).alias("__has_current"),
        F.max(batch).over(whole).alias("__last"),
    )
    first, before = F.col("__first"), F.col("__before")
    facts = facts.withColumn("__differs", F.max(F.when(c.isNotNull() & first.isNotNull(), differ(first, c))).over(whole))
    changed = F.when(before.isNotNull(), differ(w, before)).otherwise(F.col("__differs"))
    is_new = before.isNull() & ~F.col("__has_current")
    # Batch and action in one number, since every row is compared with each pair of them.
    action = F.when(is_new, NEW).when(changed, CHANGED).otherwise(UNCHANGED)
    facts = facts.withColumn("__did", F.when(w.isNotNull(), batch * len(ACTIONS) + action))
    did = F.col("__did")
    facts = facts.observe(
        actions,
        *(F.count_if(did == number * len(ACTIONS) + a).alias(f"{name}_{number}") for number, _ in effective for a, name in enumerate(ACTIONS)),
    )

    # Without the winners that changed nothing, the next one closes what a row holds.
    changes = facts.where(c.isNotNull() | (did % len(ACTIONS) != UNCHANGED))
    closed_by = F.when(c.isNotNull(), F.min(batch).over(whole)).otherwise(F.lead(batch).over(ordered))
    changes = changes.withColumn("__closed_by", closed_by)
    missing = F.lit(False)
    if spec.expire_missing:
        missing = F.col("__closed_by").isNull() & ~F.col("__last").eqNullSafe(last)
    changes = changes.select(
        *cols(keys), batch, "__c", "__w", missing.alias("__missing"), F.when(missing, last).otherwise(F.col("__closed_by")).alias("__until")
    )
    until = F.col("__until")

    def part(of: Column, segment: str) -> Column:
        return F.struct(of.alias("batch"), F.lit(segment).alias("segment"))

    # The last batch's own versions are among the current rows of its snapshot.
    opens = w.isNotNull() & (batch != last) if snapshot else w.isNotNull()
    parts = [F.when(opens, part(batch, SEG_OPENED)), F.when(until.isNotNull(), part(until, SEG_SETTLED))]
    if snapshot:
        parts.append(F.when(until.isNull(), part(last, SEG_CURRENT)))
    observed = [
        F.count_if(c.isNotNull()).alias("current_before"),
        F.count_if(F.col("__missing")).alias("closed_missing"),
        *(F.count_if(until == number).alias(f"closed_{number}") for number, _ in effective),
    ]
    part_of = F.explode(F.filter(F.array(*parts), lambda p: p.isNotNull())).alias("__part")
    out = changes.observe(closings, *observed).select(*cols(keys), batch, "__c", "__w", part_of)
    segment = F.col("__part.segment")

    def time(of: Column, dtype: DataType) -> Column:
        """The effective time of a batch."""
        pairs = ((F.lit(number).cast(LongType()), timestamp_literal(at, dtype)) for number, at in effective)
        return F.create_map(*(part for pair in pairs for part in pair))[of]

    def value(name: str) -> Column:
        if name in keys:
            return col(name)
        if name == spec.start_column:
            opened = time(batch, types[name])
        elif name == spec.end_column:
            opened = timestamp_literal(spec.high_date, types[name])
        elif name == spec.current_column:
            opened = F.lit(True)
        else:
            opened = w.getField(name).cast(types[name]) if name in sent else F.lit(None).cast(types[name])
        kept = F.when(c.isNotNull(), c.getField(name)).otherwise(opened)
        if name == spec.end_column:
            kept = F.when(segment == SEG_SETTLED, time(F.col("__part.batch"), types[name])).otherwise(kept)
        elif name == spec.current_column:
            kept = F.when(segment == SEG_SETTLED, F.lit(False)).otherwise(kept)
        return kept.alias(name)

    return out.select(*(value(name) for name in current.columns), F.col("__part.batch").alias(BATCH), segment.alias(SEGMENT)), rejected
