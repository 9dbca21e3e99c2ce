"""The Type 2 merge: ``(dimension, batch) -> next dimension``.

Plan, for a dimension ``D`` and a batch ``S`` stamped at ``at``::

    S ─ reject NULL keys ─ one row per key ─┐
                                            ├─ classify ─┬─ NEW, CHANGED ─ open ─────────┐
    D ─ current rows (keys, tracked) ───────┘            └─ action per key ┐             │
    D ─ current rows ──────────────────── left join on key ────────────────┴─ close ─────┼─ union
    D ─ rows not current (never joined, never shuffled) ─────────────────────────────────┘

* One row per key is picked with a partially aggregated ``max_by`` (see
  :mod:`tempora.operators.winners`), so a hot key is reduced on the map side.
* Only current rows take part in joins; closed history streams straight
  through to the output.
* The batch's row count is an upper bound on its winners. When it is at most
  ``broadcast_rows`` (session setting ``tempora.broadcastRows``), the batch's
  keys are broadcast: the current rows are cut to the batch's keys before
  classification, and the closing join streams the current rows against the
  broadcast per-key actions, so the dimension is never shuffled.
* Above the bound (a large delta, a full snapshot), current rows and winners
  are unioned and hash partitioned on the key once; per-key facts are window
  aggregates over that partitioning and each row yields its output row, so
  the dimension's current rows cross the network exactly once.

The result is lazy; :class:`MergeResult` exposes every intermediate frame so
that the jobs in :mod:`tempora.plans.runs` can persist the change set, count
actions and write the next dimension in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampNTZType, TimestampType

from tempora.functions.columns import col, cols
from tempora.functions.compare import differs
from tempora.functions.timestamps import timestamp_literal
from tempora.operators.changes import ACTION, CHANGED, NEW, NO_CHANGE, OPENING_ACTIONS, change_set
from tempora.operators.current import current_rows, settled_rows
from tempora.operators.history import bag_difference
from tempora.operators.versions import closing, conform, open_versions
from tempora.operators.winners import (
    NULL_KEY,
    any_key_null,
    latest_per_key,
    reject_repeated_keys,
    split_null_keys,
)
from tempora.spec import REJECT, MergeSpec

#: Batches with at most this many rows have their keys broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000

#: Session setting that overrides :data:`DEFAULT_BROADCAST_ROWS`.
BROADCAST_ROWS_CONF = "tempora.broadcastRows"


def broadcast_row_limit(spark) -> int:
    """Largest batch, in rows, whose keys are broadcast (session setting or default)."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))

CLOSE_REASON = "__close_reason"
KIND = "__kind"
KIND_CURRENT = "current"
KIND_OPENED = "opened"
CLOSED_CHANGED = "changed"
CLOSED_MISSING = "missing"


@dataclass
class MergeResult:
    """Every part of one merge, as lazy DataFrames.

    ``rejected``: source rows set aside (``reason`` ``null_key`` or
    ``repeated_key``), with all source columns. ``winners``: one row per
    accepted key. ``change_set``: winners with ``action``. ``settled``: dim
    rows that are not current, passed through. ``touched``: every current row
    after closing (``__kind = 'current'``, ``__close_reason`` NULL when kept)
    and every opened version (``__kind = 'opened'``), computed in one pass.
    ``next_dim``: the whole next dimension.
    """

    spec: MergeSpec
    at: datetime | str
    source: DataFrame
    rejected: DataFrame
    winners: DataFrame
    change_set: DataFrame
    settled: DataFrame
    touched: DataFrame
    small_batch: bool

    @property
    def current_after(self) -> DataFrame:
        """The dim's current rows after closing, with ``__close_reason``."""
        return self.touched.where(F.col(KIND) == KIND_CURRENT).drop(KIND)

    @property
    def opened(self) -> DataFrame:
        """The versions this run opens."""
        return self.touched.where(F.col(KIND) == KIND_OPENED).drop(KIND, CLOSE_REASON)

    @property
    def closed(self) -> DataFrame:
        """Current rows this run closed, for any reason, with their new end."""
        return self.current_after.where(F.col(CLOSE_REASON).isNotNull()).drop(CLOSE_REASON)

    @property
    def kept(self) -> DataFrame:
        """Current rows this run left open."""
        return self.current_after.where(F.col(CLOSE_REASON).isNull()).drop(CLOSE_REASON)

    @property
    def next_current(self) -> DataFrame:
        """The current rows after the run: kept rows and opened versions."""
        return self.kept.unionByName(self.opened)

    @property
    def next_dim(self) -> DataFrame:
        """Every row of the next dimension, in the dimension's column order.

        Reads :attr:`touched` once, so the merge's joins run once.
        """
        return self.settled.unionByName(self.touched.drop(KIND, CLOSE_REASON))

    def action_counts(self) -> dict[str, int]:
        """Winners per action, from one aggregate over the change set."""
        a = F.col(ACTION)
        row = self.change_set.agg(
            F.count_if(a == NEW).alias("new_keys"),
            F.count_if(a == CHANGED).alias("changed_keys"),
            F.count_if(a == NO_CHANGE).alias("unchanged_keys"),
        ).first()
        return {k: int(row[k] or 0) for k in ("new_keys", "changed_keys", "unchanged_keys")}


def batch_stats(source: DataFrame, keys) -> dict[str, int]:
    """Rows and NULL-key rows of a batch, from one aggregate."""
    bad = None
    for k in keys:
        term = col(k).isNull()
        bad = term if bad is None else (bad | term)
    row = source.agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("null_key_rows")).first()
    return {"source_rows": int(row["rows"]), "null_key_rows": int(row["null_key_rows"])}


def create_dimension(source: DataFrame, spec: MergeSpec) -> DataFrame:
    """An empty history for batches like ``source``: its columns, then the control columns.

    The ordering column and the load columns only serve the merge and are left
    out, unless they are keys or tracked.
    """
    kept = {*spec.keys, *spec.tracked}
    unused = {spec.order_by, *spec.load_columns} - kept
    # Histories with a high date hold instants, those with open ends wall-clock times.
    time = TimestampType() if spec.high_date else TimestampNTZType()
    control = [
        StructField(spec.start_column, time),
        StructField(spec.end_column, time),
        StructField(spec.current_column, BooleanType()),
    ]
    payload = [field for field in source.schema.fields if field.name not in unused]
    dimension = source.sparkSession.createDataFrame([], StructType([*payload, *control]))
    spec.check_schemas(source.schema, dimension.schema)
    return dimension


def scd2_merge(
    dim: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    at: datetime | str | None = None,
    *,
    small_batch: bool | None = None,
    broadcast_rows: int | None = None,
    action_observation: Observation | None = None,
) -> MergeResult:
    """Apply one batch to a Type 2 dimension; lazy apart from the size check.

    ``at``: when the changes take effect. ``None`` reads the clock (UTC) once,
    so that all closed and opened versions of the merge share one time; the
    result's ``at`` tells it.
    ``small_batch``: whether the batch is small enough to broadcast its keys.
    ``None`` counts the batch once and compares with ``broadcast_rows``
    (default: the session's ``tempora.broadcastRows`` or 1,000,000).
    ``action_observation``: collects ``new_keys``, ``changed_keys`` and
    ``unchanged_keys`` while the next dimension is computed. It observes the
    per-key actions on a branch of the plan that reads every winner exactly
    once (never inside a broadcast), so counting costs no extra pass.
    """
    spec.check_schemas(source.schema, dim.schema)
    at = datetime.now(timezone.utc).replace(tzinfo=None) if at is None else at
    keys = list(spec.keys)
    target = dim.schema
    if small_batch is None:
        limit = broadcast_row_limit(source.sparkSession) if broadcast_rows is None else broadcast_rows
        small_batch = source.count() <= limit

    ok, null_rows = split_null_keys(source, keys)
    rejected = null_rows.withColumn("reason", F.lit(NULL_KEY))
    merge_cols = [c for c in ok.columns if c not in spec.load_columns]
    if spec.repeated_keys == REJECT:
        accepted, repeated = reject_repeated_keys(ok, keys)
        rejected = rejected.unionByName(repeated)
        winners = accepted.select(*cols(merge_cols))
    else:
        base = ok.select(*cols(merge_cols))
        winners = latest_per_key(base, keys, spec.order_by, spec.tiebreak_columns(base.schema))
    if spec.order_by and spec.order_by not in target.fieldNames():
        winners = winners.drop(spec.order_by)

    end_type = target[spec.end_column].dataType
    at_end = timestamp_literal(at, end_type)
    settled = conform(settled_rows(dim, spec.current_column), target)
    if small_batch or (spec.expire_missing and spec.repeated_keys == REJECT):
        changes, touched = _broadcast_plan(
            dim, ok, winners, spec, at, at_end, small_batch, action_observation
        )
    else:
        changes, touched = _single_shuffle_plan(dim, winners, spec, at, at_end, action_observation)

    return MergeResult(
        spec=spec,
        at=at,
        source=source,
        rejected=rejected,
        winners=winners,
        change_set=changes,
        settled=settled,
        touched=touched,
        small_batch=small_batch,
    )


def _observe_actions(df: DataFrame, observation: Observation | None, action: Column, counted: Column) -> DataFrame:
    if observation is None:
        return df
    return df.observe(
        observation,
        F.count_if(counted & (action == NEW)).alias("new_keys"),
        F.count_if(counted & (action == CHANGED)).alias("changed_keys"),
        F.count_if(counted & (action == NO_CHANGE)).alias("unchanged_keys"),
    )


def _broadcast_plan(dim, ok, winners, spec, at, at_end, small_batch, action_observation):
    """Classify, then close by key; the batch side is broadcast when small.

    The current rows are cut to the batch's keys before classification, and
    the closing join streams them against the broadcast per-key actions, so
    the dimension is scanned twice and shuffled never.
    """
    keys, target = list(spec.keys), dim.schema
    changes = change_set(winners, dim, keys, spec.tracked, spec.current_column, spec.compare, small_batch)
    key_info = changes.select(*cols(keys), col(ACTION).alias("__action"), F.lit(True).alias("__present"))
    if spec.expire_missing and spec.repeated_keys == REJECT:
        present_only = ok.select(*cols(keys)).distinct().join(key_info.select(*cols(keys)), keys, "left_anti")
        key_info = key_info.unionByName(
            present_only.select(*cols(keys), F.lit(None).cast("string").alias("__action"), F.lit(True).alias("__present"))
        )
    if small_batch:
        key_info = F.broadcast(key_info)
    joined = current_rows(dim, spec.current_column).join(key_info, keys, "left")
    reason = F.when(F.col("__action") == CHANGED, F.lit(CLOSED_CHANGED))
    if spec.expire_missing:
        reason = reason.when(F.col("__present").isNull(), F.lit(CLOSED_MISSING))
    marked = joined.withColumn(CLOSE_REASON, reason)
    current_after = closing(
        marked, spec.end_column, spec.current_column, at_end, F.col(CLOSE_REASON).isNotNull()
    ).select(*cols(dim.columns), col(CLOSE_REASON), F.lit(KIND_CURRENT).alias(KIND))
    classified = _observe_actions(changes, action_observation, col(ACTION), F.lit(True))
    opening = classified.where(col(ACTION).isin(*OPENING_ACTIONS)).drop(ACTION)
    opened = open_versions(opening, target, spec.start_column, spec.end_column, spec.current_column, at, spec.high_date)
    opened = opened.select("*", F.lit(None).cast("string").alias(CLOSE_REASON), F.lit(KIND_OPENED).alias(KIND))
    return changes, current_after.unionByName(opened)


def _single_shuffle_plan(dim, winners, spec, at, at_end, action_observation):
    """Current rows and winners unioned and windowed by key: one shuffle.

    Each side contributes one row per row (current versions carry ``__c``,
    winners carry ``__w``). The union is hash partitioned on the key once;
    per-key facts (the key's winner, whether it has a current row, whether a
    tracked column differs) are window aggregates over that partitioning.
    Every union row then yields at most one output row: a current row, closed
    or kept, or the winner's opened version.
    """
    keys, target = list(spec.keys), dim.schema
    types = {f.name: f.dataType for f in target.fields}
    dim_other = [c for c in dim.columns if c not in keys]
    win_other = [c for c in winners.columns if c not in keys]
    c_type = StructType([StructField(k, types[k], True) for k in dim_other])
    w_type = StructType([StructField(f.name, f.dataType, True) for f in winners.schema.fields if f.name in win_other])
    cur = current_rows(dim, spec.current_column).select(
        *cols(keys), F.struct(*cols(dim_other)).alias("__c"), F.lit(None).cast(w_type).alias("__w")
    )
    win = winners.select(*cols(keys), F.lit(None).cast(c_type).alias("__c"), F.struct(*cols(win_other)).alias("__w"))
    rows = cur.unionByName(win)
    c, w = F.col("__c"), F.col("__w")
    per_key = Window.partitionBy(*cols(keys))
    keyed = rows.select(
        "*",
        F.first(w, ignorenulls=True).over(per_key).alias("__kw"),
        F.max(c.isNotNull()).over(per_key).alias("__has_current"),
    )
    kw = F.col("__kw")
    pair = None
    for t in spec.tracked:
        term = differs(kw.getField(t), c.getField(t), spec.compare, types.get(t))
        pair = term if pair is None else (pair | term)
    any_changed = F.max(F.when(c.isNotNull() & kw.isNotNull(), pair)).over(per_key)
    action = (
        F.when(kw.isNull(), F.lit(None).cast("string"))
        .when(~F.col("__has_current"), F.lit(NEW))
        .when(any_changed, F.lit(CHANGED))
        .otherwise(F.lit(NO_CHANGE))
    )
    facts = keyed.select(*cols(keys), "__c", "__w", action.alias("__action"))
    facts = _observe_actions(facts, action_observation, F.col("__action"), w.isNotNull())
    a = F.col("__action")

    reason = F.when(a == CHANGED, F.lit(CLOSED_CHANGED))
    if spec.expire_missing:
        reason = reason.when(a.isNull(), F.lit(CLOSED_MISSING))
    closing_now = reason.isNotNull()
    start_type, end_type = types[spec.start_column], types[spec.end_column]

    def pick(k: str) -> Column:
        if k in keys:
            return col(k)
        if k == spec.start_column:
            current_value = c.getField(k)
            opened_value = timestamp_literal(at, start_type)
        elif k == spec.end_column:
            current_value = F.when(closing_now, at_end).otherwise(c.getField(k))
            opened_value = timestamp_literal(spec.high_date, end_type)
        elif k == spec.current_column:
            current_value = F.when(closing_now, F.lit(False)).otherwise(c.getField(k))
            opened_value = F.lit(True)
        else:
            current_value = c.getField(k)
            opened_value = w.getField(k).cast(types[k]) if k in win_other else F.lit(None).cast(types[k])
        return F.when(c.isNotNull(), current_value).otherwise(opened_value).alias(k)

    touched = facts.where(c.isNotNull() | a.isin(*OPENING_ACTIONS)).select(
        *[pick(k) for k in dim.columns],
        F.when(c.isNotNull(), reason).alias(CLOSE_REASON),
        F.when(c.isNotNull(), F.lit(KIND_CURRENT)).otherwise(F.lit(KIND_OPENED)).alias(KIND),
    )
    changes = facts.where(w.isNotNull()).select(
        *cols(keys), *[w.getField(k).alias(k) for k in win_other], a.alias(ACTION)
    ).select(*cols(winners.columns), col(ACTION))
    return changes, touched


def merge_diff(dim: DataFrame, source: DataFrame, spec, at) -> DataFrame:
    """Audit one merge: the bag difference between ``dim`` and its next version.

    A merge changes only current rows of keys present in the batch and adds
    versions for such keys, so the difference is computed over those rows
    alone: the batch's keys select the current rows before and the merge's
    touched rows after. Rows that are not current are identical on both sides
    and never shuffled.
    """
    result = scd2_merge(dim, source, spec, at)
    keys = source.where(~any_key_null(spec.keys)).select(*cols(spec.keys)).distinct()
    if result.small_batch:
        keys = F.broadcast(keys)
    before = current_rows(dim, spec.current_column).join(keys, list(spec.keys), "left_semi")
    after = result.touched.drop(KIND, CLOSE_REASON).join(keys, list(spec.keys), "left_semi")
    return bag_difference(before.select(*cols(dim.columns)), after.select(*cols(dim.columns)))
