"""Durable merge jobs: one batch, a replay of many, and a published single merge.

Each applied batch costs a fixed number of Spark jobs, independent of how many
batches came before:

1. one aggregate over the batch (row count, NULL-key rows), whose row count is
   the proven bound that decides whether the batch's keys are broadcast;
2. one scan of the current rows, which keeps those of the batch's keys;
3. one write of the rows it closes and the versions it opens, with the counts
   collected by ``DataFrame.observe`` during the same pass;
4. one small append to the progress log, made only after the write committed.

A replay computes up to a dozen waiting batches in one pass over the current rows
(:mod:`tempora.plans.backlog`), then publishes and logs them one by one.

Full snapshots, and one batch in a dozen, write all current rows instead of the
opened versions alone, so what a batch has to read stays bounded.

A stop between 3 and 4 leaves an orphan location that the log never names, and
the batch is applied again on restart. Re-applying a batch that completed is
harmless anyway: every winner then equals the current version it opened.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tempora.functions.timestamps import timestamp_literal
from tempora.operators.current import current_rows
from tempora.operators.winners import NULL_KEY, REPEATED_KEY, split_null_keys
from tempora.plans.backlog import BATCH, can_merge_together, merge_together
from tempora.plans.merge import (
    CLOSE_REASON,
    CLOSED_MISSING,
    broadcast_row_limit,
    KIND,
    KIND_CURRENT,
    KIND_OPENED,
    MergeResult,
    batch_stats,
    scd2_merge,
)
from tempora.sources.store import (
    CHANGES_PER_SNAPSHOT,
    SEG_CURRENT,
    SEG_OPENED,
    SEG_SETTLED,
    SEGMENT,
    SEGMENTED,
    HistoryStore,
    VersionedTable,
)
from tempora.spec import MergeSpec


class MergeTimeError(ValueError):
    """A current version starts at or after the effective time of the run."""


@dataclass(frozen=True)
class Batch:
    """One load: its id, kind (``delta`` or ``full``) and effective time."""

    batch_id: int
    batch_kind: str
    effective_at: datetime


def feed_batches(load_batches: DataFrame, feed_name: str) -> list[Batch]:
    """The loads of one feed in ascending ``batch_id`` (a small control table)."""
    rows = (
        load_batches.where(F.col("feed_name") == feed_name)
        .select("batch_id", "batch_kind", "effective_at")
        .orderBy("batch_id")
        .collect()
    )
    return [Batch(int(r["batch_id"]), r["batch_kind"], r["effective_at"]) for r in rows]


def find_batch(load_batches: DataFrame, batch_id: int) -> Batch:
    rows = (
        load_batches.where(F.col("batch_id") == batch_id)
        .select("batch_id", "batch_kind", "effective_at")
        .collect()
    )
    if not rows:
        raise LookupError(f"batch {batch_id} is not in the load log")
    r = rows[0]
    return Batch(int(r["batch_id"]), r["batch_kind"], r["effective_at"])


def time_violations(dim: DataFrame, spec: MergeSpec, at) -> DataFrame:
    """Current rows that start at or after ``at``, which a merge must not close."""
    start_type = dim.schema[spec.start_column].dataType
    at_col = timestamp_literal(at, start_type)
    return (
        current_rows(dim, spec.current_column)
        .where(F.col(spec.start_column) >= at_col)
        .select(*spec.keys, spec.start_column, at_col.alias("at"))
    )


def check_merge_time(dim: DataFrame, spec: MergeSpec, at) -> None:
    """Fail before writing when a current version starts at or after ``at``."""
    if time_violations(dim, spec, at).limit(1).count():
        raise MergeTimeError(f"current versions start at or after {at}; refusing to close them")


def _observe_touched(result: MergeResult, obs: Observation) -> DataFrame:
    """The merge's touched rows, counting closings while they are written."""
    reason, kind = F.col(CLOSE_REASON), F.col(KIND)
    return result.touched.observe(
        obs,
        F.count_if(kind == KIND_CURRENT).alias("current_before"),
        F.count_if(reason.isNotNull()).alias("closed"),
        F.count_if(reason == CLOSED_MISSING).alias("closed_missing"),
    )


def _segmented_output(result: MergeResult, obs: Observation, snapshot: bool) -> DataFrame:
    """What a batch stores: the rows it closed, and all current rows or only those it opened."""
    closed, touched = F.col(CLOSE_REASON).isNotNull(), _observe_touched(result, obs)
    if not snapshot:
        touched = touched.where(closed | (F.col(KIND) == KIND_OPENED))
    segment = F.when(closed, F.lit(SEG_SETTLED)).otherwise(F.lit(SEG_CURRENT if snapshot else SEG_OPENED))
    return touched.withColumn(SEGMENT, segment).drop(CLOSE_REASON, KIND)


def _action_counts(obs: Observation) -> dict[str, int]:
    m = obs.get
    return {k: int(m[k]) for k in ("new_keys", "changed_keys", "unchanged_keys")}


def apply_batch(
    store: HistoryStore,
    source: DataFrame,
    spec: MergeSpec,
    batch: Batch,
    *,
    broadcast_rows: int | None = None,
    quarantine: bool = True,
    stats: dict[str, int] | None = None,
) -> Row:
    """Apply one batch to the store's current rows and log it.

    ``stats``: the batch's ``source_rows`` and ``null_key_rows`` when already
    known (a replay counts all its batches in one job); counted here otherwise.
    Raises before writing when a current version starts at or after the batch's
    effective time.
    """
    state = store.state()
    # After an earlier batch, every current version starts at its effective time at the latest.
    if not state.last or batch.effective_at <= datetime.fromisoformat(state.last["effective_at"]):
        check_merge_time(store.current_rows(spec.current_column), spec, batch.effective_at)
    stats = stats if stats is not None else batch_stats(source, spec.keys)
    broadcast_rows = broadcast_row_limit(store.spark) if broadcast_rows is None else broadcast_rows
    small = stats["source_rows"] <= broadcast_rows
    snapshot = spec.expire_missing or state.snapshot_due
    if snapshot:
        current = store.current_rows(spec.current_column)
    else:
        source = source.persist(StorageLevel.MEMORY_AND_DISK)
        keys = split_null_keys(source, spec.keys)[0].select(*spec.keys).distinct()
        current = store.current_rows(spec.current_column, F.broadcast(keys) if small else keys.hint("shuffle_hash"))
    before = state.last["current_after"] if state.last else None
    if before is None and not snapshot:
        before = store.current_rows(spec.current_column).count()
    actions = Observation(f"actions-{batch.batch_id}")
    # Cut to the batch's keys, the current rows are too few to be worth a broadcast.
    result = scd2_merge(
        current, source, spec, batch.effective_at, small_batch=small and snapshot, action_observation=actions
    )
    changes = result.change_set.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        obs = Observation(f"batch-{batch.batch_id}")
        location = store.new_location(f"b{batch.batch_id}")
        _segmented_output(result, obs, snapshot).write.mode("errorifexists").partitionBy(SEGMENT).parquet(location)
        metrics = obs.get
        counts = _action_counts(actions)
        rejected_rows = None
        if quarantine and (stats["null_key_rows"] or spec.repeated_keys != "latest"):
            result.rejected.write.mode("errorifexists").parquet(location + "-quarantine")
            rejected_rows = True
    finally:
        changes.unpersist()
        if not snapshot:
            source.unpersist()
    before = int(metrics["current_before"]) if snapshot else before
    after = before - int(metrics["closed"]) + counts["new_keys"] + counts["changed_keys"]
    closings = {"closed": int(metrics["closed"]), "closed_missing": int(metrics["closed_missing"]), "current_after": after}
    return store.append_entry(
        SEGMENTED, location, batch.batch_id,
        _detail(batch, spec, {**stats, **counts, **closings, "quarantine": bool(rejected_rows), "snapshot": snapshot}),
    )


def _detail(batch: Batch, spec: MergeSpec, figures: dict) -> dict:
    """What the log keeps of an applied batch."""
    at = batch.effective_at
    return {
        "batch_kind": batch.batch_kind,
        "effective_at": at.isoformat(sep=" ") if isinstance(at, datetime) else str(at),
        **figures,
        "keys": list(spec.keys),
        "start_column": spec.start_column,
    }


def apply_together(store: HistoryStore, feed: DataFrame, batches: list[Batch], spec: MergeSpec, stats: dict[int, dict]) -> list[Row]:
    """Apply several batches with ascending effective times; each is published and logged by itself.

    What they store is computed in one pass over the current rows. Only the last
    may be a full snapshot, which ``spec.expire_missing`` then tells. A stop before
    the first is logged repeats the pass, a later one the batches not logged.
    """
    state, first, last = store.state(), batches[0], batches[-1]
    current = store.current_rows(spec.current_column)
    if not state.last or first.effective_at <= datetime.fromisoformat(state.last["effective_at"]):
        check_merge_time(current, spec, first.effective_at)
    snapshot = spec.expire_missing or state.snapshot_due or len(state.opened) + len(batches) > CHANGES_PER_SNAPSHOT
    label = f"b{first.batch_id}-b{last.batch_id}"
    actions, closings = Observation(f"actions-{label}"), Observation(f"closings-{label}")
    effective = [(b.batch_id, b.effective_at) for b in batches]
    sent = feed.where(F.col("batch_id").isin([b.batch_id for b in batches]))
    stored, rejected = merge_together(current, sent, effective, spec, actions, closings, snapshot=snapshot)
    location = store.new_location(label)
    stored.write.mode("errorifexists").partitionBy(BATCH, SEGMENT).parquet(location)
    counted, before = {**actions.get, **closings.get}, int(closings.get["current_before"])
    set_aside = set()
    if spec.repeated_keys != "latest" or any(stats[b.batch_id]["null_key_rows"] for b in batches):
        rejected.write.mode("errorifexists").partitionBy(BATCH).parquet(location + "-quarantine")
        kept = store.spark.read.schema(rejected.schema).parquet(location + "-quarantine")
        set_aside = {r[BATCH] for r in kept.select(BATCH).distinct().collect()}
    entries = []
    for batch in batches:
        n = batch.batch_id
        new, changed, unchanged, closed = (int(counted[f"{name}_{n}"]) for name in ("new", "changed", "unchanged", "closed"))
        before += new + changed - closed
        whole = snapshot and batch is last
        figures = {
            **stats[n], "new_keys": new, "changed_keys": changed, "unchanged_keys": unchanged, "closed": closed,
            "closed_missing": int(counted["closed_missing"]) if batch is last else 0, "current_after": before,
            "quarantine": f"{location}-quarantine/{BATCH}={n}" if n in set_aside else False,
            "snapshot": whole and bool(before or closed),
        }
        # Nothing is written for a batch that changes nothing.
        written = new or changed or closed or (whole and before)
        place = f"{location}/{BATCH}={n}" if written else None
        entries.append(store.append_entry(SEGMENTED, place, n, _detail(batch, spec, figures)))
    return entries


#: So many batches at most are merged in one pass.
BATCHES_PER_PASS = 12


def _passes(batches: list[Batch], spec: MergeSpec) -> list[list[Batch]]:
    """Runs of batches that can be merged together: a full snapshot ends its run, times ascend."""
    runs: list[list[Batch]] = []
    for batch in batches:
        run = runs[-1] if runs else []
        full = spec.expire_missing or batch.batch_kind == "full"
        alone = full and spec.repeated_keys != "latest"
        joins = run and not alone and len(run) < BATCHES_PER_PASS and not (spec.expire_missing or run[-1].batch_kind == "full")
        if joins and batch.effective_at > run[-1].effective_at:
            run.append(batch)
        else:
            runs.append([batch])
    return runs


def replay(
    store: HistoryStore,
    feed: DataFrame,
    batches: Iterable[Batch],
    spec: MergeSpec,
    *,
    stop_after: int | None = None,
    broadcast_rows: int | None = None,
) -> list[Row]:
    """Apply ``batches`` in ascending id, skipping those already logged.

    ``stop_after`` ends the run after that batch id (to resume later).
    Full snapshots also close current keys absent from them.
    """
    done = store.state().last_batch
    pending = [
        b
        for b in sorted(batches, key=lambda b: b.batch_id)
        if (done is None or b.batch_id > done) and (stop_after is None or b.batch_id <= stop_after)
    ]
    if not pending:
        return []
    counts = all_batch_stats(feed, spec.keys, [b.batch_id for b in pending])
    together = can_merge_together(spec, feed.schema, store.schema)
    applied = []
    for run in _passes(pending, spec) if together else [[b] for b in pending]:
        run_spec = spec.with_options(expire_missing=spec.expire_missing or run[-1].batch_kind == "full")
        if len(run) > 1:
            applied += apply_together(store, feed, run, run_spec, counts)
            continue
        source, number = feed.where(F.col("batch_id") == run[0].batch_id), run[0].batch_id
        applied.append(apply_batch(store, source, run_spec, run[0], broadcast_rows=broadcast_rows, stats=counts.get(number)))
    return applied


def all_batch_stats(feed: DataFrame, keys, batch_ids: list[int], batch_column: str = "batch_id") -> dict:
    """Rows and NULL-key rows of every listed batch, from one aggregate.

    One row per batch comes back to the driver: a count per load, as in the
    load log, not feed data.
    """
    bad = None
    for k in keys:
        term = F.col(k).isNull()
        bad = term if bad is None else (bad | term)
    rows = (
        feed.where(F.col(batch_column).isin(batch_ids))
        .groupBy(batch_column)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("null_key_rows"))
        .collect()
    )
    out = {b: {"source_rows": 0, "null_key_rows": 0} for b in batch_ids}
    for r in rows:
        out[r[batch_column]] = {"source_rows": int(r["rows"]), "null_key_rows": int(r["null_key_rows"])}
    return out


def quarantined_rows(store: HistoryStore, schema) -> DataFrame:
    """Every row the logged batches set aside, each batch exactly once."""
    held = [(e["location"], json.loads(e["detail"] or "{}").get("quarantine")) for e in store.entries() if e["layout"] == SEGMENTED]
    locations = [place if isinstance(place, str) else location + "-quarantine" for location, place in held if place]
    full = StructType([*schema.fields, StructField("reason", StringType(), True)])
    if not locations:
        return store.spark.createDataFrame([], full)
    return store.spark.read.schema(full).parquet(*locations)


def publish_merge(
    table: VersionedTable,
    dim: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    batch: Batch,
    *,
    check_time: bool = True,
    broadcast_rows: int | None = None,
) -> tuple[Row, dict]:
    """One merge written as a new version of ``table`` and published.

    Returns the log entry and the run report (counts per action, rejected
    rows, rows before and after). Raises before writing if a current version
    starts at or after the batch's effective time.
    """
    if check_time:
        check_merge_time(dim, spec, batch.effective_at)
    stats = batch_stats(source, spec.keys)
    broadcast_rows = broadcast_row_limit(table.spark) if broadcast_rows is None else broadcast_rows
    actions = Observation(f"actions-{batch.batch_id}")
    result = scd2_merge(
        dim,
        source,
        spec,
        batch.effective_at,
        small_batch=stats["source_rows"] <= broadcast_rows,
        action_observation=actions,
    )
    changes = result.change_set.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        obs = Observation(f"merge-{batch.batch_id}")
        observed = _observe_touched(result, obs).drop(CLOSE_REASON, KIND)
        settled_obs = Observation(f"settled-{batch.batch_id}")
        settled = result.settled.observe(settled_obs, F.count(F.lit(1)).alias("settled"))
        next_dim = settled.unionByName(observed)
        location = table.write_version(next_dim)
        metrics, settled_metrics = obs.get, settled_obs.get
        counts = _action_counts(actions)
    finally:
        changes.unpersist()
    rejected_obs = Observation(f"rejected-{batch.batch_id}")
    reason = F.col("reason")
    result.rejected.observe(
        rejected_obs,
        F.count_if(reason == NULL_KEY).alias("null_key_rows"),
        F.count_if(reason == REPEATED_KEY).alias("repeated_key_rows"),
    ).write.mode("errorifexists").parquet(location + "-quarantine")
    rejected_counts = {k: int(v) for k, v in rejected_obs.get.items()}
    rows_before = int(metrics["current_before"]) + int(settled_metrics["settled"])
    report = {
        "batch_id": batch.batch_id,
        "status": "SUCCESS",
        **stats,
        **rejected_counts,
        **counts,
        "closed_missing": int(metrics["closed_missing"]),
        "rows_before": rows_before,
        "rows_after": rows_before + counts["new_keys"] + counts["changed_keys"],
    }
    entry = table.append_entry("plain", location, batch.batch_id, report)
    return entry, report


def roll_back(store: HistoryStore, spec: MergeSpec, batches: Iterable[Batch], keep_until: int) -> Row:
    """Undo every batch after ``keep_until`` in a finished history.

    Versions that an undone batch opened go, and those it closed are open again;
    both carry its effective time. The restored history is written to a new
    location and becomes the store's content in one step, with the progress set
    back to ``keep_until``. Until then, and if the write fails, the store is unchanged.
    """
    start, end, current = (F.col(c) for c in spec.control_columns)
    undone = [b.effective_at for b in batches if b.batch_id > keep_until]
    among = lambda column, name: F.coalesce(
        column.isin([timestamp_literal(at, store.schema[name].dataType) for at in undone]), F.lit(False)
    ) if undone else F.lit(False)
    reopened = (~current) & among(end, spec.end_column)
    kept = store.read_history(spec.current_column).where(~among(start, spec.start_column)).withColumn("__reopened", F.coalesce(reopened, F.lit(False)))
    open_end = timestamp_literal(spec.high_date, store.schema[spec.end_column].dataType)
    restored = kept.withColumns(
        {
            spec.end_column: F.when(F.col("__reopened"), open_end).otherwise(end),
            spec.current_column: F.when(F.col("__reopened"), F.lit(True)).otherwise(current),
        }
    )
    return store.publish(restored.drop("__reopened"), keep_until, {"undone": len(undone)})
