"""Customer history jobs.

The customer history (``customer_dim``) holds one row per version of a
customer, with NULL open ends. The customer feed (``customer_feed``) delivers
batches listed in the load log (``load_batches``): monthly deltas and
occasional full snapshots. Every job here takes the folder that holds these
tables, reads them with declared schemas and returns a DataFrame.

Jobs that write (merges, replays, publications) put their output under a new
folder below ``spark.checkpoint.dir`` and return what a reader of the
published name would see.

Parameters default to the first batch of the right kind in the load log, so
each job runs as-is over whole tables.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tempora.functions.columns import col
from tempora.functions.compare import LEGACY, NULL_SAFE
from tempora.functions.timestamps import timestamp_literal
from tempora.operators.changes import ACTION, CHANGED, OPENING_ACTIONS, change_flags, change_set, join_current
from tempora.operators.current import current_rows
from tempora.operators.history import history_by_change_time
from tempora.operators.versions import closing, conform, expire_missing, open_versions
from tempora.operators.winners import NULL_KEY, latest_per_key, split_null_keys
from tempora.plans.backfill import backfill
from tempora.plans.merge import merge_diff
from tempora.plans.runs import (
    Batch,
    feed_batches,
    find_batch,
    publish_merge,
    replay,
    roll_back,
    time_violations,
)
from tempora.sources.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_DIM, CUSTOMER_FEED, CUSTOMER_STAGING
from tempora.sources.store import SEG_CURRENT, SEG_OPENED, SEG_SETTLED, SEGMENTED, HistoryStore, VersionedTable, new_run_root, open_history
from tempora.sources.tables import read_table, table_path
from tempora.spec import MergeSpec

FEED = "customer"

#: The customer merge: one key, six tracked attributes, latest row per key.
CUSTOMER_SPEC = MergeSpec(
    keys=("customer_id",),
    tracked=CUSTOMER_ATTRIBUTES,
    start_column="valid_from",
    end_column="valid_to",
    current_column="is_current",
    order_by="last_updated_at",
    tiebreak=CUSTOMER_ATTRIBUTES,
    load_columns=("batch_id",),
)

#: Spec variants offered as separate jobs.
LEGACY_SPEC = CUSTOMER_SPEC.with_options(compare=LEGACY)
UNORDERED_SPEC = CUSTOMER_SPEC.with_options(order_by=None, load_columns=("batch_id", "last_updated_at"))
PARTIAL_TRACKING_SPEC = CUSTOMER_SPEC.with_options(tracked=CUSTOMER_ATTRIBUTES[:5])
FULL_SNAPSHOT_SPEC = CUSTOMER_SPEC.with_options(expire_missing=True)


# --- inputs -----------------------------------------------------------------


def customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_feed", CUSTOMER_FEED)


def customer_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_dim", CUSTOMER_DIM)


def load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_batches")


def customer_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None, kind: str | None = None) -> Batch:
    """The requested customer batch, or the first one (of ``kind``, if given)."""
    log = load_batches(spark, tables_dir)
    if batch_id is not None:
        batch = find_batch(log, batch_id)
        if kind is not None and batch.batch_kind != kind:
            raise ValueError(f"batch {batch_id} is {batch.batch_kind!r}, not {kind!r}")
        return batch
    for b in feed_batches(log, FEED):
        if kind is None or b.batch_kind == kind:
            return b
    raise LookupError(f"no customer batch of kind {kind!r}")


def batch_rows(spark: SparkSession, tables_dir: str, batch_id: int) -> DataFrame:
    """Every feed row of one batch, repeats kept; the filter reaches the scan."""
    return customer_feed(spark, tables_dir).where(F.col("batch_id") == batch_id)


def winners_of(spark: SparkSession, tables_dir: str, batch_id: int, spec: MergeSpec = CUSTOMER_SPEC) -> DataFrame:
    ok, _ = split_null_keys(batch_rows(spark, tables_dir, batch_id), spec.keys)
    return latest_per_key(ok, spec.keys, spec.order_by, spec.tiebreak_columns(ok.schema))


# --- one batch, step by step -----------------------------------------------


def read_customer_feed_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """One feed batch read with the declared staging types; fails on a type mismatch."""
    batch = customer_batch(spark, tables_dir, batch_id)
    return batch_rows(spark, tables_dir, batch.batch_id)


def stage_customer_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Replace the staging table with one batch; NULL keys go to a quarantine table.

    Each load writes the staging content to a new location and publishes it,
    so the previous load's rows are gone for readers (replace, not append).
    """
    batch = customer_batch(spark, tables_dir, batch_id)
    rows = batch_rows(spark, tables_dir, batch.batch_id)
    ok, bad = split_null_keys(rows, ["customer_id"])
    root = new_run_root(spark, "stage_customer_batch")
    quarantine = VersionedTable(spark, root + "/quarantine", CUSTOMER_FEED, fresh=True)
    quarantine.publish(bad.withColumn("reason", F.lit(NULL_KEY)), batch.batch_id)
    staging = VersionedTable(spark, root + "/staging", CUSTOMER_STAGING, fresh=True)
    staging.publish(conform(ok, CUSTOMER_STAGING, fill_missing=False), batch.batch_id)
    return staging.read()


def customer_feed_conformed(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """One batch shaped to the history's payload: ordering and load columns dropped."""
    batch = customer_batch(spark, tables_dir, batch_id)
    payload = [f for f in CUSTOMER_DIM.fields if f.name not in CUSTOMER_SPEC.control_columns]
    return conform(batch_rows(spark, tables_dir, batch.batch_id), StructType(payload), fill_missing=False)


def customer_latest_per_key(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The winning feed row per key within one batch."""
    batch = customer_batch(spark, tables_dir, batch_id)
    return winners_of(spark, tables_dir, batch.batch_id)


def customer_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the history whose current flag is TRUE."""
    return current_rows(customer_dim(spark, tables_dir), "is_current")


def customer_join_current(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Each winner with the current versions of its key; unmatched winners kept."""
    batch = customer_batch(spark, tables_dir, batch_id)
    winners = winners_of(spark, tables_dir, batch.batch_id)
    dim_cols = ["valid_from", *CUSTOMER_ATTRIBUTES]
    joined = join_current(winners, customer_dim(spark, tables_dir), ["customer_id"], "is_current", dim_cols)
    return joined.select("customer_id", *CUSTOMER_ATTRIBUTES, *[f"dim_{c}" for c in dim_cols])


def _change_flags(spark: SparkSession, tables_dir: str, batch_id: int | None, mode: str) -> DataFrame:
    batch = customer_batch(spark, tables_dir, batch_id)
    winners = winners_of(spark, tables_dir, batch.batch_id)
    dim_cols = ["valid_from", *CUSTOMER_ATTRIBUTES]
    matched = join_current(winners, customer_dim(spark, tables_dir), ["customer_id"], "is_current", dim_cols).where(
        F.col("__matched")
    )
    flags = change_flags(matched, CUSTOMER_ATTRIBUTES, mode)
    return flags.select(
        "customer_id", "dim_valid_from", *[f"{c}_changed" for c in CUSTOMER_ATTRIBUTES], "any_changed"
    )


def customer_change_flags(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Per matched pair, which tracked attributes differ (NULL-safe)."""
    return _change_flags(spark, tables_dir, batch_id, NULL_SAFE)


def customer_change_flags_legacy(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Per matched pair, the change flags under the literal NULL predicate."""
    return _change_flags(spark, tables_dir, batch_id, LEGACY)


def _change_set(spark, tables_dir, batch_id, spec) -> DataFrame:
    batch = customer_batch(spark, tables_dir, batch_id)
    winners = winners_of(spark, tables_dir, batch.batch_id, spec)
    return change_set(
        winners, customer_dim(spark, tables_dir), spec.keys, spec.tracked, spec.current_column, spec.compare
    )


def customer_change_set(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Each winner of a batch with its action NEW, CHANGED or NO_CHANGE."""
    return _change_set(spark, tables_dir, batch_id, CUSTOMER_SPEC)


def customer_change_set_legacy(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The change set under the literal NULL predicate."""
    return _change_set(spark, tables_dir, batch_id, LEGACY_SPEC)


def customer_versions_to_open(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The versions one batch opens, stamped with its effective time."""
    batch = customer_batch(spark, tables_dir, batch_id)
    cs = _change_set(spark, tables_dir, batch.batch_id, CUSTOMER_SPEC)
    opening = cs.where(col(ACTION).isin(*OPENING_ACTIONS)).drop(ACTION)
    return open_versions(opening, CUSTOMER_DIM, "valid_from", "valid_to", "is_current", batch.effective_at)


def customer_versions_to_close(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The current rows one batch closes, with their new end and flag."""
    batch = customer_batch(spark, tables_dir, batch_id)
    cs = _change_set(spark, tables_dir, batch.batch_id, CUSTOMER_SPEC)
    changed = cs.where(col(ACTION) == CHANGED)
    closed = current_rows(customer_dim(spark, tables_dir)).join(changed, ["customer_id"], "left_semi")
    at = timestamp_literal(batch.effective_at, CUSTOMER_DIM["valid_to"].dataType)
    return closing(closed, "valid_to", "is_current", at, F.lit(True))


def customer_expire_missing(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Soft delete alone: close current rows whose key is absent from a full batch."""
    batch = customer_batch(spark, tables_dir, batch_id, kind="full")
    return expire_missing(
        customer_dim(spark, tables_dir),
        batch_rows(spark, tables_dir, batch.batch_id),
        ["customer_id"],
        "valid_to",
        "is_current",
        batch.effective_at,
    )


def customer_merge_time_check(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Current rows starting at or after the batch's effective time."""
    batch = customer_batch(spark, tables_dir, batch_id)
    return time_violations(customer_dim(spark, tables_dir), CUSTOMER_SPEC, batch.effective_at).select(
        "customer_id", "valid_from", "at"
    )


# --- one batch, end to end --------------------------------------------------


def _publish(spark, tables_dir, batch: Batch, spec: MergeSpec, name: str, dim: DataFrame | None = None):
    table = VersionedTable(spark, new_run_root(spark, name), CUSTOMER_DIM, fresh=True)
    dim = customer_dim(spark, tables_dir) if dim is None else dim
    entry, report = publish_merge(table, dim, batch_rows(spark, tables_dir, batch.batch_id), spec, batch)
    return table, report


def customer_history_merge(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Apply one customer batch to the history and publish the next history."""
    batch = customer_batch(spark, tables_dir, batch_id)
    table, _ = _publish(spark, tables_dir, batch, CUSTOMER_SPEC, "customer_history_merge")
    return table.read()


def customer_history_merge_legacy_nulls(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The one-batch merge under the literal NULL predicate."""
    batch = customer_batch(spark, tables_dir, batch_id)
    table, _ = _publish(spark, tables_dir, batch, LEGACY_SPEC, "customer_history_merge_legacy_nulls")
    return table.read()


def customer_history_merge_unordered(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The one-batch merge with no ordering column: winners by values alone."""
    batch = customer_batch(spark, tables_dir, batch_id)
    table, _ = _publish(spark, tables_dir, batch, UNORDERED_SPEC, "customer_history_merge_unordered")
    return table.read()


def customer_history_merge_partial_tracking(
    spark: SparkSession, tables_dir: str, batch_id: int | None = None
) -> DataFrame:
    """The one-batch merge tracking name and address fields only."""
    batch = customer_batch(spark, tables_dir, batch_id)
    table, _ = _publish(spark, tables_dir, batch, PARTIAL_TRACKING_SPEC, "customer_history_merge_partial_tracking")
    return table.read()


def customer_full_snapshot_merge(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Apply a full snapshot, also closing current keys missing from it."""
    batch = customer_batch(spark, tables_dir, batch_id, kind="full")
    table, _ = _publish(spark, tables_dir, batch, FULL_SNAPSHOT_SPEC, "customer_full_snapshot_merge")
    return table.read()


REPORT_COLUMNS = (
    "batch_id bigint, status string, source_rows bigint, rejected_rows bigint, new_keys bigint, "
    "changed_keys bigint, unchanged_keys bigint, closed_missing bigint, rows_before bigint, rows_after bigint"
)


def customer_merge_report(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Status and counts of one merge run (full snapshots close missing keys)."""
    batch = customer_batch(spark, tables_dir, batch_id)
    spec = FULL_SNAPSHOT_SPEC if batch.batch_kind == "full" else CUSTOMER_SPEC
    _, r = _publish(spark, tables_dir, batch, spec, "customer_merge_report")
    row = (
        r["batch_id"], r["status"], r["source_rows"], r["null_key_rows"], r["new_keys"], r["changed_keys"],
        r["unchanged_keys"], r["closed_missing"], r["rows_before"], r["rows_after"],
    )
    return spark.createDataFrame([row], REPORT_COLUMNS)


def customer_merge_rerun(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Apply a delta batch, then apply it again; the second run changes nothing."""
    batch = customer_batch(spark, tables_dir, batch_id, kind="delta")
    first, _ = _publish(spark, tables_dir, batch, CUSTOMER_SPEC, "customer_merge_rerun")
    entry, _ = publish_merge(
        first, first.read(), batch_rows(spark, tables_dir, batch.batch_id), CUSTOMER_SPEC, batch, check_time=False
    )
    return first.read()


def customer_dim_diff(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Rows that differ, as bags, between the history before and after one merge."""
    batch = customer_batch(spark, tables_dir, batch_id)
    return merge_diff(
        customer_dim(spark, tables_dir), batch_rows(spark, tables_dir, batch.batch_id), CUSTOMER_SPEC, batch.effective_at
    )


def publish_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a copy of the history and read it back through the published name."""
    table = VersionedTable(spark, new_run_root(spark, "publish_customer_dimension"), CUSTOMER_DIM, fresh=True)
    table.publish(customer_dim(spark, tables_dir))
    published = table.read()
    published.createOrReplaceTempView("customer_dimension")
    return spark.table("customer_dimension")


# --- many batches -------------------------------------------------------------


def _replay_store(spark, tables_dir, name: str, from_dim: bool = True, state_dir: str | None = None) -> HistoryStore:
    base = table_path(tables_dir, "customer_dim") if from_dim else None
    return open_history(spark, name, CUSTOMER_DIM, base, state_dir)


def run_customer_replay(
    spark: SparkSession, tables_dir: str, store: HistoryStore, stop_after: int | None = None
) -> HistoryStore:
    """Apply every customer batch not yet in ``store``'s progress log, in order."""
    batches = feed_batches(load_batches(spark, tables_dir), FEED)
    replay(store, customer_feed(spark, tables_dir), batches, CUSTOMER_SPEC, stop_after=stop_after)
    return store


def customer_history_replay(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every customer batch applied in order to the existing history.

    Called again with the same ``state_dir``, after a stop or when new batches have
    arrived, it applies only the batches not applied yet.
    """
    store = _replay_store(spark, tables_dir, "customer_history_replay", state_dir=state_dir)
    return run_customer_replay(spark, tables_dir, store).read_history("is_current")


def customer_history_initial_build(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every customer batch applied in order, starting from an empty history; ``state_dir`` as for the replay."""
    store = _replay_store(spark, tables_dir, "customer_history_initial_build", from_dim=False, state_dir=state_dir)
    run_customer_replay(spark, tables_dir, store)
    return store.read_history("is_current")


def customer_history_resume(spark: SparkSession, tables_dir: str, completed_batch: int = 12) -> DataFrame:
    """Resume a replay that stopped after ``completed_batch``.

    The first run stops after that batch; the second run reads the last
    completed batch from the durable progress log and finishes the rest.
    """
    store = _replay_store(spark, tables_dir, "customer_history_resume")
    run_customer_replay(spark, tables_dir, store, stop_after=completed_batch)
    resumed = HistoryStore(spark, store.root, CUSTOMER_DIM)
    run_customer_replay(spark, tables_dir, resumed)
    return resumed.read_history("is_current")


ACTION_COUNT_COLUMNS = (
    "batch_id bigint, batch_kind string, effective_at timestamp_ntz, new_keys bigint, changed_keys bigint, "
    "unchanged_keys bigint, closed_missing bigint, current_after bigint"
)


def replay_action_counts(store: HistoryStore, spark: SparkSession) -> DataFrame:
    """Counts per action for every batch in a store's progress log."""
    rows = []
    for e in store.entries():
        if e["batch_id"] is None or e["layout"] != "segmented":
            continue
        d = json.loads(e["detail"])
        rows.append(
            (
                int(e["batch_id"]),
                d["batch_kind"],
                datetime.fromisoformat(d["effective_at"]),
                d["new_keys"],
                d["changed_keys"],
                d["unchanged_keys"],
                d["closed_missing"],
                d["current_after"],
            )
        )
    return spark.createDataFrame(rows, ACTION_COUNT_COLUMNS)


def customer_replay_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch of a full replay: keys per action and current rows afterwards."""
    store = run_customer_replay(spark, tables_dir, _replay_store(spark, tables_dir, "customer_replay_action_counts"))
    return replay_action_counts(store, spark)


def customer_departed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with no current version after applying every batch.

    Only the final history matters here, not per-batch progress, so it comes
    from the one-pass backfill, which yields the same rows as the replay.
    """
    history = customer_history_backfill(spark, tables_dir)
    per_key = history.groupBy("customer_id").agg(
        F.max(F.col("is_current").eqNullSafe(True)).alias("__has_current"),
        F.max("valid_to").alias("last_valid_to"),
        F.max("valid_from").alias("last_from"),
    )
    departed = per_key.where(~F.col("__has_current"))
    # The load log is a small control table that does not grow with the data.
    stamps = (
        load_batches(spark, tables_dir)
        .where(F.col("feed_name") == FEED)
        .select(F.col("effective_at").alias("last_valid_to"), F.lit(True).alias("__stamp"))
        .distinct()
    )
    out = departed.join(F.broadcast(stamps), ["last_valid_to"], "left")
    return out.select(
        "customer_id",
        "last_valid_to",
        "last_from",
        F.coalesce(F.col("__stamp"), F.lit(False)).alias("closed_by_replay"),
    )


def customer_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer batch applied to the existing history in one set-based pass.

    Same rows as :func:`customer_history_replay`, computed with windows per key
    over all batches at once instead of one merge per batch; for first loads
    and catch-ups where the whole backlog is at hand.
    """
    batches = feed_batches(load_batches(spark, tables_dir), FEED)
    return backfill(customer_dim(spark, tables_dir), customer_feed(spark, tables_dir), batches, CUSTOMER_SPEC)


def customer_history_rollback(spark: SparkSession, tables_dir: str, keep_until: int = 12, state_dir: str | None = None) -> DataFrame:
    """The history after all loads, taken back to what it was after batch ``keep_until``; 0 undoes every batch.

    With a ``state_dir`` that holds a replay, that replay is taken back; its next
    run applies the undone batches again.
    """
    batches = feed_batches(load_batches(spark, tables_dir), FEED)
    store = HistoryStore(spark, state_dir or new_run_root(spark, "customer_history_rollback"), CUSTOMER_DIM)
    if store.latest() is None and batches:
        store.publish(customer_history_backfill(spark, tables_dir), batches[-1].batch_id)
    elif store.latest() is None:
        store.start(table_path(tables_dir, "customer_dim"))
    roll_back(store, CUSTOMER_SPEC, batches, keep_until)
    return store.read_history("is_current")


def customer_history_by_change_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer history by when values changed at the source, so late records take their place.

    Rows without a key or a change time have no place in it; they go to a quarantine table.
    """
    feed, root = customer_feed(spark, tables_dir), new_run_root(spark, "customer_history_by_change_time")
    placed = F.col("customer_id").isNotNull() & F.col("last_updated_at").isNotNull()
    VersionedTable(spark, root + "/quarantine", CUSTOMER_FEED, fresh=True).publish(feed.where(~placed))
    history = VersionedTable(spark, root + "/history", CUSTOMER_DIM, fresh=True)
    history.publish(
        history_by_change_time(
            feed.where(placed), ["customer_id"], CUSTOMER_ATTRIBUTES, "last_updated_at", "batch_id", "valid_from", "valid_to", "is_current"
        )
    )
    return history.read()


FULL_REPORT_COLUMNS = (
    "batch_id bigint, batch_kind string, effective_at timestamp_ntz, source_rows bigint, rejected_rows bigint, new_keys bigint, "
    "changed_keys bigint, unchanged_keys bigint, closed_missing bigint, rows_before bigint, rows_after bigint"
)


def customer_merge_report_full_replay(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every batch of a full replay, with the rows that the stored history holds before and after it.

    The figures of a batch are in the replay's log, so those of completed batches
    outlast a stop.
    """
    store = run_customer_replay(spark, tables_dir, _replay_store(spark, tables_dir, "customer_merge_report_full_replay", state_dir=state_dir))
    base = store.read_location(store.state().base)
    before = base.count()
    settled, rows = base.where(~F.coalesce("is_current", F.lit(False))).count(), []
    for entry in store.entries():
        if entry["layout"] != SEGMENTED:
            continue
        stored, d = store.segment_counts(entry["location"]), json.loads(entry["detail"])
        settled += stored.get(SEG_SETTLED, 0)
        # A batch that stored its changes only adds the versions it opened; those it closed were there before.
        after = settled + stored.get(SEG_CURRENT, 0) if d.get("snapshot", True) else before + stored.get(SEG_OPENED, 0)
        counts = (d[c] for c in ("source_rows", "null_key_rows", "new_keys", "changed_keys", "unchanged_keys", "closed_missing"))
        rows.append((entry["batch_id"], d["batch_kind"], datetime.fromisoformat(d["effective_at"]), *counts, before, after))
        before = after
    return spark.createDataFrame(rows, FULL_REPORT_COLUMNS)
