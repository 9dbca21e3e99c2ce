"""Subscription history jobs.

The subscription history (``subscription_dim``) is keyed by customer and
product, marks open versions with a high date (``9999-12-31 23:59:59`` UTC)
and stores instants (``timestamp``). The feed's batches are merged with the
high-date style: a key sent with two or more distinct rows in one batch is
rejected whole, and rows with a NULL key part are rejected too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import col, cols
from tempora.functions.timestamps import HIGH_DATE
from tempora.operators import history
from tempora.operators.changes import change_set
from tempora.operators.current import current_rows
from tempora.operators.winners import NULL_KEY, any_key_null, reject_repeated_keys, split_null_keys
from tempora.plans.backfill import backfill
from tempora.plans.customer import load_batches, replay_action_counts
from tempora.plans.runs import Batch, feed_batches, find_batch, publish_merge, replay
from tempora.sources.schemas import SUBSCRIPTION_DIM, SUBSCRIPTION_FEED
from tempora.sources.store import HistoryStore, VersionedTable, new_run_root, open_history
from tempora.sources.tables import read_table, table_path
from tempora.spec import REJECT, MergeSpec

FEED = "subscription"
KEYS = ("customer_id", "product_code")
TRACKED = ("plan_tier", "seats", "monthly_fee", "features")
START, END, FLAG = "effective_start", "effective_end", "is_active"

#: The subscription merge: composite key, whole-key rejection, high-date ends.
SUBSCRIPTION_SPEC = MergeSpec(
    keys=KEYS,
    tracked=TRACKED,
    start_column=START,
    end_column=END,
    current_column=FLAG,
    high_date=HIGH_DATE,
    repeated_keys=REJECT,
    load_columns=("batch_id", "updated_at"),
)

#: The same merge with the open-end option unset: new versions end in NULL.
NULL_END_SPEC = SUBSCRIPTION_SPEC.with_options(high_date=None)

#: Default instant of the point-in-time report (read as UTC).
DEFAULT_AS_OF = datetime(2024, 1, 1)

#: Month starts of the fee report: January 2022 to January 2025.
FEE_REPORT_MONTHS = (datetime(2022, 1, 1), datetime(2025, 1, 1))


def subscription_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscription_feed", SUBSCRIPTION_FEED)


def subscription_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscription_dim", SUBSCRIPTION_DIM)


def subscription_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> Batch:
    log = load_batches(spark, tables_dir)
    if batch_id is not None:
        return find_batch(log, batch_id)
    return feed_batches(log, FEED)[0]


def batch_rows(spark: SparkSession, tables_dir: str, batch_id: int) -> DataFrame:
    return subscription_feed(spark, tables_dir).where(F.col("batch_id") == batch_id)


def accepted_rows(spark: SparkSession, tables_dir: str, batch_id: int) -> DataFrame:
    """One row per accepted key of a batch (NULL parts and repeated keys rejected)."""
    ok, _ = split_null_keys(batch_rows(spark, tables_dir, batch_id), KEYS)
    accepted, _ = reject_repeated_keys(ok, KEYS)
    return accepted


def _publish(spark, tables_dir, batch: Batch, spec: MergeSpec, name: str):
    table = VersionedTable(spark, new_run_root(spark, name), SUBSCRIPTION_DIM, fresh=True)
    _, report = publish_merge(
        table, subscription_dim(spark, tables_dir), batch_rows(spark, tables_dir, batch.batch_id), spec, batch
    )
    return table, report


def subscription_history_merge(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Apply one subscription batch and publish the next history."""
    batch = subscription_batch(spark, tables_dir, batch_id)
    table, _ = _publish(spark, tables_dir, batch, SUBSCRIPTION_SPEC, "subscription_history_merge")
    return table.read()


def subscription_history_merge_nulls_end(
    spark: SparkSession, tables_dir: str, batch_id: int | None = None
) -> DataFrame:
    """The subscription merge with NULL instead of the high date on new versions."""
    batch = subscription_batch(spark, tables_dir, batch_id)
    table, _ = _publish(spark, tables_dir, batch, NULL_END_SPEC, "subscription_history_merge_nulls_end")
    return table.read()


SUBSCRIPTION_REPORT_COLUMNS = (
    "batch_id bigint, status string, source_rows bigint, null_key_rows bigint, repeated_key_rows bigint, "
    "new_keys bigint, changed_keys bigint, unchanged_keys bigint, rows_before bigint, rows_after bigint"
)


def subscription_merge_report(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Status and counts of one subscription merge run."""
    batch = subscription_batch(spark, tables_dir, batch_id)
    _, r = _publish(spark, tables_dir, batch, SUBSCRIPTION_SPEC, "subscription_merge_report")
    row = (
        r["batch_id"], r["status"], r["source_rows"], r["null_key_rows"], r["repeated_key_rows"],
        r["new_keys"], r["changed_keys"], r["unchanged_keys"], r["rows_before"], r["rows_after"],
    )
    return spark.createDataFrame([row], SUBSCRIPTION_REPORT_COLUMNS)


def subscription_change_set(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Each accepted key of a batch with its action against the active versions."""
    batch = subscription_batch(spark, tables_dir, batch_id)
    accepted = accepted_rows(spark, tables_dir, batch.batch_id).drop("batch_id")
    return change_set(accepted, subscription_dim(spark, tables_dir), KEYS, TRACKED, FLAG)


def subscription_key_match(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Distinct source rows of a batch paired with active versions of their key."""
    batch = subscription_batch(spark, tables_dir, batch_id)
    source = batch_rows(spark, tables_dir, batch.batch_id).distinct()
    active = current_rows(subscription_dim(spark, tables_dir), FLAG).select(
        *cols(KEYS),
        col("plan_tier").alias("dim_plan_tier"),
        col(START).alias("dim_effective_start"),
        F.lit(True).alias("__m"),
    )
    joined = source.join(active, list(KEYS), "left")
    return joined.select(
        *cols(KEYS),
        "plan_tier",
        "updated_at",
        F.coalesce(F.col("__m"), F.lit(False)).alias("matched"),
        "dim_plan_tier",
        "dim_effective_start",
    )


def subscription_rows_to_insert(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Distinct source rows with no active version of identical tracked values."""
    batch = subscription_batch(spark, tables_dir, batch_id)
    source = batch_rows(spark, tables_dir, batch.batch_id).where(~any_key_null(KEYS)).drop("batch_id").distinct()
    active = current_rows(subscription_dim(spark, tables_dir), FLAG).select(
        *[col(k).alias(f"__d_{k}") for k in KEYS], *[col(t).alias(f"__d_{t}") for t in TRACKED]
    )
    same = None
    for k in KEYS:
        term = col(k) == F.col(f"__d_{k}")
        same = term if same is None else (same & term)
    for t in TRACKED:
        same = same & col(t).eqNullSafe(F.col(f"__d_{t}"))
    return source.join(active, same, "left_anti")


def subscription_repeated_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows the merge rejects, per distinct row and reason, with copies."""
    feed = subscription_feed(spark, tables_dir)
    ok, null_rows = split_null_keys(feed, KEYS)
    _, repeated = reject_repeated_keys(ok, ["batch_id", *KEYS])
    rejected = null_rows.withColumn("reason", F.lit(NULL_KEY)).unionByName(repeated)
    out_cols = ["batch_id", *[c for c in SUBSCRIPTION_FEED.fieldNames() if c != "batch_id"], "reason"]
    counted = rejected.groupBy(*cols(out_cols)).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(*cols(out_cols), "copies")


def subscription_open_end_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active versions with a NULL end get the high date; published as a new version."""
    repaired = history.open_ends_to_high_date(subscription_dim(spark, tables_dir), END, HIGH_DATE, flag=FLAG)
    table = VersionedTable(spark, new_run_root(spark, "subscription_open_end_repair"), SUBSCRIPTION_DIM, fresh=True)
    table.publish(repaired)
    return table.read()


def subscription_open_end_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-date ends turned into NULL ends."""
    return history.high_date_ends_to_null(subscription_dim(spark, tables_dir), END, HIGH_DATE)


def subscription_dim_as_of(spark: SparkSession, tables_dir: str, at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions in force at the instant ``at`` (naive, read as UTC)."""
    return history.as_of(subscription_dim(spark, tables_dir), at, START, END)


def subscription_fee_totals_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month start and product: subscriptions in force, fee total, missing fees."""
    months = history.month_starts(*FEE_REPORT_MONTHS)
    snap = history.snapshots_at(subscription_dim(spark, tables_dir), months, START, END, "month")
    fee = F.col("monthly_fee")
    missing = fee.isNull() | F.isnan(fee)
    return snap.groupBy("month", "product_code").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.coalesce(F.sum(F.when(~missing, fee)), F.lit(0.0)).alias("fee_total"),
        F.count_if(missing).alias("fee_missing"),
    )


def _replay_store(spark, tables_dir, name: str, state_dir: str | None = None) -> HistoryStore:
    return open_history(spark, name, SUBSCRIPTION_DIM, table_path(tables_dir, "subscription_dim"), state_dir)


def run_subscription_replay(spark: SparkSession, tables_dir: str, store: HistoryStore) -> HistoryStore:
    batches = feed_batches(load_batches(spark, tables_dir), FEED)
    replay(store, subscription_feed(spark, tables_dir), batches, SUBSCRIPTION_SPEC)
    return store


def subscription_history_replay(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every subscription batch applied in order to the existing history.

    Called again with the same ``state_dir``, it applies only the batches not applied yet.
    """
    store = _replay_store(spark, tables_dir, "subscription_history_replay", state_dir)
    return run_subscription_replay(spark, tables_dir, store).read_history(FLAG)


def subscription_replay_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch of a subscription replay: keys per action and active rows after."""
    store = run_subscription_replay(
        spark, tables_dir, _replay_store(spark, tables_dir, "subscription_replay_action_counts")
    )
    return replay_action_counts(store, spark)


def subscription_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscription batch applied in one set-based pass; equals the replay."""
    batches = feed_batches(load_batches(spark, tables_dir), FEED)
    return backfill(subscription_dim(spark, tables_dir), subscription_feed(spark, tables_dir), batches, SUBSCRIPTION_SPEC)


def subscription_dim_integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions breaking the history rules a merge relies on, per rule."""
    return history.integrity_violations(subscription_dim(spark, tables_dir), KEYS, START, END, FLAG, HIGH_DATE)
