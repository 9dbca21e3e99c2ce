"""Streaming jobs over the customer and subscription feeds.

Each job reads its feed as a stream with ``trigger(availableNow=True)``:
everything present is processed, the query stops, and a later start resumes
from its checkpoint. Checkpoints and outputs live in a new folder under
``spark.checkpoint.dir``; the merges take a ``state_dir`` instead, to go on from
where an earlier call stopped. The returned DataFrame is what a reader of the
job's published output sees once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tempora.plans import customer, subscription
from tempora.plans.runs import feed_batches
from tempora.sources.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_DIM, CUSTOMER_FEED, SUBSCRIPTION_DIM, SUBSCRIPTION_FEED
from tempora.sources.store import VersionedTable, new_run_root, open_history
from tempora.sources.tables import stream_path, table_path
from tempora.streaming import feeds


def _history_stream(spark, tables_dir, name, feed, feed_schema, dim_name, dim_schema, spec, flag, state_dir) -> DataFrame:
    root = state_dir or new_run_root(spark, name)
    store = open_history(spark, name, dim_schema, table_path(tables_dir, dim_name), root + "/history")

    def load_log():
        return feed_batches(customer.load_batches(spark, tables_dir), feed)

    stream = feeds.read_feed_stream(spark, stream_path(tables_dir, f"{feed}_feed"), feed_schema)
    feeds.start_history_merge(stream, store, spec, load_log, root + "/checkpoint").awaitTermination()
    store.refresh()
    feeds.finish_history_merge(store, feed_schema, spec, load_log, root + "/checkpoint")
    return store.read_history(flag)


def customer_feed_stream_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The customer history maintained from the customer feed read as a stream."""
    return _history_stream(
        spark, tables_dir, "customer_feed_stream_merge", "customer", CUSTOMER_FEED,
        "customer_dim", CUSTOMER_DIM, customer.CUSTOMER_SPEC, "is_current", state_dir,
    )


def subscription_feed_stream_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The subscription history maintained from the subscription feed read as a stream."""
    return _history_stream(
        spark, tables_dir, "subscription_feed_stream_merge", "subscription", SUBSCRIPTION_FEED,
        "subscription_dim", SUBSCRIPTION_DIM, subscription.SUBSCRIPTION_SPEC, "is_active", state_dir,
    )


def customer_feed_stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a NULL key, quarantined continuously, exactly once."""
    root = new_run_root(spark, "customer_feed_stream_quarantine")
    stream = feeds.read_feed_stream(spark, stream_path(tables_dir, "customer_feed"), CUSTOMER_FEED)
    feeds.start_quarantine(stream, ["customer_id"], root + "/quarantine", root + "/checkpoint").awaitTermination()
    schema = StructType([*CUSTOMER_FEED.fields, StructField("reason", StringType(), True)])
    return spark.read.schema(schema).parquet(root + "/quarantine")


def customer_feed_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record of every customer as the feed streams in (no history)."""
    root = new_run_root(spark, "customer_feed_stream_latest")
    table = VersionedTable(spark, root + "/latest", CUSTOMER_FEED, fresh=True)
    stream = feeds.read_feed_stream(spark, stream_path(tables_dir, "customer_feed"), CUSTOMER_FEED)
    order = ["batch_id", "last_updated_at", *CUSTOMER_ATTRIBUTES]
    feeds.start_latest_per_key(stream, ["customer_id"], order, table, root + "/checkpoint").awaitTermination()
    return table.read() if table.latest() is not None else table.read_location(None)


def customer_feed_batch_profile_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-batch feed profile, emitted as each batch arrives on the stream."""
    root = new_run_root(spark, "customer_feed_batch_profile_stream")
    schema = StructType(
        [StructField("batch_id", CUSTOMER_FEED["batch_id"].dataType, True)]
        + [StructField(c, CUSTOMER_FEED["batch_id"].dataType, True) for c in (
            "rows", "distinct_rows", "keys", "null_keys", "null_timestamps", "late_rows", "repeated_keys",
            "hot_key_rows",
        )]
    )
    table = VersionedTable(spark, root + "/profile", schema, fresh=True)
    stream = feeds.read_feed_stream(spark, stream_path(tables_dir, "customer_feed"), CUSTOMER_FEED)
    feeds.start_batch_profile(
        stream, customer.load_batches(spark, tables_dir), ["customer_id"], "last_updated_at", table,
        root + "/checkpoint",
    ).awaitTermination()
    return feeds.read_appended(table)
