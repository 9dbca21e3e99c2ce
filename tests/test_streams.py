"""Streaming jobs end where the batch jobs end, and restarts apply nothing twice."""

from __future__ import annotations

from collections import Counter

import pytest
from oracle import assert_same_bag, spark_rows
from pyspark.errors import StreamingQueryException
from tempora.plans import customer, customer_reports_sql, customer_sql, streams, streams_sql, subscription_sql
from tempora.plans.runs import feed_batches
from tempora.sources.schemas import CUSTOMER_DIM, CUSTOMER_FEED
from tempora.sources.store import HistoryStore, new_run_root
from tempora.sources.tables import stream_path, table_path
from tempora.streaming import feeds


def test_quarantine_stream_equals_batch_quarantine(spark, sf0001):
    df = streams.customer_feed_stream_quarantine(spark, sf0001)
    assert_same_bag(df, sf0001, customer_reports_sql.CUSTOMER_FEED_KEY_QUARANTINE_SQL)


def test_profile_stream_equals_batch_profile(spark, sf0001):
    df = streams.customer_feed_batch_profile_stream(spark, sf0001)
    assert_same_bag(df, sf0001, customer_reports_sql.CUSTOMER_FEED_BATCH_PROFILE_SQL)


def test_latest_stream_equals_brute_force(spark, odd):
    got = {r.customer_id: tuple(r) for r in streams.customer_feed_stream_latest(spark, odd).collect()}
    rows = [tuple(r) for r in customer.customer_feed(spark, odd).collect() if r.customer_id is not None]

    def rank(r):
        # batch, then time (NULL lowest), then attributes (NULL lowest), as code points
        return (r[8], (r[7] is not None, r[7]), *[(x is not None, x or "") for x in r[1:7]])

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    assert got == best


def test_customer_stream_merge_equals_replay(spark, sf0001):
    df = streams.customer_feed_stream_merge(spark, sf0001)
    assert_same_bag(df, sf0001, customer_sql.CUSTOMER_HISTORY_REPLAY_SQL)


def test_subscription_stream_merge_equals_replay(spark, sf0001):
    df = streams.subscription_feed_stream_merge(spark, sf0001)
    assert_same_bag(df, sf0001, subscription_sql.SUBSCRIPTION_HISTORY_REPLAY_SQL)


def test_restarted_stream_applies_nothing_twice(spark, sf0001):
    root = new_run_root(spark, "test-stream-restart")
    store = HistoryStore(spark, root + "/history", CUSTOMER_DIM, fresh=True)
    store.start(table_path(sf0001, "customer_dim"))
    batches = feed_batches(customer.load_batches(spark, sf0001), "customer")[:2]
    first = [b.batch_id for b in batches]
    path = stream_path(sf0001, "customer_feed")
    stream = feeds.read_feed_stream(spark, path, CUSTOMER_FEED).where(f"batch_id IN ({first[0]}, {first[1]})")
    feeds.start_history_merge(stream, store, customer.CUSTOMER_SPEC, batches, root + "/ck").awaitTermination()
    feeds.finish_history_merge(store, CUSTOMER_FEED, customer.CUSTOMER_SPEC, batches, root + "/ck")
    entries = len(store.entries())
    before = Counter(spark_rows(store.read_history("is_current"))[1])
    # A new query on a fresh checkpoint re-delivers the same batches: the
    # progress log skips them.
    again = HistoryStore(spark, root + "/history", CUSTOMER_DIM)
    feeds.start_history_merge(stream, again, customer.CUSTOMER_SPEC, batches, root + "/ck2").awaitTermination()
    again.refresh()
    assert len(again.entries()) == entries
    assert Counter(spark_rows(again.read_history("is_current"))[1]) == before


def test_batch_arriving_in_parts_is_merged_whole(spark, sf0001):
    root = new_run_root(spark, "test-stream-parts")
    batch = feed_batches(customer.load_batches(spark, sf0001), "customer")[0]
    feed = spark.read.schema(CUSTOMER_FEED).parquet(table_path(sf0001, "customer_feed")).where(f"batch_id = {batch.batch_id}")
    feed.repartition(3).write.parquet(root + "/feed")
    store = HistoryStore(spark, root + "/history", CUSTOMER_DIM, fresh=True)
    store.start(table_path(sf0001, "customer_dim"))
    stream = spark.readStream.schema(CUSTOMER_FEED).option("maxFilesPerTrigger", 1).parquet(root + "/feed")
    load_log = lambda: [batch]
    feeds.start_history_merge(stream, store, customer.CUSTOMER_SPEC, load_log, root + "/ck").awaitTermination()
    feeds.finish_history_merge(store, CUSTOMER_FEED, customer.CUSTOMER_SPEC, load_log, root + "/ck")
    assert_same_bag(store.read_history("is_current"), sf0001, customer_sql.CUSTOMER_HISTORY_MERGE_SQL)


def test_a_part_written_by_half_is_written_anew(spark, sf0001):
    root = new_run_root(spark, "test-half-part")
    batch = feed_batches(customer.load_batches(spark, sf0001), "customer")[0]
    stream = feeds.read_feed_stream(spark, stream_path(sf0001, "customer_feed"), CUSTOMER_FEED).where(f"batch_id = {batch.batch_id}")
    spark.createDataFrame([], CUSTOMER_FEED).write.parquet(f"{root}/ck-arrivals/part=0")  # left by a writer that was stopped
    store = HistoryStore(spark, root + "/history", CUSTOMER_DIM, fresh=True)
    store.start(table_path(sf0001, "customer_dim"))
    feeds.start_history_merge(stream, store, customer.CUSTOMER_SPEC, [batch], root + "/ck").awaitTermination()
    feeds.finish_history_merge(store, CUSTOMER_FEED, customer.CUSTOMER_SPEC, [batch], root + "/ck")
    assert_same_bag(store.read_history("is_current"), sf0001, customer_sql.CUSTOMER_HISTORY_MERGE_SQL)


def test_rows_that_come_after_a_restart_are_not_lost_silently(spark, sf0001):
    root = new_run_root(spark, "test-late-rows")
    batches = feed_batches(customer.load_batches(spark, sf0001), "customer")[:2]
    halves = customer.customer_feed(spark, sf0001).where(f"batch_id = {batches[0].batch_id}").randomSplit([0.5, 0.5], 1)
    store = HistoryStore(spark, root + "/history", CUSTOMER_DIM, fresh=True)
    store.start(table_path(sf0001, "customer_dim"))

    def run_on(rows):
        rows.coalesce(1).write.mode("append").parquet(root + "/feed")
        stream = feeds.read_feed_stream(spark, root + "/feed", CUSTOMER_FEED)
        feeds.start_history_merge(stream, store, customer.CUSTOMER_SPEC, batches, root + "/ck").awaitTermination()

    run_on(halves[0])
    feeds.finish_history_merge(store, CUSTOMER_FEED, customer.CUSTOMER_SPEC, batches, root + "/ck")
    with pytest.raises(StreamingQueryException, match="arrived after it was merged"):
        run_on(halves[1])


def test_latest_stream_equals_sql(spark, sf0001):
    df = streams.customer_feed_stream_latest(spark, sf0001)
    assert_same_bag(df, sf0001, streams_sql.CUSTOMER_FEED_STREAM_LATEST_SQL)
