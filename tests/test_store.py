"""Versioned writes, publication and progress records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tempora.plans import customer
from tempora.plans.runs import feed_batches, replay
from tempora.sources.schemas import CUSTOMER_DIM
from tempora.sources.store import HistoryStore, VersionedTable, new_run_root


def test_publish_switches_readers_and_failed_write_keeps_previous(spark, sf0001):
    dim = customer.customer_dim(spark, sf0001)
    table = VersionedTable(spark, new_run_root(spark, "test-publish"), CUSTOMER_DIM, fresh=True)
    first = table.publish(dim)
    assert table.read().count() == dim.count()
    failing = dim.select(
        *[F.when(F.col("customer_id").isNotNull(), F.raise_error(F.lit("write fails on purpose"))).alias(c)
          if c == "customer_id" else F.col(c) for c in dim.columns]
    )
    with pytest.raises(Exception):
        table.publish(failing)
    assert table.latest()["location"] == first["location"]
    assert table.read().count() == dim.count()


def test_replay_resumes_from_progress_log_and_skips_done(spark, sf0001):
    batches = feed_batches(customer.load_batches(spark, sf0001), "customer")
    feed = customer.customer_feed(spark, sf0001)
    root = new_run_root(spark, "test-resume")
    store = HistoryStore(spark, root, CUSTOMER_DIM, fresh=True)
    store.start(None)
    replay(store, feed, batches[:3], customer.CUSTOMER_SPEC)
    assert store.state().last_batch == batches[2].batch_id
    before = sorted(map(tuple, store.read_history("is_current").collect()), key=str)
    reopened = HistoryStore(spark, root, CUSTOMER_DIM)
    applied = replay(reopened, feed, batches[:3], customer.CUSTOMER_SPEC)
    assert applied == []
    applied = replay(reopened, feed, batches[:4], customer.CUSTOMER_SPEC)
    assert [e["batch_id"] for e in applied] == [batches[3].batch_id]
    assert len(sorted(map(tuple, reopened.read_history("is_current").collect()), key=str)) >= len(before)


def test_reapplying_a_completed_batch_changes_nothing(spark, sf0001):
    rerun = customer.customer_merge_rerun(spark, sf0001)
    once = customer.customer_history_merge(spark, sf0001)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, rerun.collect()), key=key) == sorted(map(tuple, once.collect()), key=key)


def test_merge_refuses_to_close_versions_starting_after_the_run(spark, sf0001):
    from datetime import datetime

    from tempora.plans.runs import Batch, MergeTimeError, publish_merge

    dim = customer.customer_dim(spark, sf0001)
    table = VersionedTable(spark, new_run_root(spark, "test-time"), CUSTOMER_DIM, fresh=True)
    early = Batch(1, "delta", datetime(2000, 1, 1))
    with pytest.raises(MergeTimeError):
        publish_merge(table, dim, customer.batch_rows(spark, sf0001, 1), customer.CUSTOMER_SPEC, early)
    assert table.latest() is None


def test_declared_schema_read_fails_on_a_type_mismatch(spark, tmp_path):
    from tempora.sources.schemas import CUSTOMER_FEED
    from tempora.sources.tables import SchemaMismatch, read_declared

    # A made-up feed whose batch_id is stored as text instead of bigint.
    path = str(tmp_path / "feed.parquet")
    spark.createDataFrame(
        [("CU000000001", None, None, None, None, None, None, None, "7")],
        "customer_id string, customer_name string, address string, city string, state string, zip_code string, "
        "email string, last_updated_at timestamp_ntz, batch_id string",
    ).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, CUSTOMER_FEED)
