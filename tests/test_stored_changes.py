"""A replayed batch stores what it changes, so its work does not grow with the history."""

from __future__ import annotations

from datetime import datetime

import pytest

from tempora.plans import runs
from tempora.sources import store as stores
from tempora.sources.schemas import CUSTOMER_DIM
from tempora.plans.customer import CUSTOMER_SPEC


def _batch(spark, rows):
    """Feed rows of (customer, name), made up for the test."""
    schema = "customer_id string, customer_name string, address string, city string, state string, zip_code string, email string, last_updated_at timestamp_ntz, batch_id bigint"
    return spark.createDataFrame([(key, name, *[None] * 5, datetime(2020, 1, 1), 1) for key, name in rows], schema)


@pytest.mark.parametrize("per_snapshot", [1, 11])
def test_batches_store_their_changes_only(spark, monkeypatch, per_snapshot):
    monkeypatch.setattr(stores, "CHANGES_PER_SNAPSHOT", per_snapshot)
    store = stores.HistoryStore(spark, stores.new_run_root(spark, "test-changes"), CUSTOMER_DIM, fresh=True)
    store.start(None)
    loads = [[(f"C{i}", "a") for i in range(20)], [("C1", "b"), (None, "x")], [("C1", "b"), ("C2", "b")], [("C1", "c"), ("C30", "a")], []]
    stored = []
    for number, rows in enumerate(loads, start=1):
        entry = runs.apply_batch(store, _batch(spark, rows), CUSTOMER_SPEC, runs.Batch(number, "delta", datetime(2024, number, 1)))
        stored.append(sum(store.segment_counts(entry["location"]).values()))
    if per_snapshot == 11:
        assert stored == [20, 2, 2, 3, 0]
    assert store.state().last["current_after"] == 21
    versions = {(r["customer_id"], r["customer_name"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month, r["is_current"]) for r in store.read_history("is_current").collect()}
    changed = {("C1", "a", 1, 2, False), ("C1", "b", 2, 4, False), ("C1", "c", 4, None, True), ("C2", "a", 1, 3, False), ("C2", "b", 3, None, True), ("C30", "a", 4, None, True)}
    assert versions == changed | {(f"C{i}", "a", 1, None, True) for i in range(20) if i not in (1, 2)}
    assert store.read_history("is_current").count() == 24
