"""Waiting batches merged in one pass leave what they leave one by one."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest

from tempora.plans import runs
from tempora.plans.customer import CUSTOMER_SPEC
from tempora.sources.schemas import CUSTOMER_DIM, CUSTOMER_FEED
from tempora.sources.store import HistoryStore, new_run_root
from tempora.spec import REJECT

# Customers made up for the test: (customer, name, batch).
SENT = [
    ("A", "a", 1), ("B", "b", 1), ("B", "b2", 1), (None, "x", 1), ("TWICE", "t", 1),
    ("A", "a", 2), ("B", "c", 2), ("C", None, 2),
    ("A", "z", 4), ("C", "c", 4), ("TWICE", "u", 4), ("A", "z", 4),
    ("A", "z", 5), ("D", "d", 5), (None, "y", 5),
    ("A", "a", 6), ("B", "c", 6), ("B", "c", 7), ("E", "e", 7),
]
FULL = 5


def _inputs(spark, full):
    feed = spark.createDataFrame([(k, n, *[None] * 5, datetime(2020, 1, 1), b) for k, n, b in SENT], CUSTOMER_FEED)
    day = lambda d: datetime(2019, 1, d)
    rows = [("TWICE", "t", day(1), None, True), ("TWICE", "s", day(2), None, True), ("GONE", "g", day(1), None, True), (None, "n", day(1), None, True), ("A", "o", day(1), day(2), False)]
    base = spark.createDataFrame([(k, n, *[None] * 5, s, e, f) for k, n, s, e, f in rows], CUSTOMER_DIM)
    return base, feed, [runs.Batch(n, "full" if n == full else "delta", datetime(2024, n, 1)) for n in range(1, 8)]


def _store(spark, base):
    store = HistoryStore(spark, new_run_root(spark, "test-backlog"), CUSTOMER_DIM, fresh=True)
    location = store.write_version(base)
    store.start(location)
    return store


def _left(store):
    """The history, the figures logged per batch and the rows set aside."""
    figures = [json.loads(e["detail"]) for e in store.entries()[1:]]
    same = [{k: v for k, v in d.items() if k not in ("quarantine", "snapshot")} for d in figures]
    return Counter(store.read_history("is_current").collect()), same, Counter(runs.quarantined_rows(store, CUSTOMER_FEED).collect())


@pytest.mark.parametrize("spec, full", [(CUSTOMER_SPEC, FULL), (CUSTOMER_SPEC.with_options(repeated_keys=REJECT), None)])
def test_one_pass_equals_one_merge_per_batch(spark, monkeypatch, spec, full):
    base, feed, batches = _inputs(spark, full)
    single, together = _store(spark, base), _store(spark, base)
    for batch in batches:
        runs.apply_batch(single, feed.where(f"batch_id = {batch.batch_id}"), spec.with_options(expire_missing=batch.batch_kind == "full"), batch)
    read, reads = HistoryStore.current_rows, []
    monkeypatch.setattr(HistoryStore, "current_rows", lambda *args: reads.append(1) or read(*args))
    runs.replay(together, feed, batches, spec)
    assert len(reads) == (2 if full else 1), "the current rows are read once for a run of batches"
    assert _left(together) == _left(single)


def test_every_batch_of_a_pass_is_published_by_itself(spark, monkeypatch):
    base, feed, batches = _inputs(spark, FULL)
    stopped, expected = _store(spark, base), _store(spark, base)
    runs.replay(expected, feed, batches[:2], CUSTOMER_SPEC)
    append = HistoryStore.append_entry

    def stop_at_third(self, layout, location, batch_id=None, detail=None):
        if batch_id == 3:
            raise InterruptedError
        return append(self, layout, location, batch_id, detail)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(HistoryStore, "append_entry", stop_at_third)
        runs.replay(stopped, feed, batches, CUSTOMER_SPEC)
    assert stopped.state().last_batch == 2
    assert _left(stopped) == _left(expected)
    for store in (stopped, expected):
        runs.replay(HistoryStore(spark, store.root, CUSTOMER_DIM), feed, batches, CUSTOMER_SPEC)
        store.refresh()
    assert stopped.state().last_batch == 7
    assert _left(stopped) == _left(expected)
