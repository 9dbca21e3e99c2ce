"""Joins over time, histories by change time, undoing, erasing and merging by name, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tempora import MergeSpec, create_dimension, scd2_merge
from tempora.operators.history import integrity_violations
from tempora.plans import customer, erasure, named, specs
from tempora.plans.runs import MergeTimeError, feed_batches
from tempora.sources.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_DIM
from tempora.sources.store import HistoryStore, VersionedTable, new_run_root
from tempora.sources.tables import table_path

HIGH = datetime(9999, 12, 31, 23, 59, 59)


def bag(df) -> Counter:
    """Rows with their number; as text, so that NaN equals NaN."""
    return Counter(tuple(map(str, row)) for row in df.collect())


def null_first(value):
    return (value is not None, value or "")


def applying(versions, at):
    valid = [v for v in versions if v["valid_from"] <= at < (v["valid_to"] or HIGH)]
    order = lambda v: (v["valid_from"], v["valid_to"] or HIGH, *(null_first(v[a]) for a in CUSTOMER_ATTRIBUTES))
    return max(valid, key=order, default=None)


def test_late_records_take_their_place_by_change_time(spark, odd):
    best = {}
    for row in customer.customer_feed(spark, odd).where("customer_id is not null and last_updated_at is not null").collect():
        values = tuple(row[a] for a in CUSTOMER_ATTRIBUTES)
        rank = (row["batch_id"], *map(null_first, values))
        place = (row["customer_id"], row["last_updated_at"])
        best[place] = max(best.get(place, (rank, values)), (rank, values), key=lambda x: x[0])
    versions = defaultdict(list)
    for (key, at), (_, values) in sorted(best.items()):
        if not versions[key] or versions[key][-1][1] != values:
            versions[key].append((at, values))
    expected = Counter(
        tuple(map(str, (key, *values, at, until, until is None)))
        for key, own in versions.items()
        for (at, values), until in zip(own, [*(v[0] for v in own[1:]), None])
    )
    assert bag(customer.customer_history_by_change_time(spark, odd)) == expected


def test_a_replay_called_again_does_only_the_rest_and_can_be_undone(spark, sf0001):
    state, batches = new_run_root(spark, "resumed"), feed_batches(customer.load_batches(spark, sf0001), "customer")
    middle = batches[len(batches) // 2].batch_id
    store = customer._replay_store(spark, sf0001, "resumed", state_dir=state)
    customer.run_customer_replay(spark, sf0001, store, stop_after=middle)
    stopped = bag(store.read_history("is_current"))
    finished = bag(customer.customer_history_replay(spark, sf0001, state))
    applied = [e["batch_id"] for e in HistoryStore(spark, state, CUSTOMER_DIM).entries()]
    assert applied == [None, *(b.batch_id for b in batches)]
    assert finished == bag(customer.customer_history_backfill(spark, sf0001))
    assert bag(customer.customer_history_rollback(spark, sf0001, middle, state)) == stopped
    assert bag(customer.customer_history_replay(spark, sf0001, state)) == finished
    assert bag(customer.customer_history_rollback(spark, sf0001, 0, state)) == bag(customer.customer_dim(spark, sf0001))
    assert bag(customer.customer_history_rollback(spark, sf0001, batches[-1].batch_id)) == finished


def test_merge_by_name_replaces_the_named_table(spark, sf0001):
    batch = customer.customer_batch(spark, sf0001)
    merged = named.customer_merge_by_table_name(spark, sf0001, at=batch.effective_at)
    assert bag(merged) == bag(customer.customer_history_merge(spark, sf0001))
    before = datetime.now()
    report = named.merge_tables(spark, "tempora_customer_staging", "tempora_customer_history", customer.CUSTOMER_SPEC.with_options(load_columns=()))
    assert report["target"] == "tempora_customer_history" and report["changed_keys"] == 0
    named.customer_merge_by_table_name(spark, sf0001)
    stamped = {r[0] for r in spark.table("tempora_customer_history").select("valid_from").distinct().collect()} - {
        r[0] for r in customer.customer_dim(spark, sf0001).select("valid_from").distinct().collect()
    }
    assert len(stamped) == 1
    assert abs((stamped.pop() - before).total_seconds()) < 86_400
    kept = bag(spark.table("tempora_customer_history"))
    with pytest.raises(MergeTimeError):
        named.merge_tables(spark, "tempora_customer_staging", "tempora_customer_history", customer.CUSTOMER_SPEC.with_options(load_columns=()), datetime(2000, 1, 1))
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        named.merge_tables(spark, "no_such_table", "tempora_customer_history", customer.CUSTOMER_SPEC)
    assert bag(spark.table("tempora_customer_history")) == kept


def test_erased_customers_are_gone_from_all_tables(spark, odd):
    ids = [" cu000000007\n", "CU000000007", "nobody", None]
    published = VersionedTable(spark, new_run_root(spark, "erasure"), customer.CUSTOMER_DIM)
    report = {r[0]: tuple(r[1:]) for r in erasure.erase_customers(spark, odd, ids, published).collect()}
    location = published.latest()["location"]
    for name in erasure.CUSTOMER_TABLES:
        rows = bag(spark.read.parquet(table_path(odd, name)))
        place = spark.read.parquet(table_path(odd, name)).columns.index("customer_id")
        left = Counter({row: n for row, n in rows.items() if row[place].strip(" \t\r\n").upper() != "CU000000007"})
        assert bag(spark.read.parquet(table_path(location, name))) == left
        assert report[name] == (rows.total(), rows.total() - left.total(), left.total())
    again = erasure.erase_customers(spark, location, ids, published)
    assert {r["rows_erased"] for r in again.collect()} == {0}
    assert {r["rows_erased"] for r in erasure.erase_customers(spark, odd, [], published).collect()} == {0}


def test_history_tables_equal_the_existing_targets_and_take_a_merge(spark, sf0001):
    tables = specs.create_history_tables(spark, sf0001, new_run_root(spark, "tables"))
    for row in specs.merge_specs(spark, sf0001).collect():
        table, spec = tables[row["spec_name"]]
        target = spark.read.parquet(table_path(sf0001, row["target_table"]))
        assert table.read().dtypes == target.dtypes
        source = spark.read.parquet(table_path(sf0001, row["source_table"])).limit(50)
        assert scd2_merge(table.read(), source, spec, datetime(2024, 1, 1)).next_dim.count() > 0
    described = specs.history_tables_from_specs(spark, sf0001)
    assert described.where("required").count() == sum(len(spec.keys) for _, spec in tables.values())


def test_a_high_date_history_holds_instants(spark):
    batch = spark.createDataFrame([("a", 1)], "id string, v int")
    spec = MergeSpec(keys=("id",), tracked=("v",), high_date="9999-12-31 23:59:59")
    assert dict(create_dimension(batch, spec).dtypes)["valid_to"] == "timestamp"


def test_subscription_rules_count_the_rows_that_break_them(spark):
    high, day = HIGH, lambda d: datetime(2024, 1, d)
    rows = [
        ("a", day(1), day(5), False), ("a", day(5), high, True),  # breaks no rule
        ("b", day(1), None, True), ("b", day(3), high, True), ("b", day(3), high, True),
        ("c", day(4), day(4), False), ("c", day(1), high, False), ("d", day(1), day(2), True),
    ]
    dim = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz, f boolean")
    found = {(r["k"], r["rule"]): r["rows"] for r in integrity_violations(dim, ["k"], "s", "e", "f", "9999-12-31 23:59:59").collect()}
    assert found == {
        ("b", "multiple_active"): 3, ("b", "duplicate_row"): 2, ("b", "overlap"): 3, ("b", "null_end"): 1,
        ("c", "no_active"): 2, ("c", "bad_interval"): 1, ("c", "open_not_active"): 1, ("d", "active_ended"): 1,
    }


def test_full_replay_report_adds_up(spark, sf0001):
    report = customer.customer_merge_report_full_replay(spark, sf0001).orderBy("batch_id").collect()
    before = customer.customer_dim(spark, sf0001).count()
    for row in report:
        assert row["rows_before"] == before
        before = row["rows_after"]
        assert before == row["rows_before"] + row["new_keys"] + row["changed_keys"]
    assert before == customer.customer_history_backfill(spark, sf0001).count()
    assert len(report) == customer.load_batches(spark, sf0001).where("feed_name = 'customer'").count()
