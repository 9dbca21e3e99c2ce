"""Merges of batches above the broadcast bound use the single-shuffle plan.

The bound is set to zero rows for these tests, so every batch takes the plan
that unions current rows and winners and windows them by key; the results
must equal the expected-result SQL exactly as the broadcast plan's do.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_bag
from tempora.plans import customer, customer_sql, subscription, subscription_sql
from tempora.plans.merge import BROADCAST_ROWS_CONF

CASES = [
    (customer.customer_history_merge, customer_sql.CUSTOMER_HISTORY_MERGE_SQL),
    (customer.customer_history_merge_legacy_nulls, customer_sql.CUSTOMER_HISTORY_MERGE_LEGACY_NULLS_SQL),
    (customer.customer_history_merge_unordered, customer_sql.CUSTOMER_HISTORY_MERGE_UNORDERED_SQL),
    (customer.customer_full_snapshot_merge, customer_sql.CUSTOMER_FULL_SNAPSHOT_MERGE_SQL),
    (subscription.subscription_history_merge, subscription_sql.SUBSCRIPTION_HISTORY_MERGE_SQL),
    (subscription.subscription_history_merge_nulls_end, subscription_sql.SUBSCRIPTION_HISTORY_MERGE_NULLS_END_SQL),
]


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    yield
    spark.conf.unset(BROADCAST_ROWS_CONF)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_single_shuffle_plan_matches_sql(spark, odd, no_broadcast, job, sql):
    assert_same_bag(job(spark, odd), odd, sql)


def test_replay_with_single_shuffle_plan(spark, sf0001, no_broadcast):
    assert_same_bag(customer.customer_history_replay(spark, sf0001), sf0001, customer_sql.CUSTOMER_HISTORY_REPLAY_SQL)
