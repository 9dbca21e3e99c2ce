"""A replay resumed after any completed batch ends where the full replay ends."""

from __future__ import annotations

import pytest

from oracle import assert_same_bag
from tempora.plans import customer, customer_sql


@pytest.mark.parametrize("completed_batch", [0, 23])
def test_resume_after_any_batch_equals_full_replay(spark, sf0001, completed_batch):
    df = customer.customer_history_resume(spark, sf0001, completed_batch=completed_batch)
    assert_same_bag(df, sf0001, customer_sql.CUSTOMER_HISTORY_REPLAY_SQL)
