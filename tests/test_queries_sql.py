"""Every job that has expected-result SQL returns the same bag of rows as the SQL.

The SQL constants live beside the jobs (``*_sql`` modules); a constant named
``NAME_SQL`` states what job ``name`` returns with its default parameters.
Jobs run on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys); the many-batch replays run on the smallest scale only.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_bag
from tempora.plans import (
    customer,
    customer_reports,
    customer_reports_sql,
    customer_sql,
    specs,
    specs_sql,
    subscription,
    subscription_sql,
)

PAIRS = [
    (customer, customer_sql),
    (customer_reports, customer_reports_sql),
    (subscription, subscription_sql),
    (specs, specs_sql),
]

# Jobs that apply every batch of a feed; slow enough to run on one scale only.
REPLAYS = {
    "customer_history_replay",
    "customer_history_initial_build",
    "customer_history_resume",
    "customer_replay_action_counts",
    "subscription_history_replay",
    "subscription_replay_action_counts",
}


def _cases():
    for jobs, sqls in PAIRS:
        for const in sorted(vars(sqls)):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            name = const[: -len("_SQL")].lower()
            job = getattr(jobs, name, None)
            if job is not None:
                yield name, job, getattr(sqls, const)


CASES = list(_cases())


def test_every_sql_constant_names_a_job():
    names = {name for name, _, _ in CASES}
    constants = {
        c[: -len("_SQL")].lower() for _, sqls in PAIRS for c in vars(sqls) if c.endswith("_SQL") and not c.startswith("_")
    }
    assert constants == names


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_smallest_scale(spark, sf0001, name, job, sql):
    assert_same_bag(job(spark, sf0001), sf0001, sql) >= 0


@pytest.mark.parametrize(
    "name, job, sql", [c for c in CASES if c[0] not in REPLAYS], ids=[c[0] for c in CASES if c[0] not in REPLAYS]
)
def test_odd_tables(spark, odd, name, job, sql):
    assert_same_bag(job(spark, odd), odd, sql) >= 0
