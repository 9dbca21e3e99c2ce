"""The merge's physical plans have the intended shape.

No Python UDF, no nested-loop or cartesian join, the batch filter reaches the
scan, and the winner aggregate is partial before its shuffle, so a hot key is
reduced on the map side.
"""

from __future__ import annotations

import contextlib
import io
from datetime import datetime

from tempora.plans import customer
from tempora.plans.merge import scd2_merge


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _merge(spark, tables, small):
    dim = customer.customer_dim(spark, tables)
    source = customer.batch_rows(spark, tables, 1)
    return scd2_merge(dim, source, customer.CUSTOMER_SPEC, datetime(2024, 2, 1, 6), small_batch=small)


def test_no_python_and_no_nested_loops(spark, sf0001):
    for small in (True, False):
        plan = _plan(_merge(spark, sf0001, small).next_dim)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan


def test_batch_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(_merge(spark, sf0001, True).change_set)
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,1)" in plan


def test_winners_are_partially_aggregated_before_the_shuffle(spark, sf0001):
    plan = _plan(_merge(spark, sf0001, False).winners)
    assert "partial_max_by" in plan


def test_small_batch_streams_the_dimension_without_shuffling_it(spark, sf0001):
    res = _merge(spark, sf0001, True)
    plan = _plan(res.current_after)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan.split("BroadcastExchange")[0]


def test_large_batch_shuffles_the_current_rows_once(spark, sf0001):
    plan = _plan(_merge(spark, sf0001, False).next_dim)
    # one exchange for the winners' aggregation, one for current rows and winners together
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan
