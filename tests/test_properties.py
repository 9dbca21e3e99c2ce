"""Laws of the default merge, checked on random small inputs.

Inputs are made up by hypothesis: a few keys, a few values including NULL,
a history with at most one current row per key, and a batch that may repeat
keys and contain NULL keys and NULL times.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tempora import MergeSpec, scd2_merge

AT = datetime(2024, 6, 1)
DIM = "k string, a string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
SRC = "k string, a string, ts timestamp_ntz"
SPEC = MergeSpec(keys=("k",), tracked=("a",), order_by="ts")

keys = st.sampled_from(["k1", "k2", "k3", "k4"])
values = st.sampled_from(["x", "y", "Y", "y ", None])
times = st.one_of(st.none(), st.integers(0, 3).map(lambda d: datetime(2024, 1, 1) + timedelta(days=d)))


@st.composite
def histories(draw):
    rows = []
    for k in draw(st.lists(keys, unique=True, max_size=4)):
        n_closed = draw(st.integers(0, 2))
        start = datetime(2020, 1, 1)
        for i in range(n_closed):
            rows.append((k, draw(values), start + timedelta(days=i), start + timedelta(days=i + 1), False))
        if draw(st.booleans()):
            rows.append((k, draw(values), start + timedelta(days=n_closed), None, True))
    return rows


batches = st.lists(st.tuples(st.one_of(keys, st.none()), values, times), max_size=8)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _merge(spark, dim_rows, src_rows, parts=None):
    dim = spark.createDataFrame(dim_rows, DIM)
    src = spark.createDataFrame(src_rows, SRC)
    if parts:
        src = src.repartition(parts)
    res = scd2_merge(dim, src, SPEC, AT)
    return res, [tuple(r) for r in res.next_dim.collect()]


@SETTINGS
@given(dim_rows=histories(), src_rows=batches)
def test_merge_laws(spark, dim_rows, src_rows):
    res, out = _merge(spark, dim_rows, src_rows)
    actions = Counter(r.action for r in res.change_set.collect())
    # rows out = rows in + NEW + CHANGED
    assert len(out) == len(dim_rows) + actions["NEW"] + actions["CHANGED"]
    # at most one current row per key
    current = Counter(r[0] for r in out if r[4])
    assert all(n == 1 for n in current.values())
    # closed rows never change
    closed_in = Counter(r for r in dim_rows if not r[4])
    assert not (closed_in - Counter(out))
    # every non-NULL key of the batch has a current row afterwards
    assert {k for k, _, _ in src_rows if k is not None} <= set(current)


@SETTINGS
@given(dim_rows=histories(), src_rows=batches)
def test_replaying_a_batch_changes_nothing(spark, dim_rows, src_rows):
    _, once = _merge(spark, dim_rows, src_rows)
    _, twice = _merge(spark, once, src_rows)
    assert Counter(once) == Counter(twice)


@SETTINGS
@given(dim_rows=histories(), src_rows=batches)
def test_result_does_not_depend_on_partitioning(spark, dim_rows, src_rows):
    _, one = _merge(spark, dim_rows, src_rows)
    _, many = _merge(spark, dim_rows, list(reversed(src_rows)), parts=3)
    assert Counter(one) == Counter(many)
