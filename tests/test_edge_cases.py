"""Edge cases of the merge on small rows the tests build.

The rows are made up for the tests. Each case names the rule it checks.
"""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tempora import MergeSpec, SpecError, scd2_merge
from tempora.operators.winners import latest_per_key, reject_repeated_keys
from tempora.spec import REJECT

AT = datetime(2024, 6, 1)
DIM = "k string, a string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
SRC = "k string, a string, ts timestamp_ntz"
SPEC = MergeSpec(keys=("k",), tracked=("a",), order_by="ts")


def ts(text):
    return datetime.fromisoformat(text) if text else None


def dim(spark, rows):
    return spark.createDataFrame([(k, a, ts(f), ts(t), c) for k, a, f, t, c in rows], DIM)


def src(spark, rows):
    return spark.createDataFrame([(k, a, ts(t)) for k, a, t in rows], SRC)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_empty_source_leaves_dimension_unchanged(spark):
    d = dim(spark, [("x", "1", "2024-01-01", None, True)])
    out = scd2_merge(d, src(spark, []), SPEC, AT).next_dim
    assert rows_of(out) == rows_of(d)


def test_empty_dimension_opens_every_key(spark):
    out = scd2_merge(dim(spark, []), src(spark, [("x", "1", "2024-05-01"), ("y", None, None)]), SPEC, AT).next_dim
    assert rows_of(out) == [("x", "1", AT, None, True), ("y", None, AT, None, True)]


def test_null_key_rows_are_rejected_not_merged(spark):
    res = scd2_merge(dim(spark, []), src(spark, [(None, "1", "2024-05-01"), ("x", "2", None)]), SPEC, AT)
    assert rows_of(res.next_dim) == [("x", "2", AT, None, True)]
    assert [r.reason for r in res.rejected.collect()] == ["null_key"]


def test_null_ordering_value_loses_unless_alone(spark):
    s = src(spark, [("x", "new", None), ("x", "old", "2024-01-01"), ("y", "only", None)])
    got = {r.k: r.a for r in latest_per_key(s, ["k"], "ts", ["a"]).collect()}
    assert got == {"x": "old", "y": "only"}


def test_ties_break_on_values_descending_with_null_last(spark):
    s = src(spark, [("x", "b", "2024-01-01"), ("x", "a", "2024-01-01"), ("x", None, "2024-01-01")])
    assert [r.a for r in latest_per_key(s, ["k"], "ts", ["a"]).collect()] == ["b"]


def test_null_flag_is_not_current_and_stays_untouched(spark):
    d = dim(spark, [("x", "1", "2024-01-01", None, None)])
    out = scd2_merge(d, src(spark, [("x", "2", "2024-05-01")]), SPEC, AT).next_dim
    assert rows_of(out) == [("x", "1", ts("2024-01-01"), None, None), ("x", "2", AT, None, True)]


def test_two_current_rows_both_close_when_any_differs(spark):
    d = dim(spark, [("x", "1", "2024-01-01", None, True), ("x", "2", "2024-02-01", None, True)])
    out = scd2_merge(d, src(spark, [("x", "2", "2024-05-01")]), SPEC, AT).next_dim
    assert sum(1 for r in out.collect() if r.is_current) == 1
    assert sum(1 for r in out.collect() if r.valid_to == AT) == 2


def test_source_with_control_columns_is_refused(spark):
    s = src(spark, [("x", "1", "2024-05-01")]).withColumn("is_current", F.lit(True))
    with pytest.raises(SpecError):
        scd2_merge(dim(spark, []), s, SPEC, AT)


def test_key_also_tracked_is_refused(spark):
    with pytest.raises(SpecError):
        MergeSpec(keys=("k",), tracked=("k",)).check()


def test_bad_high_date_is_refused():
    with pytest.raises(SpecError):
        MergeSpec(keys=("k",), tracked=("a",), high_date="31/12/9999").check()


def test_column_names_with_spaces_and_dots(spark):
    d = spark.createDataFrame([("x", "1", datetime(2024, 1, 1), None, True)],
                              "`my key` string, `a.b` string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                              "is_current boolean")
    s = spark.createDataFrame([("x", "2")], "`my key` string, `a.b` string")
    spec = MergeSpec(keys=("my key",), tracked=("a.b",))
    out = scd2_merge(d, s, spec, AT).next_dim
    assert sorted(r["a.b"] for r in out.collect()) == ["1", "2"]


def test_nan_array_struct_and_map_attributes(spark):
    schema = ("k string, f double, arr array<string>, st struct<p:string>, m map<string,int>, "
              "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    d = spark.createDataFrame([
        ("same", math.nan, ["a", None], {"p": None}, {"x": 1, "y": 2}, datetime(2024, 1, 1), None, True),
        ("diff", 1.0, ["a"], {"p": "q"}, {"x": 1}, datetime(2024, 1, 1), None, True),
    ], schema)
    s = spark.createDataFrame([
        ("same", math.nan, ["a", None], {"p": None}, {"y": 2, "x": 1}),
        ("diff", 1.0, ["a"], {"p": "q"}, {"x": 2}),
    ], "k string, f double, arr array<string>, st struct<p:string>, m map<string,int>")
    spec = MergeSpec(keys=("k",), tracked=("f", "arr", "st", "m"))
    actions = {r.k: r.action for r in scd2_merge(d, s, spec, AT).change_set.collect()}
    assert actions == {"same": "NO_CHANGE", "diff": "CHANGED"}


def test_older_row_in_later_batch_still_wins(spark):
    d = dim(spark, [("x", "new", "2024-03-01", None, True)])
    out = scd2_merge(d, src(spark, [("x", "old", "2020-01-01")]), SPEC, AT).next_dim
    assert [r.a for r in out.collect() if r.is_current] == ["old"]


def test_value_changes_and_changes_back(spark):
    d = dim(spark, [])
    for i, value in enumerate(["1", "2", "1"]):
        at = datetime(2024, 1 + i, 1)
        d = spark.createDataFrame(scd2_merge(d, src(spark, [("x", value, "2024-01-01")]), SPEC, at).next_dim.collect(), DIM)
    assert [r.a for r in d.orderBy("valid_from").collect()] == ["1", "2", "1"]


def test_repeated_keys_rejected_whole_but_copies_accepted(spark):
    s = src(spark, [("x", "1", "2024-01-01"), ("x", "1", "2024-01-01"), ("y", "1", None), ("y", "2", None)])
    accepted, rejected = reject_repeated_keys(s, ["k"])
    assert [r.k for r in accepted.collect()] == ["x"]
    assert sorted(r.a for r in rejected.collect()) == ["1", "2"]
    spec = MergeSpec(keys=("k",), tracked=("a",), repeated_keys=REJECT, load_columns=("ts",))
    out = scd2_merge(dim(spark, []), s, spec, AT).next_dim
    assert [r.k for r in out.collect()] == ["x"]


def test_high_date_marks_open_versions(spark):
    spec = SPEC.with_options(high_date="9999-12-31 23:59:59")
    out = scd2_merge(dim(spark, []), src(spark, [("x", "1", None)]), spec, AT).next_dim
    assert [r.valid_to for r in out.collect()] == [datetime(9999, 12, 31, 23, 59, 59)]
