"""A first load: an empty history made from a batch, tables by name, and the clock as effective time."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from tempora import MergeSpec, create_dimension, scd2_merge
from tempora.sources.tables import SchemaMismatch, read_table

SPEC = MergeSpec(keys=("id",), tracked=("city",), order_by="seen", load_columns=("batch",))


@pytest.fixture
def batch(spark):
    rows = [(1, "Oslo", "2024-01-01", 7), (1, "Bergen", "2024-01-02", 7), (2, None, None, 7)]
    return spark.createDataFrame(rows, "id int, city string, seen string, batch int")


def test_empty_history_takes_the_batch(batch):
    empty = create_dimension(batch, SPEC)
    assert empty.columns == ["id", "city", "valid_from", "valid_to", "is_current"]
    assert empty.isEmpty()
    at = datetime(2024, 2, 1)
    rows = scd2_merge(empty, batch, SPEC, at).next_dim.orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "Bergen", at, None, True), (2, None, at, None, True)]


def test_clock_is_read_once(batch):
    before = datetime.now(timezone.utc).replace(tzinfo=None)
    result = scd2_merge(create_dimension(batch, SPEC), batch, SPEC)
    assert timedelta(0) <= result.at - before < timedelta(minutes=5)
    assert {r["valid_from"] for r in result.next_dim.collect()} == {result.at}


def test_tables_by_catalog_name(spark, batch):
    batch.createOrReplaceTempView("city_batch")
    assert read_table(spark, None, "city_batch").count() == 3
    with pytest.raises(SchemaMismatch, match="name: missing"):
        read_table(spark, None, "city_batch", spark.createDataFrame([], "id int, name string").schema)
