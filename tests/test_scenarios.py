"""Three customer load scenarios: initial load, updates and inserts, NULLs and repeats.

Three batches of a small customer table are merged in turn with fixed effective times T1 < T2 < T3; the expected histories are
derived by hand from the merge rules.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tempora import MergeSpec, scd2_merge
from tempora.functions.compare import LEGACY
from tempora.sources.schemas import CUSTOMER_DIM, CUSTOMER_STAGING

T1, T2, T3 = datetime(2023, 1, 1, 23), datetime(2023, 1, 2, 23), datetime(2023, 1, 3, 23)
ATTRS = ("customer_name", "address", "city", "state", "zip_code", "email")
SPEC = MergeSpec(keys=("customer_id",), tracked=ATTRS, order_by="last_updated_at")

# Made-up customers, as loaded by the scenario script.
BATCH_1 = [
    ("C001", "Alice Smith", "123 Oak Ave", "Springfield", "IL", "62701", "alice@example.com", "2023-01-01 10:00:00"),
    ("C002", "Bob Johnson", "456 Pine St", "Shelbyville", "IL", "62565", "bob@example.com", "2023-01-01 11:00:00"),
    ("C003", "Charlie Brown", "789 Elm Rd", "Capital City", "IL", "62704", "charlie@example.com", "2023-01-01 12:00:00"),
]
BATCH_2 = [
    ("C001", "Alice Smith", "321 New Oak Dr", "Springfield", "IL", "62701", "alice@example.com", "2023-01-02 09:30:00"),
    ("C002", "Bob Johnson", "456 Pine St", "Shelbyville", "IL", "62565", "bob@example.com", "2023-01-02 10:00:00"),
    ("C003", "Charlie Brown", "789 Elm Rd", "Metropolis", "IL", "62704", "charlie.b@example.com", "2023-01-02 11:00:00"),
    ("C004", "Diana Prince", "101 Hero Way", "Themyscira", "CA", "90210", "diana@example.com", "2023-01-02 12:00:00"),
    ("C005", "Eve Adams", "202 Forest Ln", "Greenwood", "OH", "44101", None, "2023-01-02 13:00:00"),
]
BATCH_3 = [
    ("C001", "Alice Smith", "321 New Oak Dr", "Springfield", "IL", "62701", None, "2023-01-03 08:00:00"),
    ("C002", "Bob Johnson", "456 Pine St", "Shelbyville", "IL", "62565", "bob.new@example.com", "2023-01-03 09:00:00"),
    ("C003", "Charlie Brown", "789 Elm Rd", "Old City", "IL", "62704", "charlie.b@example.com", "2023-01-03 10:00:00"),
    ("C003", "Charlie Brown", "789 Elm Rd", "New City", "IL", "62704", "charlie.b@example.com", "2023-01-03 11:00:00"),
]


def staged(spark, rows):
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, address string, city string, "
                               "state string, zip_code string, email string, ts string")
    return df.select(*df.columns[:-1], F.col("ts").cast("timestamp_ntz").alias("last_updated_at")).select(
        *CUSTOMER_STAGING.fieldNames()
    )


def empty_dim(spark):
    return spark.createDataFrame([], CUSTOMER_DIM)


def run(spark, batches, spec=SPEC, expire_last=False):
    dim = empty_dim(spark)
    for i, (rows, at) in enumerate(batches):
        s = spec.with_options(expire_missing=expire_last and i == len(batches) - 1)
        dim = _materialize(spark, scd2_merge(dim, staged(spark, rows), s, at).next_dim)
    return dim


def _materialize(spark, df):
    # Small in-memory copy so each step's plan stays short.
    return spark.createDataFrame(df.collect(), df.schema)


def counts(df):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_current")).alias("c")).first()
    return r["n"], r["c"]


@pytest.mark.parametrize(
    "n_batches, expected",
    [(1, (3, 3)), (2, (7, 5)), (3, (10, 5))],
)
def test_scenario_counts(spark, n_batches, expected):
    batches = [(BATCH_1, T1), (BATCH_2, T2), (BATCH_3, T3)][:n_batches]
    assert counts(run(spark, batches)) == expected


def test_final_history_matches_hand_derivation(spark):
    dim = run(spark, [(BATCH_1, T1), (BATCH_2, T2), (BATCH_3, T3)])
    got = [(r.customer_id, r.address, r.city, r.email, r.valid_from, r.valid_to, r.is_current) for r in dim.collect()]
    expected = sorted(
        [
            ("C001", "123 Oak Ave", "Springfield", "alice@example.com", T1, T2, False),
            ("C001", "321 New Oak Dr", "Springfield", "alice@example.com", T2, T3, False),
            ("C001", "321 New Oak Dr", "Springfield", None, T3, None, True),
            ("C002", "456 Pine St", "Shelbyville", "bob@example.com", T1, T3, False),
            ("C002", "456 Pine St", "Shelbyville", "bob.new@example.com", T3, None, True),
            ("C003", "789 Elm Rd", "Capital City", "charlie@example.com", T1, T2, False),
            ("C003", "789 Elm Rd", "Metropolis", "charlie.b@example.com", T2, T3, False),
            ("C003", "789 Elm Rd", "New City", "charlie.b@example.com", T3, None, True),
            ("C004", "101 Hero Way", "Themyscira", "diana@example.com", T2, None, True),
            ("C005", "202 Forest Ln", "Greenwood", None, T2, None, True),
        ],
        key=lambda r: tuple((x is None, x) for x in r),
    )
    assert sorted(got, key=lambda r: tuple((x is None, x) for x in r)) == expected


def test_legacy_predicate_misses_change_to_null(spark):
    dim = run(spark, [(BATCH_1, T1), (BATCH_2, T2), (BATCH_3, T3)], SPEC.with_options(compare=LEGACY))
    assert counts(dim) == (9, 5)


def test_batch_applied_twice(spark):
    assert counts(run(spark, [(BATCH_1, T1), (BATCH_2, T2), (BATCH_2, T3)])) == (7, 5)
    legacy = SPEC.with_options(compare=LEGACY)
    # The literal predicate re-versions C005, whose e-mail is NULL on both sides.
    assert counts(run(spark, [(BATCH_1, T1), (BATCH_2, T2), (BATCH_2, T3)], legacy)) == (8, 5)


def test_expire_missing_closes_absent_keys(spark):
    dim = run(spark, [(BATCH_1, T1), (BATCH_2, T2), (BATCH_3, T3)], expire_last=True)
    assert counts(dim) == (10, 3)
    closed = {r.customer_id for r in dim.where(F.col("valid_to") == F.lit(T3.isoformat(sep=" ")).cast("timestamp_ntz")).collect()}
    assert {"C004", "C005"} <= closed
