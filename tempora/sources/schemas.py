"""Declared schemas of the feeds, histories and control tables.

Reading with a declared schema means a stored column of another type is an
error rather than a silent cast, and no job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

#: Tracked attributes of a customer, in the order used for tie-breaks.
CUSTOMER_ATTRIBUTES = ("customer_name", "address", "city", "state", "zip_code", "email")


def _strings(names, nullable=True):
    return [StructField(n, StringType(), nullable) for n in names]


CUSTOMER_FEED = StructType(
    [
        StructField("customer_id", StringType(), True),
        *_strings(CUSTOMER_ATTRIBUTES),
        StructField("last_updated_at", TimestampNTZType(), True),
        StructField("batch_id", LongType(), True),
    ]
)

#: The staging table a customer merge reads: the feed without its load column.
CUSTOMER_STAGING = StructType(
    [
        StructField("customer_id", StringType(), False),
        *_strings(CUSTOMER_ATTRIBUTES),
        StructField("last_updated_at", TimestampNTZType(), True),
    ]
)

CUSTOMER_DIM = StructType(
    [
        StructField("customer_id", StringType(), True),
        *_strings(CUSTOMER_ATTRIBUTES),
        StructField("valid_from", TimestampNTZType(), True),
        StructField("valid_to", TimestampNTZType(), True),
        StructField("is_current", BooleanType(), True),
    ]
)

BILLING = StructType([StructField("contact_name", StringType(), True), StructField("phone", StringType(), True)])

_SUBSCRIPTION_PAYLOAD = [
    StructField("customer_id", StringType(), True),
    StructField("product_code", StringType(), True),
    StructField("plan_tier", StringType(), True),
    StructField("seats", IntegerType(), True),
    StructField("monthly_fee", DoubleType(), True),
    StructField("features", ArrayType(StringType(), True), True),
    StructField("billing", BILLING, True),
]

SUBSCRIPTION_FEED = StructType(
    [
        *_SUBSCRIPTION_PAYLOAD,
        StructField("updated_at", TimestampNTZType(), True),
        StructField("batch_id", LongType(), True),
    ]
)

SUBSCRIPTION_DIM = StructType(
    [
        *_SUBSCRIPTION_PAYLOAD,
        StructField("effective_start", TimestampType(), True),
        StructField("effective_end", TimestampType(), True),
        StructField("is_active", BooleanType(), True),
    ]
)

LOAD_BATCHES = StructType(
    [
        StructField("batch_id", LongType(), True),
        StructField("feed_name", StringType(), True),
        StructField("batch_kind", StringType(), True),
        StructField("period_start", TimestampNTZType(), True),
        StructField("period_end", TimestampNTZType(), True),
        StructField("received_at", TimestampNTZType(), True),
        StructField("effective_at", TimestampNTZType(), True),
    ]
)

MERGE_SPECS = StructType(
    [
        StructField("spec_name", StringType(), True),
        StructField("source_table", StringType(), True),
        StructField("target_table", StringType(), True),
        StructField("key_columns", ArrayType(StringType(), True), True),
        StructField("change_columns", ArrayType(StringType(), True), True),
        StructField("start_column", StringType(), True),
        StructField("end_column", StringType(), True),
        StructField("current_column", StringType(), True),
        StructField("order_column", StringType(), True),
        StructField("high_date", StringType(), True),
        StructField("expire_missing", BooleanType(), True),
    ]
)

#: Declared schema per table name.
TABLES = {
    "customer_feed": CUSTOMER_FEED,
    "customer_dim": CUSTOMER_DIM,
    "subscription_feed": SUBSCRIPTION_FEED,
    "subscription_dim": SUBSCRIPTION_DIM,
    "load_batches": LOAD_BATCHES,
    "merge_specs": MERGE_SPECS,
}
