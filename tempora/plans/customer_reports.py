"""Reports and maintenance jobs over the customer history and feed.

History jobs read ``customer_dim`` (or any history with its columns); feed jobs
read the whole ``customer_feed``. Maintenance jobs (compaction, repair,
quarantine) write their output as a new published version and return it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tempora.operators import feed_quality, history
from tempora.plans.customer import (
    CUSTOMER_SPEC,
    customer_dim,
    customer_feed,
    load_batches,
)
from tempora.functions.timestamps import HIGH_DATE
from tempora.sources.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_DIM, CUSTOMER_FEED
from tempora.sources.store import VersionedTable, new_run_root

KEY = "customer_id"
START, END, FLAG = "valid_from", "valid_to", "is_current"

#: Documented form of a customer key: 'CU' and nine ASCII digits.
CUSTOMER_KEY_PATTERN = "CU[0-9]{9}"

#: Default instants of the point-in-time reports.
DEFAULT_AS_OF = datetime(2022, 1, 1)
DEFAULT_WINDOW = (datetime(2022, 1, 1), datetime(2023, 1, 1))


def _publish(spark: SparkSession, name: str, df: DataFrame, schema=CUSTOMER_DIM) -> DataFrame:
    table = VersionedTable(spark, new_run_root(spark, name), schema, fresh=True)
    table.publish(df)
    return table.read()


def customer_dim_as_of(spark: SparkSession, tables_dir: str, at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The history rows valid at ``at`` (half-open intervals, flag ignored)."""
    return history.as_of(customer_dim(spark, tables_dir), at, START, END)


def customer_changes_between(
    spark: SparkSession, tables_dir: str, t1: datetime = DEFAULT_WINDOW[0], t2: datetime = DEFAULT_WINDOW[1]
) -> DataFrame:
    """Versions opened or closed inside ``[t1, t2)``, as a change feed."""
    return history.changes_between(customer_dim(spark, tables_dir), t1, t2, [KEY], CUSTOMER_ATTRIBUTES, START, END)


def customer_attribute_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and attribute, how many version transitions changed it."""
    return history.attribute_change_counts(customer_dim(spark, tables_dir), [KEY], CUSTOMER_ATTRIBUTES, START, END)


def customer_versions_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: versions, distinct versions, span, current and open rows."""
    return history.versions_per_key(customer_dim(spark, tables_dir), [KEY], START, END, FLAG)


def customer_history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse needless re-versions and publish the compacted history."""
    compacted = history.compact(customer_dim(spark, tables_dir), [KEY], CUSTOMER_ATTRIBUTES, START, END, FLAG)
    return _publish(spark, "customer_history_compaction", compacted)


def customer_current_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one current version per customer and publish the repaired history."""
    repaired = history.repair_current(customer_dim(spark, tables_dir), [KEY], START, END, FLAG)
    return _publish(spark, "customer_current_repair", repaired)


def customer_dim_integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers breaking the history rules a merge relies on, per rule."""
    return history.integrity_violations(customer_dim(spark, tables_dir), [KEY], START, END, FLAG)


def customer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions with a version number, sorted by customer and version."""
    return history.version_history(customer_dim(spark, tables_dir), [KEY], START, END)


def customer_version_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of closed-version durations, in days."""
    return history.duration_quantiles(customer_dim(spark, tables_dir), START, END)


def customer_open_end_to_high_date(spark: SparkSession, tables_dir: str, high_date: str = HIGH_DATE) -> DataFrame:
    """The history with NULL ends replaced by the high date."""
    return history.open_ends_to_high_date(customer_dim(spark, tables_dir), END, high_date)


# --- feed quality --------------------------------------------------------------


def customer_feed_key_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a NULL key, written to their own quarantine table."""
    rows = feed_quality.quarantine_null_keys(customer_feed(spark, tables_dir), [KEY])
    schema = StructType([*CUSTOMER_FEED.fields, StructField("reason", StringType(), True)])
    return _publish(spark, "customer_feed_key_quarantine", rows, schema)


def customer_feed_malformed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL keys not of the documented form, with a canonical fix if any."""
    return feed_quality.malformed_keys(customer_feed(spark, tables_dir), KEY, CUSTOMER_KEY_PATTERN)


def customer_feed_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows delivered more than once, with the number of copies."""
    return feed_quality.exact_duplicates(customer_feed(spark, tables_dir))


def customer_feed_repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, keys sent more than once, and whether the latest time is tied."""
    return feed_quality.repeated_keys(customer_feed(spark, tables_dir), [KEY], "last_updated_at")


def customer_late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows older than their batch's period, and whether each still won."""
    return feed_quality.late_rows(
        customer_feed(spark, tables_dir),
        load_batches(spark, tables_dir),
        [KEY],
        CUSTOMER_SPEC.order_by,
        CUSTOMER_ATTRIBUTES,
    )


def customer_feed_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality row per feed batch."""
    return feed_quality.batch_profile(
        customer_feed(spark, tables_dir), load_batches(spark, tables_dir), [KEY], "last_updated_at"
    )


def customer_feed_approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per batch."""
    return feed_quality.approx_distinct_keys(customer_feed(spark, tables_dir), KEY)


def customer_feed_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least 1 % of the feed's rows."""
    return feed_quality.heavy_keys(customer_feed(spark, tables_dir), KEY)
