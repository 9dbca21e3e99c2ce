"""Merges of tables that the catalog knows by name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.plans.customer import CUSTOMER_SPEC, batch_rows, customer_batch, customer_dim
from tempora.plans.runs import Batch, publish_merge
from tempora.sources.store import VersionedTable, new_run_root
from tempora.spec import MergeSpec


def quoted_name(name: str) -> str:
    """A qualified table name with each part quoted."""
    return ".".join(f"`{part}`" for part in name.replace("`", "").split("."))


def replace_table(spark: SparkSession, name: str, rows: DataFrame, root: str) -> str:
    """Make ``rows`` the content of table ``name``, which is created if it is unknown.

    The rows are written to a new location first; then the catalog switches to it
    in one step. Earlier content stays where it was, for readers that began before.
    """
    location = VersionedTable(spark, root, rows.schema, fresh=True).write_version(rows)
    point_table(spark, name, location)
    return location


def point_table(spark: SparkSession, name: str, location: str) -> None:
    """Make table ``name`` read the Parquet files at ``location``."""
    place = location.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted_name(name)} SET LOCATION '{place}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {quoted_name(name)} USING parquet LOCATION '{place}'")


def merge_tables(spark: SparkSession, staging: str, dimension: str, spec: MergeSpec, at: datetime | None = None) -> dict:
    """Merge the table named ``staging`` into the one named ``dimension``; returns a report naming it.

    Without ``at``, the session's local clock is read once and stamps every change.
    An unknown name, or a current version that starts at or after the run's time,
    is an error that leaves the dimension as it was.
    """
    source, history = spark.table(staging), spark.table(dimension)
    if at is None:
        at = spark.range(1).select(F.localtimestamp()).first()[0]
    table = VersionedTable(spark, new_run_root(spark, "merge_tables"), history.schema, fresh=True)
    entry, report = publish_merge(table, history, source, spec, Batch(0, "delta", at))
    point_table(spark, dimension, entry["location"])
    return {**report, "target": dimension, "at": at}


def customer_merge_by_table_name(
    spark: SparkSession,
    tables_dir: str,
    batch_id: int | None = None,
    staging: str = "tempora_customer_staging",
    dimension: str = "tempora_customer_history",
    at: datetime | None = None,
) -> DataFrame:
    """One customer batch merged into the customer history, both read and written by table name."""
    batch = customer_batch(spark, tables_dir, batch_id)
    root = new_run_root(spark, "customer_merge_by_table_name")
    replace_table(spark, staging, batch_rows(spark, tables_dir, batch.batch_id).drop("batch_id"), root + "/staging")
    replace_table(spark, dimension, customer_dim(spark, tables_dir), root + "/history")
    merge_tables(spark, staging, dimension, CUSTOMER_SPEC.with_options(load_columns=()), at)
    return spark.table(dimension)
