"""Erasing customers from every feed and history table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tempora.sources.store import PLAIN, VersionedTable, new_run_root
from tempora.sources.tables import read_table

CUSTOMER_TABLES = ("customer_feed", "customer_dim", "subscription_feed", "subscription_dim")
WHITE_SPACE = " \t\r\n"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def is_one_of(customer_id: Column, ids: Iterable[str | None]) -> Column:
    """Whether ``customer_id`` spells one of ``ids``, whatever its case and the white space around it."""
    wanted = {i.strip(WHITE_SPACE).translate(str.maketrans(LOWER, UPPER)) for i in ids if i is not None}
    spelt = F.translate(F.btrim(customer_id, F.lit(WHITE_SPACE)), LOWER, UPPER)
    return F.coalesce(spelt.isin(sorted(wanted)), F.lit(False))


def erase_customers(spark: SparkSession, tables_dir: str, ids: Sequence[str], published: VersionedTable) -> DataFrame:
    """Write all four tables without the rows of ``ids``, publish them together, and count what went.

    Each table is written below one new location, as ``<name>.parquet``. Readers
    of ``published`` find the latest such folder; they switch to it only after all
    four tables are complete.
    """
    location, counts = published.new_location("tables"), []
    for name in CUSTOMER_TABLES:
        rows = read_table(spark, tables_dir, name)
        rows.where(~is_one_of(F.col("customer_id"), ids)).write.parquet(f"{location}/{name}.parquet")
        before = rows.select(F.lit(name).alias("table_name"), F.lit(1).alias("before"), F.lit(0).alias("after"))
        after = spark.read.parquet(f"{location}/{name}.parquet").select(F.lit(name).alias("table_name"), F.lit(0).alias("before"), F.lit(1).alias("after"))
        counts.append(before.unionAll(after).groupBy("table_name").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    published.append_entry(PLAIN, location)
    report = counts[0]
    for more in counts[1:]:
        report = report.unionAll(more)
    names = spark.createDataFrame([(n,) for n in CUSTOMER_TABLES], "table_name string")
    before, after = (F.coalesce(c, F.lit(0)).cast("long") for c in ("before", "after"))
    return names.join(report, "table_name", "left").select(
        "table_name", before.alias("rows_before"), (before - after).alias("rows_erased"), after.alias("rows_after")
    )


def customer_erasure(spark: SparkSession, tables_dir: str, ids: Sequence[str] = ("CU000000001", "CU000000007")) -> DataFrame:
    """Erase the customers ``ids`` everywhere, so that no later replay brings them back."""
    published = VersionedTable(spark, new_run_root(spark, "customer_erasure"), StructType([]), fresh=True)
    return erase_customers(spark, tables_dir, ids, published)
