"""Merges described by a parameter table.

``merge_specs`` holds one row per target: source and target table names, key
and tracked column lists, the three control columns, an optional ordering
column and high date, and whether keys missing from a full snapshot close.

:func:`spec_problems` checks every row against the schemas of its tables
before anything runs. The check is a DataFrame job: the column lists of the
referenced tables form a small catalog DataFrame (one row per table), joined
to the spec rows and compared with array functions.

:func:`run_specs` turns each valid row into a :class:`~tempora.spec.MergeSpec`
and runs one batch through it, writing each target's next version to a new
location and returning one status row per spec.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tempora.plans.customer import customer_batch
from tempora.plans.merge import create_dimension
from tempora.plans.runs import Batch, publish_merge
from tempora.plans.subscription import subscription_batch
from tempora.sources.store import VersionedTable, new_run_root
from tempora.sources.tables import read_table, table_path
from tempora.spec import LATEST, REJECT, MergeSpec


def stored_columns(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    """The columns that a table has in storage; none when it doesn't exist."""
    try:
        return spark.read.parquet(table_path(tables_dir, name)).columns
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def table_columns(spark: SparkSession, tables_dir: str, names) -> DataFrame:
    """One row per table: ``table`` and its column names, as stored."""
    rows = [Row(table=n, columns=stored_columns(spark, tables_dir, n)) for n in sorted(set(names))]
    return spark.createDataFrame(rows, "table string, columns array<string>")


def spec_problems(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per spec: ``problems`` (sorted distinct codes) and ``valid``."""
    src = catalog.select(F.col("table").alias("source_table"), F.col("columns").alias("__src"))
    tgt = catalog.select(F.col("table").alias("target_table"), F.col("columns").alias("__tgt"))
    joined = F.broadcast(specs).join(src, "source_table", "left").join(tgt, "target_table", "left")
    keys, tracked = F.col("key_columns"), F.col("change_columns")
    controls = F.array(F.col("start_column"), F.col("end_column"), F.col("current_column"))
    src_cols = F.coalesce(F.col("__src"), F.array().cast("array<string>"))
    tgt_cols = F.coalesce(F.col("__tgt"), F.array().cast("array<string>"))
    order = F.when(F.col("order_column").isNull(), F.array().cast("array<string>")).otherwise(
        F.array(F.col("order_column"))
    )
    missing_in_target = F.size(F.array_except(F.concat(keys, tracked, controls), tgt_cols)) > 0
    missing_in_source = F.size(F.array_except(F.concat(keys, tracked, order), src_cols)) > 0
    bad_high = F.col("high_date").isNotNull() & F.try_to_timestamp(
        F.col("high_date"), F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNull()
    checks = [
        ("no_keys", F.size(keys) == 0),
        ("no_tracked", F.size(tracked) == 0),
        ("overlap", F.size(F.array_intersect(keys, tracked)) > 0),
        ("missing_column", missing_in_target | missing_in_source),
        ("control_in_source", F.size(F.array_intersect(controls, src_cols)) > 0),
        ("bad_high_date", bad_high),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    problems = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))
    return joined.select("spec_name", problems.alias("problems")).withColumn(
        "valid", F.size(F.col("problems")) == 0
    )


def merge_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "merge_specs")


def merge_spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merge parameter row checked against its source and target schemas."""
    specs = merge_specs(spark, tables_dir)
    names = [r[c] for r in specs.select("source_table", "target_table").collect() for c in ("source_table", "target_table")]
    return spec_problems(specs, table_columns(spark, tables_dir, names))


def spec_from_row(row: Row) -> MergeSpec:
    """A :class:`MergeSpec` from one parameter row.

    Without an ordering column, repeated keys are rejected, as the high-date
    style does; the caller names the source's load columns.
    """
    order = row["order_column"]
    return MergeSpec(
        keys=tuple(row["key_columns"]),
        tracked=tuple(row["change_columns"]),
        start_column=row["start_column"],
        end_column=row["end_column"],
        current_column=row["current_column"],
        order_by=order,
        high_date=row["high_date"],
        expire_missing=bool(row["expire_missing"]),
        repeated_keys=LATEST if order else REJECT,
    )


RUN_COLUMNS = (
    "spec_name string, batch_id bigint, status string, new_keys bigint, changed_keys bigint, "
    "unchanged_keys bigint, closed_missing bigint, rejected_rows bigint"
)


def run_specs(
    spark: SparkSession, tables_dir: str, customer_batch_id: int | None = None, subscription_batch_id: int | None = None
) -> DataFrame:
    """Run one batch through every valid spec; one status row per spec.

    Customer specs take the customer batch; a spec that closes missing keys
    runs only when that batch is a full snapshot and is skipped otherwise.
    Each spec reads its own target table and writes its next version to a new
    location. Specs that fail validation raise before anything is written.
    """
    validation = {r["spec_name"]: r for r in merge_spec_validation(spark, tables_dir).collect()}
    bad = {k: list(v["problems"]) for k, v in validation.items() if not v["valid"]}
    if bad:
        raise ValueError(f"invalid merge specs: {bad}")
    batches: dict[str, Batch] = {
        "customer_feed": customer_batch(spark, tables_dir, customer_batch_id),
        "subscription_feed": subscription_batch(spark, tables_dir, subscription_batch_id),
    }
    root = new_run_root(spark, "spec_driven_merge_run")
    out = []
    for row in merge_specs(spark, tables_dir).orderBy("spec_name").collect():
        batch = batches[row["source_table"]]
        if row["expire_missing"] and batch.batch_kind != "full":
            out.append((row["spec_name"], None, "SKIPPED", 0, 0, 0, 0, 0))
            continue
        source_all = read_table(spark, tables_dir, row["source_table"])
        target = read_table(spark, tables_dir, row["target_table"])
        spec = spec_from_row(row)
        extra = tuple(c for c in source_all.columns if c not in target.columns and c != spec.order_by)
        spec = spec.with_options(load_columns=extra)
        source = source_all.where(F.col("batch_id") == batch.batch_id)
        table = VersionedTable(spark, f"{root}/{row['spec_name']}", target.schema, fresh=True)
        _, r = publish_merge(table, target, source, spec, batch)
        rejected = r["null_key_rows"] + r.get("repeated_key_rows", 0)
        out.append(
            (
                row["spec_name"], batch.batch_id, r["status"], r["new_keys"], r["changed_keys"],
                r["unchanged_keys"], r["closed_missing"], rejected,
            )
        )
    return spark.createDataFrame(out, RUN_COLUMNS)


def spec_driven_merge_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merges of the parameter table, one batch each, with a status row per spec."""
    return run_specs(spark, tables_dir)


#: Columns of the feeds that a history does not carry.
LOAD_COLUMNS = ("batch_id", "last_updated_at", "updated_at")


def create_history_tables(spark: SparkSession, tables_dir: str, root: str) -> dict[str, tuple[VersionedTable, MergeSpec]]:
    """An empty history table under ``root`` for every merge spec, by spec name, ready for a first merge."""
    tables = {}
    for row in merge_specs(spark, tables_dir).collect():
        source = read_table(spark, tables_dir, row["source_table"])
        spec = spec_from_row(row)
        spec = spec.with_options(load_columns=tuple(c for c in LOAD_COLUMNS if c in source.columns and c != spec.order_by))
        empty = create_dimension(source, spec)
        tables[row["spec_name"]] = VersionedTable(spark, f"{root}/{row['spec_name']}", empty.schema, fresh=True), spec
        tables[row["spec_name"]][0].publish(empty)
    return tables


def history_tables_from_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of the empty history table created for each merge spec."""
    tables = create_history_tables(spark, tables_dir, new_run_root(spark, "history_tables_from_specs"))
    rows = [
        (name, position, field.name, field.dataType.simpleString(), field.name in spec.keys)
        for name, (table, spec) in tables.items()
        for position, field in enumerate(table.read().schema, 1)
    ]
    return spark.createDataFrame(rows, "spec_name string, position int, column_name string, column_type string, required boolean")
