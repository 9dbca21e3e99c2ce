"""Merge parameters are checked against the tables as stored, not as declared."""

from __future__ import annotations

from pyspark.sql import functions as F

from tempora.plans.specs import merge_spec_validation
from tempora.sources.store import new_run_root


def test_stored_columns_decide(spark, sf0001):
    root = new_run_root(spark, "test-specs")
    specs = spark.read.parquet(f"{sf0001}/merge_specs.parquet")
    elsewhere = specs.limit(1).withColumns({"spec_name": F.lit("elsewhere"), "source_table": F.lit("no_such_table")})
    specs.union(elsewhere).write.parquet(f"{root}/merge_specs.parquet")
    for name in ("customer_dim", "subscription_feed", "subscription_dim"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(1).write.parquet(f"{root}/{name}.parquet")
    feed = spark.read.parquet(f"{sf0001}/customer_feed.parquet").limit(1)
    feed.withColumn("is_current", F.lit(True)).drop("email").write.parquet(f"{root}/customer_feed.parquet")
    problems = {r["spec_name"]: r["problems"] for r in merge_spec_validation(spark, root).collect()}
    assert problems["elsewhere"] == ["missing_column"]
    of_feed = [problems[r["spec_name"]] for r in specs.where("source_table = 'customer_feed'").collect()]
    assert of_feed and all({"control_in_source", "missing_column"} <= set(p) for p in of_feed)
