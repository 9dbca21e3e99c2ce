"""Approximate reports stay within their promised error of exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tempora.operators.history import duration_days
from tempora.plans import customer, customer_reports


def test_approx_distinct_keys_within_five_percent(spark, sf0001):
    approx = {r.batch_id: (r.approx_keys, r.rows) for r in customer_reports.customer_feed_approx_distinct_keys(spark, sf0001).collect()}
    feed = customer.customer_feed(spark, sf0001)
    exact = {r.batch_id: (r.k, r.n) for r in feed.groupBy("batch_id").agg(
        F.countDistinct("customer_id").alias("k"), F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for b, (k, n) in exact.items():
        assert approx[b][1] == n
        assert abs(approx[b][0] - k) <= 0.05 * k


def test_heavy_keys_report_every_key_over_one_percent(spark, odd):
    got = {r.customer_id: r.approx_rows for r in customer_reports.customer_feed_heavy_keys(spark, odd).collect()}
    feed = customer.customer_feed(spark, odd).where(F.col("customer_id").isNotNull())
    n = feed.count()
    counts = {r.customer_id: r["count"] for r in feed.groupBy("customer_id").count().collect()}
    must = {k for k, c in counts.items() if c >= 0.01 * n}
    never = {k for k, c in counts.items() if c < 0.005 * n}
    assert must <= set(got)
    assert not (never & set(got))
    for k, approx in got.items():
        assert abs(approx - counts[k]) <= 0.001 * n


def test_duration_quantiles_within_half_a_percent_of_rank(spark, odd):
    out = customer_reports.customer_version_duration_quantiles(spark, odd).collect()
    dim = customer.customer_dim(spark, odd).where(F.col("valid_to").isNotNull()).distinct()
    durations = sorted(r.d for r in dim.select(duration_days("valid_from", "valid_to").alias("d")).collect())
    n = len(durations)
    assert {r.rows for r in out} == {n}
    for r in out:
        lo = sum(1 for d in durations if d < r.duration_days)
        hi = sum(1 for d in durations if d <= r.duration_days)
        target = r.p * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_integrity_violations_find_every_rule_present(spark, odd):
    rules = {r.rule for r in customer_reports.customer_dim_integrity_violations(spark, odd).collect()}
    assert {"multiple_current", "no_current", "null_flag", "duplicate_row"} <= rules
