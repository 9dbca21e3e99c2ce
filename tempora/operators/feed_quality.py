"""Data-quality operators over a feed of batches.

They find what a merge would reject or mis-handle (NULL or malformed keys),
what it silently absorbs (exact re-deliveries, repeated keys, late rows) and
how skewed the feed is. Every count is a group-by with partial aggregation:
exact copies and the rows of a hot key are reduced on the map side before any
shuffle, so a key that holds a third of the feed costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.columns import col, cols
from tempora.operators.winners import NULL_KEY, any_key_null, latest_per_key


def quarantine_null_keys(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL key part, all columns, plus ``reason = 'null_key'``."""
    return feed.where(any_key_null(keys)).withColumn("reason", F.lit(NULL_KEY))


def malformed_keys(feed: DataFrame, key: str, pattern: str, batch: str = "batch_id") -> DataFrame:
    """Distinct non-NULL keys not matching ``pattern`` (a full-match regex).

    ``canonical`` is the key upper-cased and stripped of surrounding white
    space when that matches, else NULL.
    """
    full = f"^(?:{pattern})\\z"
    bad = feed.where(col(key).isNotNull() & ~col(key).rlike(full))
    stripped = F.upper(F.regexp_replace(col(key), r"^\s+|\s+$", ""))
    per_key = bad.groupBy(col(key)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(col(batch)).alias("batches"),
    )
    return per_key.select(
        col(key),
        "rows",
        "batches",
        F.when(stripped.rlike(full), stripped).alias("canonical"),
    )


def exact_duplicates(feed: DataFrame) -> DataFrame:
    """Distinct rows occurring two or more times, with ``copies``."""
    counted = feed.groupBy(*cols(feed.columns)).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def repeated_keys(feed: DataFrame, keys: Sequence[str], order_by: str, batch: str = "batch_id") -> DataFrame:
    """Per (batch, key) sent two or more times: rows, distinct rows, NULL
    timestamps, and whether two distinct rows share the latest timestamp."""
    ok = feed.where(~any_key_null(keys))
    per_row = ok.groupBy(*cols(ok.columns)).agg(F.count(F.lit(1)).alias("__n"))
    group = [batch, *keys]
    per_time = per_row.groupBy(*cols(group), col(order_by)).agg(
        F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__distinct")
    )
    out = per_time.groupBy(*cols(group)).agg(
        F.sum("__n").alias("rows"),
        F.sum("__distinct").alias("distinct_rows"),
        F.sum(F.when(col(order_by).isNull(), F.col("__n")).otherwise(0)).alias("null_timestamps"),
        F.coalesce(F.max_by("__distinct", col(order_by)), F.lit(0)).alias("__at_max"),
    )
    return out.where(F.col("rows") >= 2).select(
        *cols(group),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("null_timestamps").cast("bigint").alias("null_timestamps"),
        (F.col("__at_max") >= 2).alias("latest_tied"),
    )


def late_rows(
    feed: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tiebreak: Sequence[str],
    batch: str = "batch_id",
) -> DataFrame:
    """Distinct rows whose ``order_by`` is before their batch's period start.

    ``lag_days``: whole days from the row's time to the period start.
    ``won``: whether the row is its key's winner within its batch.
    ``batches`` is the load log, a small control table that does not grow
    with the feed, so it is broadcast.
    """
    periods = F.broadcast(batches.select(col(batch), F.col("period_start")))
    ok = feed.where(~any_key_null(keys) & col(order_by).isNotNull())
    late = ok.join(periods, [batch], "inner").where(col(order_by) < F.col("period_start")).distinct()
    winners = latest_per_key(ok, [batch, *keys], order_by, tiebreak)
    others = [c for c in feed.columns if c not in (batch, *keys)]
    w = winners.select(*cols([batch, *keys]), F.struct(*cols(others)).alias("__w"))
    joined = late.join(w, [batch, *keys], "left")
    won = F.coalesce(F.struct(*cols(others)).eqNullSafe(F.col("__w")), F.lit(False))
    lag = F.expr(f"timestampdiff(DAY, `{order_by}`, period_start)").cast("int")
    return joined.select(*cols(keys), col(batch), col(order_by), lag.alias("lag_days"), won.alias("won"))


def batch_profile(
    feed: DataFrame, batches: DataFrame, keys: Sequence[str], order_by: str, batch: str = "batch_id"
) -> DataFrame:
    """One data-quality row per batch present in the feed.

    Rows, distinct rows, distinct non-NULL keys, NULL keys, NULL timestamps,
    late rows (before the batch's period start), keys sent twice or more, and
    the row count of the batch's most frequent key.

    One chain of partially aggregated group-bys: distinct rows with their
    counts, then per (batch, key) totals (the NULL key is one group), then per
    batch; each level only sums the one below, so the feed is read once.
    """
    periods = F.broadcast(batches.select(col(batch), F.col("period_start")))
    per_row = feed.groupBy(*cols(feed.columns)).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    late = col(order_by) < F.col("period_start")
    per_key = (
        per_row.join(periods, [batch], "left")
        .groupBy(col(batch), *cols(keys))
        .agg(
            F.sum(n).alias("__rows"),
            F.count(F.lit(1)).alias("__distinct"),
            F.sum(F.when(col(order_by).isNull(), n).otherwise(0)).alias("__null_ts"),
            F.sum(F.when(late, n).otherwise(0)).alias("__late"),
        )
    )
    null_key = any_key_null(keys)
    k_rows = F.col("__rows")
    out = per_key.groupBy(col(batch)).agg(
        F.sum(k_rows).alias("rows"),
        F.sum("__distinct").alias("distinct_rows"),
        F.count_if(~null_key).alias("keys"),
        F.sum(F.when(null_key, k_rows).otherwise(0)).alias("null_keys"),
        F.sum("__null_ts").alias("null_timestamps"),
        F.sum("__late").alias("late_rows"),
        F.count_if(~null_key & (k_rows >= 2)).alias("repeated_keys"),
        F.max(F.when(~null_key, k_rows)).alias("hot_key_rows"),
    )
    return out.select(
        col(batch),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in (
                "rows",
                "distinct_rows",
                "keys",
                "null_keys",
                "null_timestamps",
                "late_rows",
                "repeated_keys",
                "hot_key_rows",
            )
        ],
    )


def approx_distinct_keys(feed: DataFrame, key: str, batch: str = "batch_id", rsd: float = 0.01) -> DataFrame:
    """Per batch: HyperLogLog++ estimate of distinct non-NULL keys, and exact rows.

    ``rsd = 0.01`` keeps the estimate well inside 5 % of the exact count; the
    sketch per task is a few kilobytes whatever the batch size.
    """
    return feed.groupBy(col(batch)).agg(
        F.approx_count_distinct(col(key), rsd).cast("bigint").alias("approx_keys"),
        F.count(F.lit(1)).alias("rows"),
    )


def heavy_keys(feed: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL-key rows.

    Counts are exact (a partially aggregated group-by), so every key at or
    above the share is reported and none below it. The total row count is one
    aggregate, read back as a single number.
    """
    ok = feed.where(col(key).isNotNull())
    total = ok.count()
    counts = ok.groupBy(col(key)).agg(F.count(F.lit(1)).alias("approx_rows"))
    if total == 0:
        return counts.select(col(key), "approx_rows", F.lit(0.0).alias("share"))
    share = F.col("approx_rows") / F.lit(float(total))
    return counts.where(share >= F.lit(min_share)).select(col(key), "approx_rows", share.alias("share"))
