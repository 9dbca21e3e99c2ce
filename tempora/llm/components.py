"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the greater neighbours of each node at the least node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point the lesser neighbours of each node, and itself, at the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node that has an edge, as columns (node, root).

    ``edges`` has two columns of one orderable type. The least nodes themselves
    have no row. Each round halves the distances, so rounds grow with the
    logarithm of a component's diameter; no node's neighbours are gathered.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    stars = saved(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state, seen = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first(), None
    while state[0] and state != seen:
        stars, seen = saved(_small_star(_large_star(stars))), state
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
