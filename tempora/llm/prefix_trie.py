"""The trie of conversation prefixes: what conversations share, and what sharing saves.

A node is a distinct sequence of first turns. Turns are compared by 128-bit
hashes, and a node is named by the hash chained over its turns, so texts are
read once and never shuffled.

Subtree totals are computed by time-forward processing. Nodes are sorted by
reverse level order, deepest first; each sends its totals to its parent through a
priority queue, which holds them until the parent's turn comes. A queue that
grows too large spills sorted runs to disk.

The trie is cut into shards of bounded size. A node with more members than a
bound is heavy: at most one node in so many turns, and all of its ancestors are
heavy too. What hangs below a heavy node is a shard. The shards are processed in
parallel, their roots' totals are added up by parent, and the heavy nodes are
processed last in the same way.

Turns go by their number, null first, then by role and text; null roles and
texts are read as empty. Rows without a conversation id belong to no conversation
and are left out. Repeated rows are repeated turns. An empty table gives no rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.text import quoted, saved

#: Name of the root, and of nothing else.
ROOT = b""
#: Members that make a node heavy, at least; and how many heavy nodes there can be.
HEAVY_MEMBERS, MOST_HEAVY = 10_000, 100_000
#: Conversation ids written into one string at a time.
IDS_TOGETHER = 10_000


class SpillingQueue:
    """A priority queue that keeps at most ``limit`` items in memory."""

    def __init__(self, limit: int = 1_000_000):
        self.limit, self.items, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        if len(self.items) >= self.limit:
            run = TemporaryFile()
            for waiting in sorted(self.items):
                pickle.dump(waiting, run)
            run.seek(0)
            self.items = []
            self._load(len(self.runs), run)
        heappush(self.items, item)

    def _load(self, number: int, run) -> None:
        """Put the next item of a spilled run among the runs' first items."""
        try:
            heappush(self.runs, (pickle.load(run), number, run))
        except EOFError:
            run.close()

    def first(self) -> tuple | None:
        heads = [self.items[0]] if self.items else []
        heads += [self.runs[0][0]] if self.runs else []
        return min(heads, default=None)

    def pop(self) -> tuple:
        if not self.runs or self.items and self.items[0] <= self.runs[0][0]:
            return heappop(self.items)
        item, number, run = heappop(self.runs)
        self._load(number, run)
        return item


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation and prefix, from turns sorted by conversation; ``ends`` marks the whole one."""
    columns = ["conv_id", "depth", "node", "parent", "bytes", "ends"]
    last = None
    for batch in batches:
        out = []
        for conv, low, high, size in zip(batch["conv_id"], batch["low"], batch["high"], batch["bytes"]):
            if last is None or last[0] != conv:
                if last:
                    out.append((*last, True))
                last = (conv, 0, ROOT, None, 0)
            out.append((*last, False))
            name = blake2b(last[2] + low.to_bytes(8, "little", signed=True) + high.to_bytes(8, "little", signed=True), digest_size=16)
            last = (conv, last[1] + 1, name.digest(), last[2], size)
        yield pd.DataFrame(out, columns=columns)
    if last:
        yield pd.DataFrame([(*last, True)], columns=columns)


PREFIX_SCHEMA = "conv_id long, depth long, node binary, parent binary, bytes long, ends boolean"


def conversation_prefixes(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every prefix of every conversation, the empty one included."""
    role, text = (F.coalesce(quoted(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    hashed = turns.where(quoted(id_column).isNotNull()).select(
        quoted(id_column).cast("long").alias("conv_id"),
        quoted(turn_column).alias("turn"),
        F.xxhash64(role, text).alias("low"),
        F.xxhash64(F.lit(1), role, text).alias("high"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    # By a hash of the id: Spark 4.1 may leave out a repartition by a column that both sides of a
    # union below were partitioned by, although their partitions were merged differently since.
    ordered = hashed.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "low", "high")
    return ordered.mapInPandas(_prefixes, PREFIX_SCHEMA)


def _pass_upward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each node what its subtree holds, from nodes sorted by shard and reverse level order."""
    waiting = SpillingQueue()
    for batch in batches:
        totals = []
        columns = (batch[c] for c in ("shard", "depth", "node", "parent", "n_children", "n_leaves", "saved_tokens"))
        for shard, depth, node, parent, children, leaves, saved_tokens in zip(*columns):
            while waiting.first() and waiting.first()[:2] == (-depth, node):
                _, _, more_leaves, more_saved = waiting.pop()
                children, leaves, saved_tokens = children + 1, leaves + more_leaves, saved_tokens + more_saved
            leaves = leaves or 1
            totals.append((children, leaves, saved_tokens))
            if node != shard:
                waiting.push((1 - depth, parent, leaves, saved_tokens))
        batch[["n_children", "n_leaves", "saved_tokens"]] = pd.DataFrame(totals, index=batch.index, columns=range(3), dtype="int64")
        yield batch


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_children``, ``n_leaves`` and ``saved_tokens`` summed over their subtrees within each shard.

    The three columns hold what comes from outside the shard, and the node's own
    saved tokens. ``shard`` names the shard's root.
    """
    ordered = nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    return ordered.mapInPandas(_pass_upward, nodes.schema)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, digest = None, None
    for batch in batches:
        out = []
        for node, ids in zip(batch["node"], batch["ids"]):
            if node != current:
                if digest:
                    out.append((current, digest.hexdigest()))
                current, digest = node, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["node", "ends_sha256"])


def ends_digests(prefixes: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids, ascending and joined by commas."""
    ids = F.array_join(F.sort_array(F.collect_set("conv_id")), ",").alias("ids")
    block = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("block")
    strings = prefixes.where("ends").groupBy("node", block).agg(ids)
    return strings.repartition("node").sortWithinPartitions("node", "block").mapInPandas(_digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row per node of the trie of ``turns``.

    ``conversations`` may name, in its first column, conversations without turns.
    ``columns`` are those of :func:`conversation_prefixes`. Returned are the node's
    smallest member ``conv_id``, its ``depth``, the parent's smallest member,
    ``n_convs`` members, ``n_children``, the leaves ``n_leaves`` of its subtree,
    ``saved_tokens``: bytes of last turns that its subtree's members need not hold
    again, and ``ends_sha256`` of the members that end there.
    """
    prefixes = conversation_prefixes(turns, **columns)
    if conversations is not None:
        known = conversations.select(quoted(conversations.columns[0]).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        ids = turns.select(quoted(columns.get("id_column", "conv_id")).cast("long").alias("conv_id"))
        empty = known.join(ids, "conv_id", "left_anti")
        root = (F.lit(v).cast(t).alias(c) for c, v, t in (("depth", 0, "long"), ("node", ROOT, "binary"), ("parent", None, "binary"), ("bytes", 0, "long"), ("ends", True, "boolean")))
        prefixes = prefixes.unionByName(empty.select("conv_id", *root))
    prefixes = saved(prefixes)
    nodes = saved(
        prefixes.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
            F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        )
    )
    # Members add up to the prefixes, so at most MOST_HEAVY nodes have as many as this: few enough to broadcast.
    bound = max(HEAVY_MEMBERS, prefixes.count() // MOST_HEAVY)
    heavy = F.broadcast(nodes.where(F.col("n_convs") > bound))
    light_prefixes = prefixes.join(heavy.select("node"), "node", "left_anti")
    shards = light_prefixes.groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    nothing = F.lit(0).cast("long")
    own = ["conv_id", "depth", "node", "parent", "n_convs"]
    saves = ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")
    light = nodes.join(heavy.select("node"), "node", "left_anti").join(shards, "conv_id")
    light = saved(subtree_totals(light.select("shard", *own, nothing.alias("n_children"), nothing.alias("n_leaves"), saves)))
    below = light.where("node = shard").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below")
    )
    top = nodes.where(F.col("n_convs") > bound).join(below, "node", "left").select(
        F.lit(ROOT).alias("shard"), *own, F.coalesce("n_children", nothing).alias("n_children"),
        F.coalesce("n_leaves", nothing).alias("n_leaves"), (saves + F.coalesce("below", nothing)).alias("saved_tokens"),
    )
    top = subtree_totals(top)
    parent_of = lambda frame: frame.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    under_heavy = light.where("node = shard").unionByName(top).join(parent_of(heavy), "parent", "left")
    under_light = light.where("node != shard").join(parent_of(light), "parent")
    return under_heavy.unionByName(under_light).join(ends_digests(prefixes), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
