"""Structured Streaming jobs over the feeds.

The feeds are read with ``readStream`` from a folder (or a glob matching a
table's files) with the declared schema. Every job is restartable: the stream's
checkpoint records which input was processed, and each job's output is
written so that a micro-batch delivered again after a failure has no effect.

* :func:`start_history_merge`: each feed batch inside a micro-batch is applied
  to a :class:`~tempora.sources.store.HistoryStore` in ascending ``batch_id``,
  stamped with the batch's effective time from the load log (never the arrival
  time). The store's progress log is the guard: a batch at or below the last
  logged one is skipped, so re-delivery applies nothing twice.
* :func:`start_quarantine`: rows with a NULL key go to a Parquet file sink,
  whose commit log makes every row land exactly once across restarts.
* :func:`start_latest_per_key`: a streaming aggregation keeps, per key, the
  greatest ``(batch_id, ordering, tie-breaks)`` row in the state store; each
  micro-batch's updated keys are upserted into a published snapshot.
* :func:`start_batch_profile`: the per-batch quality profile, computed on
  each micro-batch and appended once per epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tempora.functions.columns import col, cols
from tempora.operators.feed_quality import batch_profile, quarantine_null_keys
from tempora.operators.winners import any_key_null
from tempora.plans.runs import Batch, replay
from tempora.sources.store import PLAIN, HistoryStore, VersionedTable
from tempora.spec import MergeSpec

#: The load log of a feed, or a function that reads it.
LoadLog = Sequence[Batch] | Callable[[], Sequence[Batch]]


def read_feed_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A feed as a stream of rows, with the declared schema (no inference)."""
    return spark.readStream.schema(schema).parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


class LateRowsError(ValueError):
    """Rows of a batch arrived after the batch was merged."""


def _merge_arrived(
    store: HistoryStore, arrivals: str, schema: StructType, spec: MergeSpec, load_log: LoadLog, finish: bool
) -> None:
    """Merge the arrived batches in order; the newest one only to ``finish``."""
    arrived = store.spark.read.schema(schema).parquet(arrivals).select(*cols(schema.names))
    done = store.state().last_batch
    waiting = arrived if done is None else arrived.where(F.col("batch_id") > done)
    ids = sorted(r["batch_id"] for r in waiting.select("batch_id").distinct().collect())
    by_id = {b.batch_id: b for b in (load_log() if callable(load_log) else load_log)} if ids else {}
    replay(store, arrived, [by_id[i] for i in (ids if finish else ids[:-1])], spec)


def start_history_merge(
    stream: DataFrame,
    store: HistoryStore,
    spec: MergeSpec,
    load_log: LoadLog,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply every feed batch arriving on ``stream`` to ``store``, in order.

    Rows are kept beside ``checkpoint`` as they arrive. A batch may arrive in
    several parts: it is merged once a later batch has arrived, the last one by
    :func:`finish_history_merge`. Rows that come after their batch was merged
    raise :class:`LateRowsError`, also after a restart; only the first part of a new
    checkpoint may repeat merged rows, as a stream begun anew does. A part delivered
    again after a failure replaces what was written of it; a mark tells which parts
    are complete.

    ``load_log``: kind and effective time per batch id, or a function that reads
    them anew for every part. Full snapshots also close current keys absent
    from them.
    """
    marks = VersionedTable(store.spark, f"{checkpoint}-marks", StructType([]))

    def apply(micro: DataFrame, epoch_id: int) -> None:
        part = f"{checkpoint}-arrivals/part={epoch_id}"
        if all(mark["batch_id"] != epoch_id for mark in marks.entries()):
            micro.write.mode("overwrite").parquet(part)
            done = store.state().last_batch
            if done is not None and marks.latest() is not None:
                late = store.spark.read.schema(micro.schema).parquet(part).where(F.col("batch_id") <= done)
                if not late.isEmpty():
                    raise LateRowsError(f"rows of batch {done} or earlier arrived after it was merged; they are in {part}")
            marks.append_entry(PLAIN, part, epoch_id)
        _merge_arrived(store, f"{checkpoint}-arrivals", micro.schema, spec, load_log, finish=False)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def finish_history_merge(
    store: HistoryStore, schema: StructType, spec: MergeSpec, load_log: LoadLog, checkpoint: str
) -> None:
    """Merge what a stopped :func:`start_history_merge` still holds back: the newest batch."""
    _merge_arrived(store, f"{checkpoint}-arrivals", schema, spec, load_log, finish=True)


def start_quarantine(
    stream: DataFrame, keys: Sequence[str], sink: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append rows with a NULL key part, with ``reason``, to a Parquet sink."""
    writer = (
        quarantine_null_keys(stream, keys)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def latest_state(stream: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row greatest by ``order`` (each NULL-lowest), as a streaming aggregate."""
    others = [c for c in stream.columns if c not in keys]
    ordering = F.struct(*[col(c).alias(f"o{i}") for i, c in enumerate(order)], F.struct(*cols(others)).alias("row"))
    agg = stream.where(~any_key_null(keys)).groupBy(*cols(keys)).agg(
        F.max(ordering).alias("__best")
    )
    return agg.select(*cols(keys), *[F.col("__best.row").getField(c).alias(c) for c in others]).select(
        *cols(stream.columns)
    )


def start_latest_per_key(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    table: VersionedTable,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table`` as one row per key: the latest by ``order`` seen so far.

    The state store holds the running maximum per key; each micro-batch emits
    only the keys it changed, which replace their rows in a new version of
    ``table``. An epoch already published is skipped on re-delivery.
    """
    updates = latest_state(stream, keys, order)

    def upsert(changed: DataFrame, epoch_id: int) -> None:
        last = table.latest()
        if last is not None and last["batch_id"] is not None and last["batch_id"] >= epoch_id:
            return
        previous = table.read() if last is not None else table.read_location(None)
        merged = previous.join(changed.select(*cols(keys)), list(keys), "left_anti").unionByName(changed)
        table.publish(merged, batch_id=epoch_id)

    writer = (
        updates.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def start_batch_profile(
    stream: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    order_by: str,
    table: VersionedTable,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the quality profile of every feed batch as it arrives.

    Rows of one feed batch arrive together, so a micro-batch's profile rows
    are final. Each epoch's rows go to their own location, logged once.
    """

    def profile(micro: DataFrame, epoch_id: int) -> None:
        if any(e["batch_id"] == epoch_id for e in table.entries()):
            return
        location = table.write_version(batch_profile(micro, batches, keys, order_by))
        table.append_entry(PLAIN, location, epoch_id)

    writer = stream.writeStream.foreachBatch(profile).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_appended(table: VersionedTable) -> DataFrame:
    """Every location appended to ``table``'s log, unioned."""
    locations = [e["location"] for e in table.entries() if e["location"]]
    if not locations:
        return table.read_location(None)
    return table.spark.read.schema(table.schema).parquet(*locations)
