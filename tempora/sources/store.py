"""Versioned tables on plain Parquet: new location per write, append-only log.

Parquet folders have no ``UPDATE`` or transactions, and overwriting the folder
being read deletes it before the job can read it. So every write of a table
goes to a new, never reused location, and a small append-only log names the
location readers should use:

* **publish**: write the data to a new location; only after the write job has
  committed, append one log row. A log append is a single new file, so readers
  see either the previous entry or the new one, never a half-written table.
  If the data write fails, no log row is added and the previous version stays
  readable and unchanged.
* **progress**: the same log carries the batch id of each published state, so
  a replay or a stream restarted after a stop reads its last completed batch
  from it and skips what is done.

Locations live under the shared folder the cluster names in
``spark.checkpoint.dir`` (see :func:`work_root`); nothing is written to a
machine-local folder unless the session runs in local mode with no such folder.
Files written by an attempt that failed before its log row are left in place;
the log never points at them.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tempora.functions.columns import col, cols
from tempora.operators.current import is_current

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("layout", StringType(), True),
        StructField("location", StringType(), True),
        StructField("batch_id", LongType(), True),
        StructField("detail", StringType(), True),
        StructField("written_at", StringType(), True),
    ]
)

#: Log layouts: a whole table, or one batch's output split into segments.
PLAIN = "plain"
EMPTY = "empty"
SEGMENTED = "segmented"

SEGMENT = "__segment"
SEG_CURRENT = "current"
SEG_SETTLED = "settled"
SEG_OPENED = "opened"

#: After so many batches that wrote only their changes, the next writes all current rows.
CHANGES_PER_SNAPSHOT = 11


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job state: ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    folder is made and set for the session; on a cluster the setting is
    required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tempora-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under :func:`work_root`."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tempora/{name}/{stamp}-{uuid.uuid4().hex[:10]}"


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()


class VersionedTable:
    """A table name backed by immutable versions and an append-only log."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, fresh: bool = False):
        """``fresh``: the caller just made ``root``, so its log is known to be empty."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._entries: list[Row] | None = [] if fresh else None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def new_location(self, label: str = "v") -> str:
        """A location no earlier write used."""
        return f"{self.root}/data/{label}-{uuid.uuid4().hex}"

    def entries(self) -> list[Row]:
        """Log rows in publication order (metadata only: one row per write).

        Read from storage once, then kept up to date by this writer's appends.
        """
        if self._entries is None:
            try:
                log = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
                self._entries = sorted(log.collect(), key=lambda r: r["seq"])
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._entries = []
        return list(self._entries)

    def refresh(self) -> None:
        """Forget the cached log, to see appends made by another writer."""
        self._entries = None

    def latest(self) -> Row | None:
        rows = self.entries()
        return rows[-1] if rows else None

    def append_entry(
        self,
        layout: str,
        location: str | None,
        batch_id: int | None = None,
        detail: dict | None = None,
    ) -> Row:
        """Append one log row; call only after the data write committed."""
        last = self.latest()
        entry = Row(
            seq=(last["seq"] + 1) if last else 1,
            layout=layout,
            location=location,
            batch_id=batch_id,
            detail=json.dumps(detail or {}, default=str, sort_keys=True),
            written_at=_now(),
        )
        # Built from literals on the JVM side: no Python data crosses to Spark.
        row = self.spark.range(1).select(
            *[F.lit(entry[f.name]).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields]
        )
        row.write.mode("append").json(self.log_path)
        self._entries = [*self.entries(), entry]
        return entry

    def write_version(self, df: DataFrame, label: str = "v") -> str:
        """Write ``df`` to a new location (fails if it somehow exists)."""
        location = self.new_location(label)
        df.write.mode("errorifexists").parquet(location)
        return location

    def publish(self, df: DataFrame, batch_id: int | None = None, detail: dict | None = None) -> Row:
        """Write ``df`` as a new version, then switch the name to it."""
        location = self.write_version(df)
        return self.append_entry(PLAIN, location, batch_id, detail)

    def read_location(self, location: str | None) -> DataFrame:
        if location is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(location)

    def read(self) -> DataFrame:
        """The latest published plain version."""
        entry = self.latest()
        if entry is None:
            raise LookupError(f"nothing published under {self.root}")
        return self.read_location(entry["location"])


@dataclass
class HistoryState:
    """Where a history stands after its last logged batch.

    ``settled``: locations holding rows that are no longer current, which no
    later batch can change. ``current``: where all current rows were last written.
    ``opened``: locations of the versions opened since, which take the place of
    their keys' earlier current rows. ``last``: the last batch's log details,
    empty when none was applied to the base.
    """

    base: str | None
    base_layout: str
    settled: list[str]
    current: str | None
    opened: list[str]
    last_batch: int | None
    last: dict

    @property
    def snapshot_due(self) -> bool:
        """Whether the next batch should write all current rows, not only its changes."""
        return (self.base_layout == EMPTY and self.current is None) or len(self.opened) >= CHANGES_PER_SNAPSHOT


class HistoryStore(VersionedTable):
    """A history kept as an immutable settled part plus its current rows.

    The base entry names a whole dimension (or an empty one). Each batch then
    writes one location with the rows it closed (``settled``) and either the
    versions it opened (``opened``) or, for full snapshots and now and then in
    between, the complete set of current rows after it (``current``). So a batch
    writes what it changes, and reads no more than the current rows and the
    changes of a bounded number of batches, however long the history is.
    """

    def state(self) -> HistoryState:
        base, layout, settled, current, opened, last_batch, last = None, EMPTY, [], None, [], None, {}
        for e in self.entries():
            if e["layout"] in (PLAIN, EMPTY):
                base, layout, settled, current, opened, last = e["location"], e["layout"], [], None, [], {}
            else:
                last = json.loads(e["detail"])
                if last["closed"]:
                    settled.append(e["location"])
                if last.get("snapshot", True):
                    current, opened = e["location"], []
                elif last["new_keys"] + last["changed_keys"]:
                    opened.append(e["location"])
            if e["batch_id"] is not None:
                last_batch = e["batch_id"]
        return HistoryState(base, layout, settled, current, opened, last_batch, last)

    def _segment(self, location: str, segment: str) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(SEGMENT, StringType(), True)])
        df = self.spark.read.schema(schema).parquet(location)
        return df.where(F.col(SEGMENT) == segment).drop(SEGMENT)

    def _segments(self, locations: list[str], segment: str) -> DataFrame:
        """One segment of many locations that all have it, in one scan."""
        return self.spark.read.schema(self.schema).parquet(*(f"{location}/{SEGMENT}={segment}" for location in locations))

    def segment_counts(self, location: str | None) -> dict[str, int]:
        """Rows stored in each segment of one batch's location; a batch that changed nothing may have none."""
        if location is None:
            return {}
        schema = StructType([*self.schema.fields, StructField(SEGMENT, StringType(), True)])
        stored = self.spark.read.schema(schema).parquet(location)
        return {r[SEGMENT]: r["count"] for r in stored.groupBy(SEGMENT).count().collect()}

    def current_rows(self, flag: str, among: DataFrame | None = None) -> DataFrame:
        """The current rows after the last logged batch; with ``among``, only those of the keys in it."""
        st = self.state()
        rows = self._segment(st.current, SEG_CURRENT) if st.current else self.read_location(st.base).where(is_current(flag))
        if st.opened:
            opened = self._segments(st.opened, SEG_OPENED).withColumn("__opened", F.lit(True))
            rows = rows.withColumn("__opened", F.lit(False)).unionByName(opened)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi")
        if st.opened:
            # A key's versions start one after the other, and each opened one replaced all before it.
            # Partitioned by an expression too: Spark 4.1 may leave out a later repartition by the keys where
            # both sides of a union had it, although their partitions were merged differently since.
            keys = cols(st.last["keys"])
            start, per_key = col(st.last["start_column"]), Window.partitionBy(F.xxhash64(*keys), *keys)
            latest = F.max(F.when(F.col("__opened"), start)).over(per_key)
            rows = rows.withColumn("__latest", latest).where(F.col("__latest").isNull() | (start == F.col("__latest")))
        return rows.select(*cols(self.schema.names))

    def read_history(self, flag: str) -> DataFrame:
        """The whole history after the last logged batch."""
        st = self.state()
        base = self.read_location(st.base)
        if not st.last:
            return base
        out = base.where(~is_current(flag))
        if st.settled:
            out = out.unionByName(self._segments(st.settled, SEG_SETTLED))
        return out.unionByName(self.current_rows(flag))

    def start(self, base: str | None, batch_id: int | None = None) -> Row:
        """Log the starting dimension: a stored table's location, or empty."""
        return self.append_entry(PLAIN if base else EMPTY, base, batch_id)

    def write_batch(self, settled: DataFrame, current: DataFrame, label: str) -> str:
        """Write one batch's closed rows and new current snapshot in one job."""
        location = self.new_location(label)
        out = settled.select(*[col(c) for c in self.schema.fieldNames()], F.lit(SEG_SETTLED).alias(SEGMENT)).unionByName(
            current.select(*[col(c) for c in self.schema.fieldNames()], F.lit(SEG_CURRENT).alias(SEGMENT))
        )
        out.write.mode("errorifexists").partitionBy(SEGMENT).parquet(location)
        return location


def open_history(spark: SparkSession, name: str, schema: StructType, base: str | None, state_dir: str | None = None) -> HistoryStore:
    """The history kept under ``state_dir``, or a new one for job ``name`` without it.

    A new history starts from the stored table at ``base``, or empty.
    """
    store = HistoryStore(spark, state_dir or new_run_root(spark, name), schema, fresh=state_dir is None)
    if store.latest() is None:
        store.start(base)
    return store
