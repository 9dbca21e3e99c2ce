"""Removal of lines that an earlier document already holds.

Documents arrive in batches. The hashes of all lines seen so far are kept as
sorted runs on levels: every batch adds one run to the lowest level, and when a
level holds ``fanout`` runs they are merged into one run of the next level. So a
hash is rewritten only as often as there are levels, and a batch meets few runs.

Runs are tables bucketed and sorted by hash. A batch is compared with them by
merge anti-joins, for which only the batch's own hashes are shuffled. Hashes
have 128 bits; texts never enter a run.

A log names the runs that count and where each batch's result lies. A batch that
was added before is not added again: its stored result is returned. A job that
stopped midway can therefore simply be run again.

A line's key is the line without white space at both ends and with A-Z
lower-cased. Short keys are never dropped. Within a batch the least document id
keeps a line; rows of one id are one document. A null id comes after all others.
Null and empty texts have one empty line. Repeated rows are treated alike. An
empty table gives no rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tempora.llm.text import quoted, whole_text
from tempora.sources.store import PLAIN, VersionedTable

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASHES = ("low", "high")


def line_key(line: Column) -> Column:
    """``line`` without white space at both ends, A-Z lower-cased."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER)), F.lit(WHITE_SPACE))


def long_lines(docs: DataFrame, min_chars: int, id_column: str, text_column: str) -> DataFrame:
    """One row per line with a key of ``min_chars`` code points or more: (id, text_hash, position, low, high)."""
    text = whole_text(text_column)
    lines = docs.select(quoted(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
    keys = lines.select("id", "text_hash", "position", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= min_chars).select(
        "id", "text_hash", "position", F.xxhash64("key").alias("low"), F.xxhash64(F.lit(1), "key").alias("high")
    )


class LineRuns:
    """The lines of all batches so far, under the shared folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None, fanout: int = 4):
        """``fanout``: runs that a level holds before they are merged.

        ``buckets``: parts of a run, fixed when ``path`` is first used; by default as many as shuffles have.
        """
        self.spark, self.fanout, self.names = spark, fanout, set()
        self.log = VersionedTable(spark, path, StructType([]))
        latest = self.log.latest()
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.state = json.loads(latest["detail"]) if latest else {"buckets": buckets, "levels": []}

    def _table(self, location: str) -> str:
        """The catalog name of a run; Spark needs one to know its buckets and order."""
        name = "line_run_" + location.rsplit("-", 1)[1]
        self.names.add(name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (low BIGINT, high BIGINT) USING parquet "
            f"CLUSTERED BY (low, high) SORTED BY (low, high) INTO {self.state['buckets']} BUCKETS LOCATION '{location}'"
        )
        return name

    def _write(self, hashes: DataFrame) -> str:
        location = self.log.new_location("run")
        hashes.repartition(self.state["buckets"], *HASHES).write.insertInto(self._table(location))
        return location

    def _forget_tables(self) -> None:
        """Take the runs' names out of the catalog; their files stay."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.names.clear()

    def runs(self) -> list[DataFrame]:
        """Every run that counts, as (low, high)."""
        return [self.spark.table(self._table(run)) for level in self.state["levels"] for run in level]

    def _merged(self, levels: list[list[str]]) -> list[list[str]]:
        """``levels`` with every full level merged into one run of the next."""
        levels = [*levels]
        for n, level in enumerate(levels):
            if len(level) >= self.fanout:
                runs = [self.spark.table(self._table(run)) for run in level]
                together = runs[0]
                for run in runs[1:]:
                    together = together.union(run)
                levels[n] = []
                if n + 1 == len(levels):
                    levels.append([])
                levels[n + 1] = [*levels[n + 1], self._write(together)]
        return levels

    def add(self, batch: int, docs: DataFrame, min_chars: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add a batch's lines; returns which of them to drop, as (id, text_hash, dropped).

        ``dropped`` holds the places of lines in the text, from 0, ascending.
        """
        result_schema = StructType(
            [
                StructField("id", docs.select(quoted(id_column)).schema[0].dataType),
                StructField("text_hash", LongType()),
                StructField("dropped", ArrayType(IntegerType())),
            ]
        )
        for entry in self.log.entries():
            if entry["batch_id"] == batch:
                return self.spark.read.schema(result_schema).parquet(entry["location"])
        lines = long_lines(docs, min_chars, id_column, text_column)
        new = lines.groupBy(*HASHES).agg(F.min("id").alias("id")).repartition(self.state["buckets"], *HASHES)
        for run in self.runs():
            # Written as an outer join: Spark would move a left_anti below the aggregate and shuffle every line.
            seen = run.withColumn("seen", F.lit(True)).hint("merge")
            new = new.join(seen, list(HASHES), "left").where(F.col("seen").isNull()).drop("seen")
        firsts = self.log.new_location("new")
        new.write.parquet(firsts)
        new = self.spark.read.schema(new.schema).parquet(firsts)
        same = [lines[h] == new[h] for h in HASHES] + [lines["id"].eqNullSafe(new["id"])]
        repeated = lines.join(new, same, "left_anti")
        location = self.log.new_location("dropped")
        repeated.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("position")).alias("dropped")).write.parquet(location)
        levels = self.state["levels"] or [[]]
        self.state["levels"] = self._merged([[*levels[0], self._write(new.select(*HASHES))], *levels[1:]])
        self.log.append_entry(PLAIN, location, batch, self.state)
        self._forget_tables()
        return self.spark.read.schema(result_schema).parquet(location)


def without_dropped(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(document, n_lines, n_dropped, kept): each row of ``docs`` and its text without the lines in ``dropped``."""
    rows = docs.select(F.struct("*").alias("document"), quoted(id_column).alias("row_id"), whole_text(text_column).alias("text"))
    rows = rows.withColumn("row_hash", F.xxhash64("text"))
    same = rows["row_id"].eqNullSafe(dropped["id"]) & (rows["row_hash"] == dropped["text_hash"])
    joined = rows.join(dropped, same, "left").select(
        "document", "text", F.split("text", "\n").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )
    ends = joined.select(
        "document", "text", "lines", F.size("lines").alias("n_lines"), F.size("dropped").alias("n_dropped"),
        F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines"))).alias("cuts"),
    )
    between = lambda i: F.slice("lines", F.get("cuts", i) + 2, F.get("cuts", i + 1) - F.get("cuts", i) - 1)
    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.col("n_dropped")), between)), "\n")
    return ends.select(
        "document",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(kept).alias("kept"),
    )


def dedup_lines(docs: DataFrame, path: str, batches: int = 4, min_chars: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All of ``docs`` with repeated lines removed, see :func:`without_dropped`.

    Ids must be numbers. They are cut into ``batches`` ranges, added in order to
    the runs under ``path``, so the least id of all keeps a line.
    """
    number = quoted(id_column)
    cuts = sorted({int(c) for c in docs.select(number.alias("id")).approxQuantile("id", [n / batches for n in range(1, batches)], 0.01)})
    runs, dropped = LineRuns(docs.sparkSession, path, fanout=2), None
    for n, (after, until) in enumerate(zip([None, *cuts], [*cuts, None])):
        inside = F.lit(True) if after is None else (number > after) if until is not None else (number > after) | number.isNull()
        batch = docs.where(inside if until is None else inside & (number <= until))
        found = runs.add(n, batch, min_chars, id_column, text_column)
        dropped = found if dropped is None else dropped.unionByName(found)
    return without_dropped(docs, dropped, id_column, text_column)
