"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.sources.store import work_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_text(name: str) -> Column:
    """The text column as a string, null read as empty."""
    return F.coalesce(quoted(name).cast("string"), F.lit(""))


def utf8(name: str) -> Column:
    """The text column as UTF-8 bytes, null read as empty.

    On bytes, Python's ``lower()`` changes A-Z only and ``split()`` cuts at
    space, tab, line feed, vertical tab, form feed and carriage return only.
    """
    return whole_text(name).cast("binary")


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


class Memo(dict):
    """Remembers ``compute(key)`` for recently used keys.

    Holds at most twice ``size`` entries: when full, the current entries become
    the older ones, from which keys still in use are taken back.
    """

    def __init__(self, compute: Callable, size: int = 200_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = self.copy()
            self.clear()
        self[key] = value
        return value
