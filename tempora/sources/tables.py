"""Reading tables with declared schemas.

A table is addressed by a catalog name (``spark.table``) or by a folder that
holds ``<name>.parquet``. Reads check the stored schema against the declared
one by name and type (nullability is not enforced by Parquet) and fail on any
mismatch; the declared column order is then applied by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tempora.functions.columns import col
from tempora.sources.schemas import TABLES


class SchemaMismatch(TypeError):
    """A stored table does not have its declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path for ``readStream`` of table ``name``: a glob matching its file or folder.

    The file stream source lists a folder; the glob lets a table stored as a
    single ``<name>.parquet`` file be read the same way as a folder of files.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def check_schema(actual: StructType, declared: StructType, what: str = "table") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif _strip_nullability(stored[f.name]) != _strip_nullability(f.dataType):
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(problems))


def _strip_nullability(dtype):
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, MapType):
        return MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def as_declared(df: DataFrame, declared: StructType, what: str) -> DataFrame:
    """``df`` checked against and projected to ``declared``."""
    check_schema(df.schema, declared, what)
    return df.select(*[col(f.name) for f in declared.fields])


def read_declared(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet at ``path``, checked against and projected to ``declared``."""
    return as_declared(spark.read.parquet(path), declared, path)


def read_table(spark: SparkSession, tables_dir: str | None, name: str, declared: StructType | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema, if known.

    It comes from the folder ``tables_dir``, or from the session's catalog when
    that is ``None``; a catalog name may be qualified (``database.table``).
    """
    declared = declared or TABLES.get(name)
    df = spark.table(name) if tables_dir is None else spark.read.parquet(table_path(tables_dir, name))
    return df if declared is None else as_declared(df, declared, name)
