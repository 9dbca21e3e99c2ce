"""Comparing a Spark result with expected-result SQL run by DuckDB.

Both sides are collected as Python values and compared as bags of rows
(order-insensitive, repeats counted). Values are put in one canonical form
first: instants to naive UTC, NaN to a marker, lists and structs to tuples.
Python values are used rather than pandas because the high date
9999-12-31 overflows pandas timestamps.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = (
    "customer_feed",
    "customer_dim",
    "subscription_feed",
    "subscription_dim",
    "load_batches",
    "merge_specs",
    "customer",
    "events",
    "lineitem",
)


def canonical(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(canonical(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canonical(x) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(canonical(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(canonical(x) for x in r) for r in df.collect()]


def assert_same_bag(df, tables_dir: str, sql: str) -> int:
    """Assert equal column names and equal bags of rows; return the row count."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(tables_dir, sql)
    assert s_names == d_names, (s_names, d_names)
    s, d = Counter(s_rows), Counter(d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; only in spark {only_s}; only in sql {only_d}"
        )
    return len(s_rows)
