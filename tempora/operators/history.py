"""Operators that read a Type 2 history.

All of them work on any history given its key, attribute and control column
names. Intervals are half-open, ``[start, end)``, and a NULL end means open.

Per-key sequences (transitions, runs, repairs, overlap sweeps) use windows
partitioned by the key. A window keeps one key's rows in one task; Spark's
window buffer spills to disk, so a key with very many versions is slow but
does not fail. Exact duplicate rows are collapsed first with a partially
aggregated group-by, which also bounds each key's window input by its
distinct versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import col, cols
from tempora.functions.compare import null_safe_differs
from tempora.functions.timestamps import timestamp_literal


def _lit_for(df: DataFrame, column: str, value) -> Column:
    return timestamp_literal(value, df.schema[column].dataType)


def in_force(start: Column, end: Column, at: Column) -> Column:
    """``start <= at < end``, with a NULL end meaning open."""
    return (start <= at) & (end.isNull() | (at < end))


def as_of(dim: DataFrame, at, start: str, end: str) -> DataFrame:
    """Rows whose interval contains ``at``; the flag is not consulted."""
    return dim.where(in_force(col(start), col(end), _lit_for(dim, start, at)))


def distinct_with_counts(df: DataFrame, name: str = "__n") -> DataFrame:
    """Distinct rows with their number of occurrences (NULL equal to NULL)."""
    return df.groupBy(*cols(df.columns)).agg(F.count(F.lit(1)).alias(name))


def by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` hash partitioned on the key, for per-key windows.

    De-duplicating rows and a window over the key both accept this one
    partitioning (a key is a subset of all columns), so a per-key sequence
    costs one shuffle. A window keeps each key in one task anyway, so nothing
    is lost against partitioning by all columns first.
    """
    return df.repartition(*cols(keys))


def changes_between(
    dim: DataFrame,
    t1,
    t2,
    keys: Sequence[str],
    attributes: Sequence[str],
    start: str,
    end: str,
) -> DataFrame:
    """Events ``opened`` (start in [t1, t2)) and ``closed`` (end in [t1, t2)).

    One output row per history row and event; a row can give both.
    """
    lo, hi = _lit_for(dim, start, t1), _lit_for(dim, start, t2)
    events = F.array(
        F.when((col(start) >= lo) & (col(start) < hi), F.struct(F.lit("opened").alias("event"), col(start).alias("t"))),
        F.when(
            col(end).isNotNull() & (col(end) >= lo) & (col(end) < hi),
            F.struct(F.lit("closed").alias("event"), col(end).alias("t")),
        ),
    )
    exploded = dim.select(*cols(keys), *cols(attributes), F.explode(F.filter(events, lambda e: e.isNotNull())).alias("__e"))
    return exploded.select(
        *cols(keys),
        F.col("__e.event").alias("event"),
        F.col("__e.t").alias("event_time"),
        *cols(attributes),
    )


def _version_order(start: str, end: str, tail: Sequence[str] = ()) -> list[Column]:
    return [col(start).asc(), col(end).asc_nulls_last(), *[col(c).asc_nulls_first() for c in tail]]


def attribute_change_counts(
    dim: DataFrame, keys: Sequence[str], attributes: Sequence[str], start: str, end: str
) -> DataFrame:
    """Per (month, attribute): how many version-to-version transitions changed it.

    Distinct rows of a key are ordered by start, then end (NULL last); each
    consecutive pair is a transition dated by the later row's start.
    """
    rows = by_key(dim.select(*cols(keys), *cols(attributes), col(start), col(end)), keys).distinct()
    w = Window.partitionBy(*cols(keys)).orderBy(*_version_order(start, end, attributes))
    prev = rows.select(
        col(start).alias("__at"),
        F.lag(F.lit(1)).over(w).alias("__has_prev"),
        *[null_safe_differs(col(a), F.lag(col(a)).over(w)).alias(a) for a in attributes],
    ).where(F.col("__has_prev").isNotNull())
    changed = prev.select(
        F.date_trunc("month", F.col("__at")).alias("month"),
        F.explode(
            F.filter(
                F.array(*[F.when(F.col(a), F.lit(a)) for a in attributes]),
                lambda x: x.isNotNull(),
            )
        ).alias("attribute"),
    )
    out = changed.groupBy("month", "attribute").agg(F.count(F.lit(1)).alias("changes"))
    return out.select(F.col("month").cast(dim.schema[start].dataType).alias("month"), "attribute", "changes")


def versions_per_key(dim: DataFrame, keys: Sequence[str], start: str, end: str, flag: str) -> DataFrame:
    """Per key: rows, distinct rows, first and last start, current and open rows."""
    per_row = distinct_with_counts(dim)
    n = F.col("__n")
    return per_row.groupBy(*cols(keys)).agg(
        F.sum(n).alias("versions"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min(col(start)).alias("first_from"),
        F.max(col(start)).alias("last_from"),
        F.sum(F.when(col(flag).eqNullSafe(True), n).otherwise(0)).alias("current_rows"),
        F.sum(F.when(col(end).isNull(), n).otherwise(0)).alias("open_rows"),
    )


def compact(
    dim: DataFrame, keys: Sequence[str], attributes: Sequence[str], start: str, end: str, flag: str
) -> DataFrame:
    """Collapse runs of touching versions with equal attributes into one row.

    A run continues while the attributes are equal (NULL equal to NULL) and the
    previous row's end equals this row's start. Each run keeps the first start
    and the last end and flag.
    """
    rows = by_key(dim, keys).distinct()
    w = Window.partitionBy(*cols(keys)).orderBy(*_version_order(start, end, [*attributes, flag]))
    same = None
    for a in attributes:
        term = col(a).eqNullSafe(F.lag(col(a)).over(w))
        same = term if same is None else (same & term)
    touches = F.lag(col(end)).over(w).eqNullSafe(col(start)) & F.lag(col(end)).over(w).isNotNull()
    starts_run = F.when(same & touches, F.lit(0)).otherwise(F.lit(1))
    marked = rows.withColumns({"__new_run": starts_run, "__pos": F.row_number().over(w)})
    runs = marked.withColumn(
        "__run", F.sum("__new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    grouped = runs.groupBy(*cols(keys), F.col("__run")).agg(
        F.min_by(col(start), F.col("__pos")).alias(start),
        F.max_by(F.struct(*cols(attributes), col(end), col(flag)), F.col("__pos")).alias("__last"),
    )
    return grouped.select(
        *cols(keys),
        *[F.col("__last").getField(a).alias(a) for a in attributes],
        col(start),
        F.col("__last").getField(end).alias(end),
        F.col("__last").getField(flag).alias(flag),
    ).select(*cols(dim.columns))


def repair_current(dim: DataFrame, keys: Sequence[str], start: str, end: str, flag: str) -> DataFrame:
    """Keep only the latest current row of each key current.

    A row counts as current when its flag is TRUE, or the flag is NULL and the
    end is NULL. Per key the current row with the greatest start stays current;
    each other current row is closed at the start of the next later current
    row. Rows that are not current get flag FALSE. Two current rows of one key
    with the same start are an error.
    """
    rows = by_key(dim, keys).distinct()
    counts_as_current = col(flag).eqNullSafe(True) | (col(flag).isNull() & col(end).isNull())
    marked = rows.withColumn("__cur", counts_as_current)
    cur = marked.where(F.col("__cur"))
    w = Window.partitionBy(*cols(keys)).orderBy(col(start))
    same_start = Window.partitionBy(*cols(keys), col(start))
    ranked = cur.withColumns(
        {
            "__next": F.lead(col(start)).over(w),
            "__same": F.count(F.lit(1)).over(same_start),
        }
    )
    checked = ranked.withColumn(
        "__next",
        F.when(
            F.col("__same") > 1,
            F.raise_error(F.lit("two current rows of one key start at the same time")).cast(rows.schema[start].dataType),
        ).otherwise(F.col("__next")),
    )
    fixed_cur = checked.select(
        *[
            (
                F.when(F.col("__next").isNull(), col(end)).otherwise(F.col("__next")).alias(end)
                if c == end
                else F.col("__next").isNull().alias(flag)
                if c == flag
                else col(c)
            )
            for c in rows.columns
        ]
    )
    others = marked.where(~F.col("__cur")).select(
        *[F.lit(False).alias(flag) if c == flag else col(c) for c in rows.columns]
    )
    return fixed_cur.unionByName(others)


INTEGRITY_RULES = (
    "multiple_current",
    "no_current",
    "null_flag",
    "duplicate_row",
    "bad_interval",
    "overlap",
    "open_not_current",
)


def integrity_violations(
    dim: DataFrame, keys: Sequence[str], start: str, end: str, flag: str, high_date: str | None = None
) -> DataFrame:
    """One row per (key, rule) broken, with the number of rows taking part.

    ``high_date``: the open end of histories that have one; their rules speak of
    active rows, and also find open rows without it and active rows that ended.

    Overlaps are found with a sweep, not by pairing rows: distinct rows with a
    non-empty interval are ordered by start; a row intersects an earlier one
    when the running maximum end before it is after its start, and a later one
    when the next such row starts before its end. An interval with end not
    after start contains no instant and intersects nothing.

    The rows are hash partitioned on the key once; counting distinct rows, the
    sweep window and the per-key counts all run on that partitioning.
    """
    per_row = distinct_with_counts(by_key(dim, keys))
    n = F.col("__n")
    good = col(end).isNull() | (col(end) > col(start))
    w = Window.partitionBy(*cols(keys)).orderBy(col(start).asc(), col(end).asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    prev_open = F.max(F.when(good, col(end).isNull())).over(before)
    prev_end = F.max(F.when(good, col(end))).over(before)
    next_start = F.min(F.when(good, col(start))).over(after)
    hits_prev = prev_open.eqNullSafe(True) | (prev_end > col(start))
    hits_next = next_start.isNotNull() & (col(end).isNull() | (next_start < col(end)))
    swept = per_row.select("*", (good & (hits_prev | hits_next)).alias("__overlap"))
    on, no_end = col(flag).eqNullSafe(True), col(end).isNull()
    taking_part = {"duplicate_row": n > 1, "bad_interval": ~good, "overlap": F.col("__overlap")}
    if high_date is None:
        name = "current"
        taking_part |= {"null_flag": col(flag).isNull(), "open_not_current": no_end & ~on}
    else:
        name = "active"
        high = (col(end) == _lit_for(dim, end, high_date)).eqNullSafe(True)
        taking_part |= {"null_end": on & no_end, "active_ended": on & ~no_end & ~high, "open_not_active": ~on & (no_end | high)}
    counted = {rule: F.sum(F.when(rows, n).otherwise(0)).alias(rule) for rule, rows in taking_part.items()}
    per_key = swept.groupBy(*cols(keys)).agg(
        F.sum(n).alias("__rows"), F.sum(F.when(on, n).otherwise(0)).alias("__on"), *counted.values()
    )
    broken = {f"multiple_{name}": F.when(F.col("__on") >= 2, F.col("__on")), f"no_{name}": F.when(F.col("__on") == 0, F.col("__rows"))}
    broken |= {rule: F.when(F.col(rule) > 0, F.col(rule)) for rule in counted}
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), rows.alias("rows")) for rule, rows in broken.items()))
    out = per_key.select(*cols(keys), F.explode(F.filter(rules, lambda r: r["rows"].isNotNull())).alias("__r"))
    return out.select(*cols(keys), F.col("__r.rule").alias("rule"), F.col("__r.rows").cast("bigint").alias("rows"))


def version_history(dim: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """All rows with ``version_no`` (1..n per key), sorted by key then version."""
    tail = [c for c in dim.columns if c not in (*keys, start, end)]
    w = Window.partitionBy(*cols(keys)).orderBy(*_version_order(start, end, tail))
    numbered = dim.withColumn("version_no", F.row_number().over(w))
    ordered = [*keys, "version_no", *[c for c in dim.columns if c not in keys]]
    return numbered.select(*cols(ordered)).orderBy(*cols(keys), F.col("version_no"))


def duration_days(start: str, end: str) -> Column:
    """Length of ``[start, end)`` in days, as a double (microsecond precision)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")
    return micros.cast("double") / F.lit(86_400_000_000.0)


DEFAULT_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def duration_quantiles(
    dim: DataFrame, start: str, end: str, probabilities: Sequence[float] = DEFAULT_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of closed-version durations (distinct rows), in days.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches,
    so one pass over any number of rows suffices; its rank error is at most
    ``1 / accuracy`` of the row count.
    """
    closed = dim.where(col(end).isNotNull()).distinct().select(duration_days(start, end).alias("d"))
    agg = closed.agg(
        F.percentile_approx("d", list(probabilities), accuracy).alias("q"),
        F.count(F.lit(1)).alias("rows"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("v"))
    out = agg.select(F.explode(pairs).alias("__z"), "rows")
    return out.select(
        F.col("__z.p").alias("p"),
        F.col("__z.v").alias("duration_days"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def open_ends_to_high_date(dim: DataFrame, end: str, high_date: str, flag: str | None = None) -> DataFrame:
    """Give NULL ends the high date; with ``flag``, only on rows whose flag is TRUE."""
    high = timestamp_literal(high_date, dim.schema[end].dataType)
    cond = col(end).isNull()
    if flag is not None:
        cond = cond & col(flag).eqNullSafe(True)
    return dim.withColumn(end, F.when(cond, high).otherwise(col(end)))


def high_date_ends_to_null(dim: DataFrame, end: str, high_date: str) -> DataFrame:
    """Turn ends equal to the high date into NULL; everything else unchanged."""
    high = timestamp_literal(high_date, dim.schema[end].dataType)
    return dim.withColumn(end, F.when(col(end).eqNullSafe(high), F.lit(None)).otherwise(col(end)))


def month_starts(first: datetime, last: datetime) -> list[datetime]:
    """First day of every month from ``first`` to ``last`` inclusive, at 00:00."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def snapshots_at(dim: DataFrame, instants: Sequence[datetime], start: str, end: str, name: str = "month") -> DataFrame:
    """Each row once per instant it is in force at, with that instant as ``name``.

    The instants are a fixed list given by the caller; each row filters the
    list to the instants inside its interval and explodes them, so no join
    between versions and instants is needed.
    """
    dtype = dim.schema[start].dataType
    arr = F.array(*[timestamp_literal(t, dtype) for t in instants])
    hits = F.filter(arr, lambda t: in_force(col(start), col(end), t))
    return dim.select("*", F.explode(hits).alias(name))


def bag_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows only in ``after`` (side ``added``) or only in ``before`` (``removed``).

    Compared as bags of whole rows, NULL equal to NULL: each distinct row's
    occurrences are counted +1 per ``after`` copy and -1 per ``before`` copy
    in one partially aggregated group-by, and a row with a non-zero balance is
    output that many times on its side.
    """
    signed = before.withColumn("__d", F.lit(-1)).unionByName(after.withColumn("__d", F.lit(1)))
    net = signed.groupBy(*cols(before.columns)).agg(F.sum("__d").alias("__net")).where(F.col("__net") != 0)
    copies = F.explode(F.array_repeat(F.lit(0), F.abs(F.col("__net")).cast("int")))
    side = F.when(F.col("__net") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return net.select(side.alias("side"), *cols(before.columns), copies.alias("__copy")).drop("__copy")



def history_by_change_time(
    rows: DataFrame, keys: Sequence[str], tracked: Sequence[str], changed_at: str, arrived: str, start: str, end: str, current: str
) -> DataFrame:
    """A history of ``rows`` by when values changed, whatever the order in which they arrived.

    Of a key's rows with equal ``changed_at`` the one with the greatest ``arrived``
    counts, then the greatest tracked values, NULL last. A row that repeats the
    values before it opens no version. Rows with a NULL key or time must be set
    aside before.
    """
    values = F.struct(*cols(tracked))
    ordered = Window.partitionBy(*cols(keys)).orderBy(col(changed_at))
    # Partially aggregated, so a key that was sent very often shrinks before the shuffle.
    counting = rows.groupBy(*cols([*keys, changed_at])).agg(F.max(F.struct(col(arrived).alias("arrived"), values.alias("values"))).alias("best"))
    compared = counting.select(
        *cols([*keys, changed_at]), F.col("best.values").alias("values"), F.lag("best.values").over(ordered).alias("before")
    )
    opened = compared.where(~F.col("values").eqNullSafe(F.col("before"))).withColumn("next", F.lead(col(changed_at)).over(ordered))
    return opened.select(
        *cols(keys), *(F.col("values").getField(c).alias(c) for c in tracked), col(changed_at).alias(start),
        F.col("next").alias(end), F.col("next").isNull().alias(current),
    )
