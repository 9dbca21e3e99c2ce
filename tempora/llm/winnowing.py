"""Document fingerprints by winnowing.

A k-gram is a run of ``gram`` words. Of every ``window`` neighbouring k-gram
hashes the least is chosen, the rightmost one on ties; the chosen hashes and
their places are the fingerprint. Any run of ``gram + window - 1`` words that two
texts share puts at least one common hash into both fingerprints. Everything
runs on built-in Spark functions.

Words are cut at white space and lower-cased. Texts shorter than a k-gram are
hashed whole; null and empty texts have an empty fingerprint, and two of those
are alike. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.text import quoted, whole_text

#: Places count down from here, so that the least of equal hashes is the rightmost.
LAST = 2**31 - 1


def chosen_grams(text: Column, gram: int = 3, window: int = 4) -> Column:
    """The chosen k-grams of ``text`` in order, each as hash x 2^31 + (2^31 - 1 - place)."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def grams_of(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(hashes) - gram, F.lit(0)))
        parts = lambda i: [F.get(hashes, i + k) for k in range(gram)]
        placed = lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(*parts(i)), 32), 31).bitwiseOR(LAST - i)
        return F.when(F.size(hashes) > 0, F.transform(places, placed)).otherwise(F.array().cast("array<bigint>"))

    def least_of(grams: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(grams) - window + 1, F.lit(1)))
        least = F.transform(starts, lambda i: F.array_min(F.slice(grams, i, F.lit(window))))
        return F.when(F.size(grams) > 0, F.array_distinct(least)).otherwise(grams)

    return _let(_let(hashes, grams_of), least_of)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hashes_of(chosen: Column) -> Column:
    """The distinct hashes of a fingerprint, without places."""
    return F.array_distinct(F.transform(chosen, lambda c: (F.shiftright(c, 31) - 2**31).cast("int")))


def places_of(chosen: Column) -> Column:
    """Where the chosen k-grams start, in words from 0."""
    return F.transform(chosen, lambda c: F.lit(LAST) - c.bitwiseAND(F.lit(LAST)))


def digest(chosen: Column) -> Column:
    """A short name of a fingerprint: equal for equal fingerprints."""
    return F.lpad(F.lower(F.hex(F.xxhash64(chosen))), 16, "0")


def likeness(a: Column, b: Column) -> Column:
    """Common hashes over all hashes of two fingerprints, 0 to 1; 1 when both are empty."""
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - common
    return F.when(total == 0, 1.0).otherwise(common / total)


def with_next(docs: DataFrame, columns: list[str], id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``next_<column>``: the row after each by descending id; after the last, the first.

    Rows are dealt to ranges of ids; each range also receives the first row of
    the range below it, so no task needs all rows. Rows with a null id come last.
    """
    spark = docs.sparkSession
    key = quoted(id_column)
    n = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 100 * n)).first()[0] or []
    cuts = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<bigint>")
    range_of = F.when(key.isNull(), -1).otherwise(F.size(F.filter(cuts, lambda cut: cut < key)))
    heads = {r["range"]: r["head"] for r in docs.groupBy(range_of.alias("range")).agg(F.max(key).alias("head")).collect()}
    present = sorted(heads, reverse=True)
    visited = dict(zip(present, [*present[-1:], *present[:-1]]))  # the first row of all follows the last one
    slots = range(-1, n + 1)
    head = F.get(F.lit([heads.get(i) for i in slots]).cast("array<bigint>"), range_of + 1)
    visit = F.get(F.lit([visited.get(i) for i in slots]).cast("array<int>"), range_of + 1)
    into = F.when(key.eqNullSafe(head), visit)
    ranges = F.array_compact(
        F.array(
            F.struct(range_of.alias("range"), F.lit(False).alias("visits")),
            F.when(into.isNotNull(), F.struct(into.alias("range"), F.lit(True).alias("visits"))),
        )
    )
    order = Window.partitionBy("range").orderBy("visits", F.desc_nulls_last(id_column))
    dealt = docs.select("*", F.inline(ranges))
    following = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.where(~F.col("visits")).drop("range", "visits")
