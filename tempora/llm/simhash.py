"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``radius`` bits. Structured bit masks find every such pair: bit i carries a
vector over ``radius + 1`` binary digits, and mask v keeps the bits whose vector
has an odd number of ones in common with v. For any ``radius`` differing bits
some v is orthogonal to all their vectors, so its mask hides them and the two
fingerprints fall into one bucket of that table.

Members of a bucket are not compared in pairs. Each is written to the points
that half the radius can reach through the bits its mask hides; two members meet
at a point exactly when they are within the radius. The rows grow with the
number of members, however many documents are near copies of one text.

Null and empty texts have fingerprint zero and are linked like any other. Equal
rows fall into one component. An empty table gives no rows. Rows with a null id
take part; a component of such rows alone has a null id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.components import components
from tempora.llm.text import quoted, saved, utf8

BITS = 64
#: Shingles whose bits are counted at once.
BLOCK = 100_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of lower-cased word shingles, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start : start + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of UTF-8 ``text``."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Bit masks of which at least one hides any ``radius`` bits."""
    vectors = range(1, 2 ** (radius + 1))
    return [
        sum(1 << i for i in range(bits) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors
    ]


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def meeting_points(mask: int, radius: int) -> list[tuple[int, int]]:
    """(cleared bits, flipped bits) that lead from a fingerprint to its meeting points.

    Only bits hidden by ``mask`` take part. With an odd radius one bit is
    cleared, which absorbs the odd difference.
    """
    hidden = [1 << i for i in range(BITS) if not mask >> i & 1]
    flips = [sum(c) for n in range(radius // 2 + 1) for c in combinations(hidden, n)]
    return [(_signed(c), _signed(f)) for c in (hidden if radius % 2 else [0]) for f in flips]


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) whose components are those of all pairs within ``radius`` bits.

    ``fingerprints`` has one column, ``fingerprint``, without repeated values.
    """
    masks = covering_masks(radius)
    tables = F.array(
        *(F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for n, m in enumerate(masks))
    )
    members = fingerprints.select("fingerprint", F.inline(tables))
    shared = members.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    colliding = members.join(shared, ["table", "key"])
    steps = [
        F.array(*(F.struct(F.lit(c).alias("cleared"), F.lit(f).alias("flipped")) for c, f in meeting_points(m, radius)))
        for m in masks
    ]
    steps_of = F.element_at(F.array(*steps), F.col("table") + 1)
    points = colliding.select("fingerprint", F.inline(steps_of)).select(
        "fingerprint",
        "cleared",
        F.col("fingerprint").bitwiseAND(F.bitwise_not("cleared")).bitwiseXOR(F.col("flipped")).alias("point"),
    )
    met = points.groupBy("cleared", "point").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    return met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).where("a != b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``.

    The component's id is the least document id that can be reached through
    links of at most ``radius`` differing bits, the document's own included.
    """
    prints = saved(
        docs.select(
            quoted(id_column).alias("id"), fingerprint_column(utf8(text_column), shingle_words).alias("fingerprint")
        )
    )
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(links(first.select("fingerprint"), radius))
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
