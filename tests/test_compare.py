"""Truth tables of the two change predicates for one tracked column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tempora.functions.compare import legacy_differs, null_safe_differs

# (stored, incoming, null_safe changed, legacy changed)
TABLE = [
    ("x", "x", False, False),
    ("x", "y", True, True),
    (None, None, False, True),
    ("x", None, True, False),
    (None, "x", True, False),
    ("x", "X", True, True),
    ("x", "x ", True, True),
    ("\u00e9", "e\u0301", True, True),  # the same letter in NFC and NFD differs by bytes
]


@pytest.mark.parametrize("stored, incoming, null_safe, legacy", TABLE)
def test_change_predicates(spark, stored, incoming, null_safe, legacy):
    df = spark.createDataFrame([(stored, incoming)], "t string, s string")
    row = df.select(
        null_safe_differs(F.col("s"), F.col("t")).alias("n"), legacy_differs(F.col("s"), F.col("t")).alias("l")
    ).first()
    assert (row.n, row.l) == (null_safe, legacy)
