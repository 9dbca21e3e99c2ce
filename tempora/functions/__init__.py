"""Column-expression helpers shared by the operators.

Everything here returns plain ``pyspark.sql.Column`` expressions built from
built-in functions, so they stay inside whole-stage code generation.
"""

from tempora.functions.columns import col, cols
from tempora.functions.compare import (
    any_differs,
    differs,
    legacy_differs,
    null_safe_differs,
)
from tempora.functions.timestamps import (
    HIGH_DATE,
    HIGH_DATE_FORMAT,
    parse_high_date,
    timestamp_literal,
)

__all__ = [
    "HIGH_DATE",
    "HIGH_DATE_FORMAT",
    "any_differs",
    "col",
    "cols",
    "differs",
    "legacy_differs",
    "null_safe_differs",
    "parse_high_date",
    "timestamp_literal",
]
