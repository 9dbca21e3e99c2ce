"""Typed timestamp literals for validity columns.

A run stamps one effective time ``at`` on every version it opens or closes, so
``at`` is resolved once and passed around as a typed literal, never re-read from
the clock per statement. The literal's type follows the target column:

* ``timestamp_ntz`` (wall-clock time): the value is taken as written.
* ``timestamp`` (an instant): a naive value is read as UTC, whatever the
  session time zone is.

Casting a string is used instead of ``F.lit(datetime)``, because a Python
``datetime`` literal is always zoned and a union would silently widen
``timestamp_ntz`` columns to it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# Default open-end marker of the high-date convention and its text format.
HIGH_DATE = "9999-12-31 23:59:59"
HIGH_DATE_FORMAT = "%Y-%m-%d %H:%M:%S"


def parse_high_date(text: str) -> datetime:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` marker; raise ``ValueError`` if malformed."""
    return datetime.strptime(text, HIGH_DATE_FORMAT)


def _as_text(value: datetime | str) -> str:
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("pass a naive datetime; instants are read as UTC")
        return value.isoformat(sep=" ")
    return str(value)


def timestamp_literal(value: datetime | str | None, dtype: DataType) -> Column:
    """A literal of ``dtype`` for ``value`` (naive; read as UTC for instants)."""
    if value is None:
        return F.lit(None).cast(dtype)
    text = _as_text(value)
    if isinstance(dtype, TimestampNTZType):
        return F.lit(text).cast(TimestampNTZType())
    if isinstance(dtype, TimestampType):
        return F.lit(text + "Z").cast(TimestampType())
    return F.lit(text).cast(dtype)
