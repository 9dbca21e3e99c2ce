"""Merge configuration and the checks made before any data is read.

A :class:`MergeSpec` names the business key, the tracked columns and the three
control columns of a Type 2 history, plus the options that distinguish the two
merge styles this package supports:

* the *latest-row* style: repeated source keys are resolved to one winner by an
  ordering column and tie-break columns, and open versions end in NULL;
* the *high-date* style: a key repeated with different values in one batch is
  rejected whole, and open versions end at a far-future ``high_date``.

Checks on names and types run on schemas only, while the plan is built; checks
on data (NULL keys, repeated keys) are done by the operators, on executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tempora.functions.compare import MODES, NULL_SAFE
from tempora.functions.timestamps import parse_high_date

LATEST = "latest"
REJECT = "reject"
REPEATED_KEY_POLICIES = (LATEST, REJECT)


class SpecError(ValueError):
    """A merge specification does not fit the tables it is applied to."""


@dataclass(frozen=True)
class MergeSpec:
    """Parameters of one Type 2 merge.

    ``keys``: business key columns, same names in source and target.
    ``tracked``: columns whose change opens a new version.
    ``start_column``/``end_column``/``current_column``: validity and flag.
    ``order_by``: source column that picks the winner among repeated keys
    (greatest wins, NULL loses); never compared with the target.
    ``tiebreak``: columns compared after ``order_by``, each descending with
    NULL last; ``None`` means every other orderable payload column, in schema
    order.
    ``high_date``: open-end marker text (``yyyy-MM-dd HH:mm:ss``) or ``None``
    for NULL open ends.
    ``expire_missing``: close current keys absent from the source (the source
    must then be a full snapshot).
    ``compare``: ``null_safe`` or ``legacy`` change predicate.
    ``repeated_keys``: ``latest`` (pick a winner) or ``reject`` (quarantine
    every row of a key with two or more distinct rows).
    ``load_columns``: source-only bookkeeping columns dropped before the merge.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    start_column: str = "valid_from"
    end_column: str = "valid_to"
    current_column: str = "is_current"
    order_by: str | None = None
    tiebreak: tuple[str, ...] | None = None
    high_date: str | None = None
    expire_missing: bool = False
    compare: str = NULL_SAFE
    repeated_keys: str = LATEST
    load_columns: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        for name in ("keys", "tracked", "load_columns"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if self.tiebreak is not None:
            object.__setattr__(self, "tiebreak", tuple(self.tiebreak))

    @property
    def control_columns(self) -> tuple[str, str, str]:
        return (self.start_column, self.end_column, self.current_column)

    def with_options(self, **changes) -> MergeSpec:
        """A copy with some fields replaced."""
        return replace(self, **changes)

    def check(self) -> None:
        """Checks that need no schema: lists, options and the high date."""
        if not self.keys:
            raise SpecError("at least one key column is required")
        if not self.tracked:
            raise SpecError("at least one tracked column is required")
        both = sorted(set(self.keys) & set(self.tracked))
        if both:
            raise SpecError(f"columns are both key and tracked: {both}")
        if len(set(self.control_columns)) != 3:
            raise SpecError("start, end and current columns must be distinct")
        if self.compare not in MODES:
            raise SpecError(f"compare must be one of {MODES}")
        if self.repeated_keys not in REPEATED_KEY_POLICIES:
            raise SpecError(f"repeated_keys must be one of {REPEATED_KEY_POLICIES}")
        if self.high_date is not None:
            try:
                parse_high_date(self.high_date)
            except ValueError as exc:
                raise SpecError(f"bad high date {self.high_date!r}: {exc}") from None

    def check_schemas(self, source: StructType, target: StructType) -> None:
        """Checks of names and types against the source and target schemas."""
        self.check()
        tgt = {f.name: f.dataType for f in target.fields}
        src = {f.name: f.dataType for f in source.fields}
        missing_t = [c for c in (*self.keys, *self.tracked, *self.control_columns) if c not in tgt]
        if missing_t:
            raise SpecError(f"target lacks columns {missing_t}")
        wanted_s = [*self.keys, *self.tracked] + ([self.order_by] if self.order_by else [])
        missing_s = [c for c in wanted_s if c not in src]
        if missing_s:
            raise SpecError(f"source lacks columns {missing_s}")
        in_source = [c for c in self.control_columns if c in src]
        if in_source:
            raise SpecError(f"source carries control columns {in_source}")
        for c in (self.start_column, self.end_column):
            if not isinstance(tgt[c], (TimestampType, TimestampNTZType)):
                raise SpecError(f"{c} must be a timestamp column, not {tgt[c].simpleString()}")
        if not isinstance(tgt[self.current_column], BooleanType):
            raise SpecError(f"{self.current_column} must be boolean")
        for c in (*self.keys, *self.tracked):
            if _has_variant(src[c]) or _has_variant(tgt[c]):
                raise SpecError(f"variant column {c} cannot be compared")
        payload = [c for c in tgt if c not in self.control_columns]
        extra = [
            c
            for c in src
            if c not in payload and c != self.order_by and c not in self.load_columns
        ]
        if extra:
            raise SpecError(f"source columns {extra} have no place in the target")

    def payload_columns(self, target: StructType) -> list[str]:
        """Target columns other than the three control columns, in schema order."""
        return [f.name for f in target.fields if f.name not in self.control_columns]

    def tiebreak_columns(self, source: StructType) -> list[str]:
        """Columns compared after ``order_by`` when picking a winner."""
        if self.tiebreak is not None:
            return list(self.tiebreak)
        skip = set(self.keys) | {self.order_by} | set(self.load_columns)
        return [f.name for f in source.fields if f.name not in skip and _orderable(f.dataType)]


def _has_variant(dtype: DataType) -> bool:
    return isinstance(dtype, VariantType)


def _orderable(dtype: DataType) -> bool:
    if isinstance(dtype, (MapType, VariantType)):
        return False
    if isinstance(dtype, ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True
