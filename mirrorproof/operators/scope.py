"""Time range, column family and row key filters for scans and verifications."""

import warnings
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType


@dataclass(frozen=True)
class Scope:
    """A filter for cells with ``start_ms <= ts < end_ms`` in ``families``; None means unrestricted."""

    start_ms: int | None = None
    end_ms: int | None = None
    families: tuple[str, ...] | None = None

    def __post_init__(self):
        if None not in (self.start_ms, self.end_ms) and self.end_ms < self.start_ms:
            raise ValueError(
                f"the end {self.end_ms} lies before the start {self.start_ms}"
            )

    @classmethod
    def of(
        cls,
        start_ms: int | None = None,
        end_ms: int | None = None,
        families: str | Iterable[str] | None = None,
    ) -> "Scope":
        """Build a scope from user-supplied options.

        A timestamp of 0 means unset, and an end without a start is ignored. Families may be a
        comma-separated string, whose names are not trimmed; an empty list selects all families.
        """
        if end_ms and not start_ms:
            warnings.warn(
                f"ignoring the end {end_ms} because no start is set", stacklevel=2
            )
            end_ms = None
        if isinstance(families, str):
            families_csv = families.rstrip(",")
            families = families_csv.split(",") if families_csv else None
        return cls(
            start_ms or None, end_ms or None, tuple(sorted(set(families or ()))) or None
        )

    @property
    def limits_time(self) -> bool:
        """Whether the scope has a start or end time."""
        return self.start_ms is not None or self.end_ms is not None

    def condition(self) -> Column:
        """Build the predicate for cells in scope, using simple comparisons to allow pushdown."""
        condition = lit(True)
        if self.start_ms is not None:
            condition &= col("ts") >= self.start_ms
        if self.end_ms is not None:
            condition &= col("ts") < self.end_ms
        if self.families is not None:
            condition &= col("family").isin(*self.families)
        return condition

    def apply(self, cells: DataFrame) -> DataFrame:
        """Filter cells to this scope, keeping all matching versions."""
        return cells if self == FULL_SCOPE else cells.where(self.condition())


FULL_SCOPE = Scope()


@dataclass(frozen=True)
class KeySpan:
    """The row key range ``start_key <= row_key < stop_key``. An empty key leaves that end unbounded."""

    start_key: str = ""
    stop_key: str = ""

    def __post_init__(self):
        if self.stop_key and self.stop_key.encode() < self.start_key.encode():
            raise ValueError(
                f"the stop key {self.stop_key!r} lies before {self.start_key!r}"
            )

    def condition(self, key_type: DataType) -> Column:
        """Build the predicate for rows in the range, using simple comparisons to allow pushdown."""
        start, stop = (
            lit(key).cast(key_type) for key in (self.start_key, self.stop_key)
        )
        start_condition = col("row_key") >= start
        return (
            start_condition & (col("row_key") < stop)
            if self.stop_key
            else start_condition
        )
