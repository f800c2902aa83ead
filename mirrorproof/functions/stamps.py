"""Arithmetic on epoch-millisecond timestamps.

Timestamps are kept as 64-bit integers: clients also write seconds, microseconds and 0, and such
values can overflow a timestamp type or lose precision in a double.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, unix_millis
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)


def floor_timestamp(timestamp: str, interval_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_ms``; negative values round down too."""
    return expr(f"{timestamp} - pmod({timestamp}, {interval_ms})")


def epoch_millis(column: str, data_type: DataType) -> Column:
    """Convert a time column to epoch milliseconds, rounding down.

    Dates and timestamps without a time zone are treated as UTC, regardless of the session time zone.
    """
    if isinstance(data_type, IntegralType):
        return col(column).cast("long")
    if isinstance(data_type, TimestampType):
        return unix_millis(column)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        since_epoch = (
            f"CAST(`{column}` AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        )
        return expr(f"bigint(floor(CAST({since_epoch} AS DECIMAL(20, 6)) * 1000))")
    raise TypeError(
        f"column {column!r} of type {data_type.simpleString()} does not hold a time"
    )
