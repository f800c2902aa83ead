"""Inline small sorted tables into a query plan, so range lookups need no join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df``, or return None if it has more than ``max_rows`` records."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


@dataclass(frozen=True)
class SortedArrayLiteral:
    """A constant array of structs in ascending order."""

    items: Column
    length: int

    def count_up_to(self, value: Column, field: str | None = None) -> Column:
        """Count the items less than or equal to ``value`` using binary search.

        Compares whole items, or only their leading ``field`` if one is given.
        """

        def advance(position: Column, step: Column) -> Column:
            item = try_element_at(self.items, position + step)
            return when(
                (item[field] if field else item) <= value, position + step
            ).otherwise(position)

        steps = [1 << bit for bit in reversed(range(max(self.length.bit_length(), 1)))]
        return aggregate(lit(steps), lit(0), advance)

    def floor(self, value: Column, field: str) -> Column:
        """Return the last item whose leading ``field`` is at most ``value``, or null if there is none."""
        return get(self.items, self.count_up_to(value, field) - 1)


def inline_sorted_array(df: DataFrame, max_rows: int) -> SortedArrayLiteral | None:
    """Inline ``df`` as a sorted array, or return None if it has more than ``max_rows`` records."""
    # One JSON literal is far cheaper to plan than a literal per field. Strings are serialized as
    # binary because keys may not be valid UTF-8.
    item_schema = StructType(
        [StructField(field.name, field.dataType) for field in df.schema]
    )
    json_schema = StructType(
        [
            StructField(f.name, BinaryType()) if f.dataType == StringType() else f
            for f in item_schema
        ]
    )
    rows = collect_if_small(df.select(to_json(struct("*").cast(json_schema))), max_rows)
    if rows is None:
        return None
    json_array = "[" + ",".join(row[0] for row in rows) + "]"
    items = from_json(lit(json_array), ArrayType(json_schema)).cast(
        ArrayType(item_schema)
    )
    return SortedArrayLiteral(sort_array(items), len(rows))
