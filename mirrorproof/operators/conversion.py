"""Conversion of relational tables to cells, for verification against a wide-column copy."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from mirrorproof.functions.stamps import epoch_millis
from mirrorproof.model import CELL


@dataclass(frozen=True)
class CellMapping:
    """Mapping from a record to the cells of a wide-column row.

    ``row_key`` and the values of ``columns`` are SQL expressions whose results are cast to string.
    ``columns`` is keyed by family and qualifier. ``stamp`` names the record's timestamp column.
    """

    row_key: str
    stamp: str
    columns: Mapping[tuple[str, str], str]

    def cells(self, records: DataFrame) -> DataFrame:
        """Unpivot valid records into cells, skipping null fields. Does not shuffle."""
        fields = [
            struct(
                lit(family).alias("family"),
                lit(qualifier).alias("qualifier"),
                expr(f"binary(string({value_expr})) AS value"),
            )
            for (family, qualifier), value_expr in self.columns.items()
        ]
        timestamp_ms = epoch_millis(self.stamp, records.schema[self.stamp].dataType)
        row_columns = [
            expr(f"string({self.row_key}) AS row_key"),
            timestamp_ms.alias("ts"),
        ]
        return (
            records.where(self._usable())
            .select(*row_columns, inline(array(*fields)))
            .where("value IS NOT NULL")
            .select(*CELL)
        )

    def rejected(self, records: DataFrame) -> DataFrame:
        """Return the records that cannot be converted because their key or timestamp is null."""
        return records.where(~self._usable())

    def _usable(self) -> Column:
        return expr(f"({self.row_key}) IS NOT NULL AND `{self.stamp}` IS NOT NULL")
