"""Cell table readers and schema validation."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType

from mirrorproof.model import CELL
from mirrorproof.sources.saved import WRITE_NUMBER, SavedTable

# Strings must use the default collation, the only one that compares bytewise.
STRING_OR_BINARY_TYPES = (StringType(), BinaryType())
CELL_TYPES = {
    "row_key": STRING_OR_BINARY_TYPES,
    "family": (StringType(),),
    "qualifier": STRING_OR_BINARY_TYPES,
    "ts": (LongType(),),
    "value": STRING_OR_BINARY_TYPES,
}

CATALOG = "catalog"


class TableError(ValueError):
    """Raised when a table is unknown, is unreadable or does not match the cell schema."""


def select_cell_columns(df: DataFrame, name: str = "the table") -> DataFrame:
    """Select the five cell columns, raising ``TableError`` if any is missing or the wrong type."""
    actual_types = {column.name: column.dataType for column in df.schema}
    for column, allowed_types in CELL_TYPES.items():
        if column not in actual_types:
            raise TableError(f"{name} has no column {column!r}")
        if actual_types[column] not in allowed_types:
            expected = " or ".join(
                data_type.simpleString() for data_type in allowed_types
            )
            raise TableError(
                f"column {column!r} of {name} must be {expected}, not {actual_types[column].simpleString()}"
            )
    return df.select(*CELL)


def require_same_schema(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``TableError`` unless all tables have the same column names and types."""
    schemas = {name: dict(df.dtypes) for name, df in tables.items()}
    (first_name, expected), *other_schemas = schemas.items()
    for name, schema in other_schemas:
        if schema != expected:
            raise TableError(
                f"{first_name} has columns {expected}, but {name} has {schema}"
            )


@dataclass(frozen=True)
class TableAddress:
    """A table location: a Spark data source path, or a table name if the format is "catalog"."""

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current state of the table, which may be maintained by a streaming job.

        For file formats, files added after this call are not included.
        """
        reader = spark.read.options(**self.options)
        try:
            if self.format == CATALOG:
                spark.catalog.refreshTable(self.location)
                return reader.table(self.location)
            return self._load(spark, reader.format(self.format))
        except Exception as error:
            cause = str(error).partition("\n\tat ")[0]
            raise TableError(
                f"cannot read {self.location} as {self.format}: {cause}"
            ) from error

    def read_cells(self, spark: SparkSession) -> DataFrame:
        """Read the table's cell columns, validating them against the cell schema."""
        return select_cell_columns(self.read(spark), self.location)

    def _load(self, spark: SparkSession, reader: DataFrameReader) -> DataFrame:
        try:
            return reader.load(self.location)
        except AnalysisException:
            saved_table = SavedTable(spark, self.location)
            if self.format == "parquet" and saved_table.exists():
                return saved_table.read().drop(WRITE_NUMBER)
            raise


@dataclass(frozen=True)
class Replicas:
    """A source table and its replicas, keyed by peer ID."""

    source: TableAddress
    peers: Mapping[str, TableAddress]

    def open(self, spark: SparkSession, peer_id: str) -> tuple[DataFrame, DataFrame]:
        """Read the source and one peer, failing fast on an unknown peer or invalid table."""
        if peer_id not in self.peers:
            raise TableError(
                f"unknown peer {peer_id!r}; the known ones are {sorted(self.peers)}"
            )
        peer_df = self.peers[peer_id].read_cells(spark)
        source_df = self.source.read_cells(spark)
        require_same_schema({"the source": source_df, f"peer {peer_id}": peer_df})
        return source_df, peer_df
