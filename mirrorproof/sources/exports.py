"""The standard layout of a migration's exports: one folder of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.sources.cells import Replicas, TableAddress

CELL_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value binary"

SCHEMAS = {
    "source_cells": CELL_SCHEMA,
    "peer_cells": CELL_SCHEMA,
    "standby_cells": CELL_SCHEMA,
    "peer_edits": f"edit_id bigint, kind string, {CELL_SCHEMA}, server string, arrived_ms bigint",
    "key_ranges": "range_id bigint, start_key string, server string",
    "column_families": "family string, max_versions int, ttl_ms bigint, replicated boolean",
    "verify_requests": (
        "request_id bigint, peer_id string, start_ms bigint, end_ms bigint, families string"
    ),
    "row_reviews": (
        "review_id bigint, row_key string, reviewed_at timestamp_ntz, needs_repair boolean"
    ),
}

MAIN_PEER = "1"
PEER_TABLES = {MAIN_PEER: "peer_cells", "2": "standby_cells"}


@dataclass(frozen=True)
class Exports:
    """Reader for the tables in an export folder, using their declared schemas."""

    spark: SparkSession
    folder: str

    def address(self, table: str) -> TableAddress:
        """Return the address of a table in this folder."""
        return TableAddress(f"{self.folder}/{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read a table using its schema from ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            self.address(table).location
        )

    @property
    def source(self) -> DataFrame:
        """The cells of the cluster being replaced."""
        return self.read("source_cells")

    @property
    def peer(self) -> DataFrame:
        """The cells of the replica that clients will cut over to."""
        return self.read("peer_cells")

    @property
    def standby(self) -> DataFrame:
        """The cells of the standby replica."""
        return self.read("standby_cells")

    @property
    def copies(self) -> dict[str, DataFrame]:
        """The source, peer and standby cells, keyed by side name."""
        return {"source": self.source, "peer": self.peer, "standby": self.standby}

    @property
    def peers(self) -> dict[str, DataFrame]:
        """The cells of each replica, keyed by peer ID."""
        return {peer_id: self.read(table) for peer_id, table in PEER_TABLES.items()}

    @property
    def replicas(self) -> Replicas:
        """The addresses of the source and of each replica, keyed by peer ID."""
        peer_addresses = {
            peer_id: self.address(table) for peer_id, table in PEER_TABLES.items()
        }
        return Replicas(self.address("source_cells"), peer_addresses)

    @property
    def edits(self) -> DataFrame:
        """The peer's edit log, with one record per delivery of a put or a delete."""
        return self.read("peer_edits")

    @property
    def ranges(self) -> DataFrame:
        """The source's key ranges and the server that hosts each one."""
        return self.read("key_ranges")

    @property
    def families(self) -> DataFrame:
        """The declared column families with their retention and replication settings."""
        return self.read("column_families")
