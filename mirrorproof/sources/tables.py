"""Batch job output, stored as plain Parquet directories that any tool can read.

A rerun writes to a staging directory and swaps it with the previous output on completion. A job can
therefore read its own previous output, and a failure leaves that output intact. Nothing is deleted:
the previous table is archived in a sibling ``_history`` directory, which Spark's readers ignore.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from mirrorproof.sources.folders import HadoopFolder

HISTORY_DIR = "_history"


class PendingTable:
    """A written table, readable via ``frame``, that replaces existing output only when published."""

    def __init__(self, df: DataFrame, location: str, partition_by: Sequence[str] = ()):
        parent, _, self._name = str(location).rstrip("/").rpartition("/")
        self._parent = HadoopFolder(df.sparkSession, parent)
        self._reader = df.sparkSession.read.schema(df.schema)
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._former = f"{HISTORY_DIR}/{self._name}-before-{run_id}"
        target_exists = self._parent.holds(self._name)
        self._written = (
            f"{HISTORY_DIR}/{self._name}-draft-{run_id}"
            if target_exists
            else self._name
        )

        path = f"{parent}/{self._written}"
        df.write.parquet(path, partitionBy=partition_by or None)
        self.frame = self._reader.parquet(path)
        if partition_by and not self.frame.inputFiles():
            # An empty partitioned write creates no data files, so add one to preserve the schema.
            self.frame.write.mode("append").parquet(path)

    def publish(self) -> DataFrame:
        """Move the table to its target location and return a DataFrame that reads from it."""
        if self._written == self._name:
            return self.frame
        self._parent.rename(self._name, self._former)
        self._parent.rename(self._written, self._name)
        return self._reader.parquet(f"{self._parent.location}/{self._name}")


def save_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as the table at ``location`` and return a DataFrame that reads from it."""
    return PendingTable(df, location, partition_by).publish()
