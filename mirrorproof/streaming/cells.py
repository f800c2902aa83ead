"""Streaming jobs over the cells of a single table."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.stamps import floor_timestamp
from mirrorproof.model import CELL, COLUMN, DAY_MS, ROW_KEY_FIELDS
from mirrorproof.operators.scans import newest_cells
from mirrorproof.plans.running import with_running_measures, cumulative_sum
from mirrorproof.plans.staging import stage
from mirrorproof.sources.saved import KeyedTable, SavedTable
from mirrorproof.streaming.job import StreamJob


class LatestCells(StreamJob):
    """Maintains the latest cell for each column in ``<folder>/cells``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cells = KeyedTable(spark, f"{folder}/cells", COLUMN, merge=newest_cells)

    def combine(self, cells_df: DataFrame) -> DataFrame:
        return cells_df.select(*CELL)

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self.cells.upsert(newest_cells(batch_df), batch_number)

    def result(self) -> DataFrame:
        return self.cells.read()


class RowCounts(StreamJob):
    """Maintains row counts by day of first write, along with a running total.

    A late-arriving record with an earlier timestamp reassigns its row to the earlier day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rows = KeyedTable(spark, f"{folder}/rows", ROW_KEY_FIELDS)
        self.days = SavedTable(spark, f"{folder}/days")

    def combine(self, cells_df: DataFrame) -> DataFrame:
        return cells_df.select(
            *ROW_KEY_FIELDS, floor_timestamp("ts", DAY_MS).alias("day_ms")
        )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        incoming = stage(
            batch_df.groupBy(*ROW_KEY_FIELDS).agg(
                *aliased_columns(day_ms="min(day_ms)")
            )
        )
        has_state = self.rows.exists(batch_number)
        existing_df = (
            self.rows.read(batch_number, incoming.select(*ROW_KEY_FIELDS))
            if has_state
            else incoming.frame.limit(0)
        )
        updates_df = stage(
            incoming.frame.join(
                existing_df.withColumnRenamed("day_ms", "old_day_ms"), "row_key", "left"
            ).where("old_day_ms IS NULL OR day_ms < old_day_ms")
        ).frame
        self.rows.upsert(updates_df.drop("old_day_ms"), batch_number)

        deltas_df = updates_df.selectExpr(
            "stack(2, day_ms, 1L, old_day_ms, -1L) AS (day_ms, new_rows)"
        )
        if has_state:
            deltas_df = deltas_df.union(self.days.read(batch_number))
        daily_counts_df = deltas_df.groupBy("day_ms").agg(
            *aliased_columns(new_rows="sum(new_rows)")
        )
        self.days.replace(
            daily_counts_df.where("day_ms IS NOT NULL AND new_rows > 0"), batch_number
        )

    def result(self) -> DataFrame:
        return with_running_measures(
            stage(self.days.read()),
            (),
            ["day_ms"],
            total_rows=cumulative_sum("new_rows"),
        )
