"""Streaming jobs that monitor replication lag to the peer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.stamps import floor_timestamp
from mirrorproof.model import HOUR_MS, VERSION_KEY_FIELDS
from mirrorproof.operators.deliveries import (
    get_first_deliveries,
    lag_by_hour,
    filter_shipped_deliveries,
)
from mirrorproof.operators.families import Families
from mirrorproof.operators.scope import Scope
from mirrorproof.plans.staging import stage
from mirrorproof.sources.saved import KeyedTable
from mirrorproof.streaming.job import StreamJob


class DeliveryCheck(StreamJob):
    """Flags source versions in ``scope`` as UNDELIVERED, or LATE if their lag exceeds ``slow_ms``.

    Writes are matched to deliveries by a streaming aggregation that stores two values per version
    in scope. Unlike a stream-stream outer join, it can retract a flag at any later time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        families: Families,
        scope: Scope,
        slow_ms: int,
    ):
        if scope.start_ms is None or scope.end_ms is None:
            raise ValueError(
                "the scope needs a start and an end, or the state would grow forever"
            )
        super().__init__(spark, folder)
        self.families = families
        self.scope = scope
        self.slow_ms = slow_ms
        self.versions = KeyedTable(spark, f"{folder}/versions", VERSION_KEY_FIELDS)

    def combine(self, source_df: DataFrame, edits_df: DataFrame) -> DataFrame:
        writes_df = source_df.selectExpr(
            *VERSION_KEY_FIELDS, "true AS written", "bigint(NULL) AS arrived_ms"
        )
        puts_df = edits_df.where("kind = 'PUT'").selectExpr(
            *VERSION_KEY_FIELDS, "false AS written", "arrived_ms"
        )
        return (
            self.families.replicated(self.scope.apply(writes_df.union(puts_df)))
            .groupBy(*VERSION_KEY_FIELDS)
            .agg(
                *aliased_columns(
                    written="bool_or(written)", arrived_ms="min(arrived_ms)"
                )
            )
        )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        status_expr = f"""CASE WHEN arrived_ms IS NULL THEN 'UNDELIVERED'
                          WHEN arrived_ms - ts > {self.slow_ms} THEN 'LATE' ELSE 'ON_TIME' END"""
        check_columns = aliased_columns(status=status_expr, lag_ms="arrived_ms - ts")
        self.versions.upsert(
            batch_df.where("written").select(*VERSION_KEY_FIELDS, *check_columns),
            batch_number,
        )

    def result(self) -> DataFrame:
        return self.versions.read().where("status <> 'ON_TIME'")


class LagWindows(StreamJob):
    """Maintains lag metrics per server and arrival hour in ``<folder>/hours``.

    Only an edit's earliest delivery counts, but deliveries may be read out of order. In that case
    the later one is marked ``displaced`` and both affected hours are recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, not_before_ms: int, slow_ms: int
    ):
        super().__init__(spark, folder)
        self.not_before_ms = not_before_ms
        self.slow_ms = slow_ms
        self.deliveries = KeyedTable(
            spark, f"{folder}/deliveries", ["edit_id", "arrived_ms", "hour_ms"]
        )
        self.hours = KeyedTable(spark, f"{folder}/hours", ["server", "hour_ms"])

    def combine(self, edits_df: DataFrame) -> DataFrame:
        return edits_df.select("edit_id", "arrived_ms", "ts", "server")

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        changes_df = stage(self._changed_deliveries(batch_df, batch_number)).frame
        self.deliveries.upsert(changes_df, batch_number)

        affected_hours = stage(changes_df.select("hour_ms").distinct())
        deliveries_df = filter_shipped_deliveries(
            self.deliveries.read(batch_number + 1, affected_hours), self.not_before_ms
        )
        # Keep displaced deliveries with a null lag so that an hour left empty is still upserted.
        lags_df = deliveries_df.withColumn(
            "lag_ms", expr("if(displaced, NULL, lag_ms)")
        )
        self.hours.upsert(lag_by_hour(lags_df, self.slow_ms), batch_number)

    def result(self) -> DataFrame:
        return self.hours.read().where("edit_count > 0")

    def _changed_deliveries(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        """Return the batch's new earliest deliveries and the stored deliveries they supersede."""
        incoming = stage(get_first_deliveries(batch_df))
        existing_df = incoming.frame.limit(0)
        if self.deliveries.exists(batch_number):
            existing_df = self.deliveries.read(
                batch_number, incoming.select("edit_id")
            ).where("NOT displaced")
        delivery_expr = "struct(arrived_ms, ts, server)"
        return (
            incoming.frame.selectExpr("edit_id", f"{delivery_expr} AS new")
            .join(
                existing_df.selectExpr("edit_id", f"{delivery_expr} AS old"),
                "edit_id",
                "left",
            )
            .where("old IS NULL OR new.arrived_ms < old.arrived_ms")
            .selectExpr(
                "edit_id", "stack(2, new, false, old, true) AS (delivery, displaced)"
            )
            .where("delivery IS NOT NULL")
            .select("edit_id", "delivery.*", "displaced")
            .withColumn("hour_ms", floor_timestamp("arrived_ms", HOUR_MS))
        )
