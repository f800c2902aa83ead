"""Streaming jobs, each backfilled from the exports in micro-batches with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.model import DAY_MS, HOUR_MS
from mirrorproof.operators.families import Families
from mirrorproof.operators.scans import with_hex_values
from mirrorproof.operators.scope import Scope
from mirrorproof.plans.staging import new_run_path
from mirrorproof.queries import sql_parts as sql
from mirrorproof.queries.migration import (
    EXPORT_MS,
    FIRST_WRITE_MS,
    LOG_START_MS,
    SLOW_DELIVERY_MS,
)
from mirrorproof.sources.exports import Exports
from mirrorproof.streaming.cells import LatestCells, RowCounts
from mirrorproof.streaming.deliveries import DeliveryCheck, LagWindows
from mirrorproof.streaming.job import backfill_stream
from mirrorproof.streaming.verification import CatchUpVerifier, LiveVerdicts


def stream_latest_cells(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain a table of the latest cells from the source cell stream."""
    job = LatestCells(spark, out or new_run_path(spark, "latest-cells"))
    return with_hex_values(backfill_stream(job, Exports(spark, folder).source))


STREAM_LATEST_CELLS_SQL = f"""
    SELECT row_key, family, qualifier, ts, hex(value) AS value_hex
    FROM {sql.newest("source_cells")}"""


def stream_row_counts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain daily new and cumulative row counts from the source cell stream."""
    job = RowCounts(spark, out or new_run_path(spark, "row-counts"))
    return backfill_stream(job, Exports(spark, folder).source)


STREAM_ROW_COUNTS_SQL = f"""
    SELECT day_ms, count(*) AS new_rows,
        (sum(count(*)) OVER (ORDER BY day_ms))::BIGINT AS total_rows
    FROM (SELECT {sql.floor_timestamp("min(ts)", DAY_MS)} AS day_ms FROM source_cells GROUP BY row_key)
    GROUP BY day_ms"""


def stream_verify(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain each row's verdict from the source and peer cell streams."""
    exports = Exports(spark, folder)
    job = LiveVerdicts(spark, out or new_run_path(spark, "live-verdicts"))
    return backfill_stream(job, exports.source, exports.peer)


STREAM_VERIFY_SQL = f"SELECT row_key, verdict FROM {sql.verdicts()}"


def stream_catch_up(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain verdict counts against a static source snapshot as peer edits arrive."""
    exports = Exports(spark, folder)
    job = CatchUpVerifier(
        exports.source, exports.peer, out or new_run_path(spark, "catch-up")
    )
    return backfill_stream(job, exports.edits)


STREAM_CATCH_UP_SQL = (
    f"SELECT {sql.VERDICT_COUNTS} FROM {sql.verdicts(peer=sql.replay_edits())}"
)


def stream_delivery_check(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Find the last week's source versions that took over a minute to replicate, or never did."""
    exports = Exports(spark, folder)
    out = out or new_run_path(spark, "delivery-check")
    scope = Scope(LOG_START_MS, EXPORT_MS)
    job = DeliveryCheck(spark, out, Families(exports.families), scope, SLOW_DELIVERY_MS)
    return backfill_stream(job, exports.source, exports.edits)


STREAM_DELIVERY_CHECK_SQL = f"""
    SELECT row_key, family, qualifier, ts,
        CASE WHEN count(arrived_ms) = 0 THEN 'UNDELIVERED' ELSE 'LATE' END AS status,
        min(arrived_ms) - ts AS lag_ms
    FROM {sql.replicated("source_cells")}
    LEFT JOIN {sql.filter_where("peer_edits", "kind = 'PUT'")} USING (row_key, family, qualifier, ts)
    WHERE ts >= {LOG_START_MS} AND ts < {EXPORT_MS}
    GROUP BY row_key, family, qualifier, ts
    HAVING lag_ms IS NULL OR lag_ms > {SLOW_DELIVERY_MS}"""


def stream_lag_windows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Aggregate replication lag by server and hour as peer edits arrive."""
    out = out or new_run_path(spark, "lag-windows")
    job = LagWindows(spark, out, FIRST_WRITE_MS, SLOW_DELIVERY_MS)
    return backfill_stream(job, Exports(spark, folder).edits)


STREAM_LAG_WINDOWS_SQL = f"""
    SELECT server, {sql.floor_timestamp("arrived_ms", HOUR_MS)} AS hour_ms, count(*) AS edit_count,
        count(*) FILTER (lag_ms > {SLOW_DELIVERY_MS}) AS slow_edits, max(lag_ms) AS max_lag_ms
    FROM {sql.SHIPMENTS} GROUP BY ALL"""
