"""Replication lag and backlog metrics, computed from the peer's edit log."""

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.stamps import floor_timestamp
from mirrorproof.model import HOUR_MS, PERCENTILES

# Size of the per-server KLL lag sketch. Keeps the rank error below about 0.1 percent.
LAG_SKETCH_SIZE = 4096


def get_first_deliveries(edits: DataFrame) -> DataFrame:
    """Return ``edit_id, arrived_ms, ts, server`` for the earliest delivery of each edit."""
    first_deliveries = edits.groupBy("edit_id").agg(
        *aliased_columns(first="min(struct(arrived_ms, ts, server))")
    )
    return first_deliveries.select("edit_id", "first.*")


def filter_shipped_deliveries(deliveries: DataFrame, not_before_ms: int) -> DataFrame:
    """Filter to replicated deliveries with valid timestamps and add ``lag_ms``.

    Excludes direct writes to the peer, which have no server, and timestamps that predate the
    table, which are not wall-clock times.
    """
    shipped = deliveries.where(f"server IS NOT NULL AND ts >= {not_before_ms}")
    return shipped.selectExpr("*", "arrived_ms - ts AS lag_ms")


def get_shipped_edits(edits: DataFrame, not_before_ms: int) -> DataFrame:
    """Return the deduplicated edits shipped by source servers, with their ``lag_ms``."""
    return filter_shipped_deliveries(get_first_deliveries(edits), not_before_ms)


def lag_by_hour(edits: DataFrame, slow_threshold_ms: int) -> DataFrame:
    """Compute the edit count, slow edit count and maximum lag per server and arrival hour."""
    return edits.groupBy(
        "server", floor_timestamp("arrived_ms", HOUR_MS).alias("hour_ms")
    ).agg(
        *aliased_columns(
            edit_count="count(lag_ms)",
            slow_edits=f"count_if(lag_ms > {slow_threshold_ms})",
            max_lag_ms="max(lag_ms)",
        )
    )


def backlog_by_hour(edits: DataFrame, first_ms: int, last_ms: int) -> DataFrame:
    """Count in-flight edits per server at each hour boundary in ``[first_ms, last_ms]``.

    Edits that are pending over the same interval are aggregated before it is exploded into hours.
    """
    pending_intervals = edits.where(
        f"ts <= {last_ms} AND arrived_ms > {first_ms}"
    ).select(
        "server",
        "ts",
        floor_timestamp(f"(greatest(ts, {first_ms}) + {HOUR_MS - 1})", HOUR_MS).alias(
            "from_ms"
        ),
        floor_timestamp(f"least(arrived_ms - 1, {last_ms})", HOUR_MS).alias("to_ms"),
    )
    return (
        pending_intervals.where("from_ms <= to_ms")
        .groupBy("server", "from_ms", "to_ms")
        .agg(*aliased_columns(edits="count(*)", oldest_ts="min(ts)"))
        .selectExpr("*", f"explode(sequence(from_ms, to_ms, {HOUR_MS})) AS at_ms")
        .groupBy("server", "at_ms")
        .agg(*aliased_columns(pending_edits="sum(edits)", oldest_ts="min(oldest_ts)"))
    )


def lag_percentiles(edits: DataFrame) -> DataFrame:
    """Compute the exact edit count and approximate lag percentiles per server."""
    sketch_expr = f"kll_sketch_agg_bigint(lag_ms, {LAG_SKETCH_SIZE})"
    percentile_exprs = {
        f"p{p}_ms": f"kll_sketch_get_quantile_bigint(lags, {p / 100}D)"
        for p in PERCENTILES
    }
    return (
        edits.groupBy("server")
        .agg(*aliased_columns(edit_count="count(*)", lags=sketch_expr))
        .select("server", "edit_count", *aliased_columns(**percentile_exprs))
    )
