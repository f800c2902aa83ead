"""Differences between replicas, with columns matched by name rather than by position."""

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import (
    COLUMN,
    COLUMN_NAME_FIELDS,
    PERCENTILES,
    VERSION_KEY_FIELDS,
)
from mirrorproof.operators.families import Families
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.ranking import rank_top_n
from mirrorproof.operators.scans import LATEST_CELL_EXPR
from mirrorproof.operators.sides import (
    lagging_columns,
    pair_columns,
    compare_key_presence,
    pivot_by_side,
)
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.running import group_sum, with_running_measures, cumulative_sum
from mirrorproof.plans.staging import stage

# Mismatch states for a column's source and peer cells, and the SQL that classifies them.
COLUMN_STATES = ("SOURCE_ONLY", "PEER_ONLY", "PEER_BEHIND", "PEER_AHEAD", "VALUE")
COLUMN_STATE_SQL = """
    CASE WHEN peer IS NULL THEN 'SOURCE_ONLY'
         WHEN source IS NULL THEN 'PEER_ONLY'
         WHEN peer.ts < source.ts THEN 'PEER_BEHIND'
         WHEN peer.ts > source.ts THEN 'PEER_AHEAD'
         WHEN peer.value <> source.value THEN 'VALUE' END"""


def cell_diff(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return columns whose latest cells differ, with ``state``, timestamps and ``same_value``."""
    return (
        pair_columns(source, peer)
        .where("NOT source <=> peer")
        .selectExpr(
            *COLUMN,
            f"{COLUMN_STATE_SQL} AS state",
            "source.ts AS source_ts",
            "peer.ts AS peer_ts",
            "source.value = peer.value AS same_value",
        )
    )


def version_history_diff(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return versions that are missing from one replica or whose values differ.

    A version is ``superseded`` if both replicas have a later version of its column.
    """
    state_sql = """CASE WHEN peer IS NULL THEN 'SOURCE_ONLY' WHEN source IS NULL THEN 'PEER_ONLY'
               ELSE 'VALUE' END"""
    differences = stage(
        pivot_by_side(VERSION_KEY_FIELDS, "max(value)", source=source, peer=peer)
        .where("NOT source <=> peer")
        .select(*VERSION_KEY_FIELDS, *aliased_columns(state=state_sql))
    )
    # Only columns with multiple versions can have a superseded one; most have a single version.
    multi_version_columns = (
        pivot_by_side(
            COLUMN,
            "max(ts)",
            *aliased_columns(first_ts="min(ts)"),
            source=source,
            peer=peer,
        )
        .where("first_ts < source AND first_ts < peer")
        .selectExpr(*COLUMN, "least(source, peer) AS both_reach")
    )
    return join_lookup(
        differences.frame, multi_version_columns, COLUMN, "left"
    ).selectExpr(
        *VERSION_KEY_FIELDS, "state", "coalesce(ts < both_reach, false) AS superseded"
    )


def replica_majority(
    source: DataFrame, peer: DataFrame, standby: DataFrame
) -> DataFrame:
    """Return columns where three replicas disagree, with the ``outlier`` and majority timestamp."""
    outlier_sql = """CASE WHEN peer <=> standby THEN 'source' WHEN source <=> standby THEN 'peer'
                 WHEN source <=> peer THEN 'standby' ELSE 'all' END"""
    majority_ts_sql = "CASE outlier WHEN 'all' THEN NULL WHEN 'source' THEN peer.ts ELSE source.ts END"
    return (
        pivot_by_side(
            COLUMN, LATEST_CELL_EXPR, source=source, peer=peer, standby=standby
        )
        .where("NOT (source <=> peer AND source <=> standby)")
        .select("*", *aliased_columns(outlier=outlier_sql))
        .select(*COLUMN, "outlier", *aliased_columns(majority_ts=majority_ts_sql))
    )


def top_mismatched_columns(source: DataFrame, peer: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` column names by number of source rows that differ from the peer."""
    mismatch_counts = (
        pair_columns(source, peer)
        .where("source IS NOT NULL")
        .groupBy(*COLUMN_NAME_FIELDS)
        .agg(
            *aliased_columns(
                source_rows="count(*)", differing_rows="count_if(NOT source <=> peer)"
            )
        )
        .where("differing_rows > 0")
        .selectExpr("*", "differing_rows / source_rows AS differing_share")
    )
    return rank_top_n(
        mismatch_counts, top_n, most=["differing_rows"], ties=COLUMN_NAME_FIELDS
    )


def staleness_percentiles(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of the lag of stale peer cells, per family."""
    histogram = (
        pivot_by_side(COLUMN, "max(ts)", source=source, peer=peer)
        .where("source > peer")
        .groupBy("family", *aliased_columns(gap="source - peer"))
        .agg(*aliased_columns(columns="count(*)"))
    )
    percentiles = {
        f"p{p}_ms": f"min(gap) FILTER (WHERE reached * 100 >= total * {p})"
        for p in PERCENTILES
    }
    measures = {"reached": cumulative_sum("columns"), "total": group_sum("columns")}
    return (
        with_running_measures(stage(histogram), ["family"], ["gap"], **measures)
        .groupBy("family")
        .agg(
            *aliased_columns(
                stale_columns="sum(columns)", **percentiles, max_ms="max(gap)"
            )
        )
    )


def classify_value_corruption(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Classify value mismatches at equal timestamps, per family, to help diagnose the cause.

    ``damage`` is TRUNCATED, PADDED, ALTERED (same length, different bytes) or REPLACED.
    """
    corruption_type_sql = """
        CASE WHEN startswith(source.value, peer.value) THEN 'TRUNCATED'
             WHEN startswith(peer.value, source.value) THEN 'PADDED'
             WHEN octet_length(source.value) = octet_length(peer.value) THEN 'ALTERED'
             ELSE 'REPLACED' END"""
    return (
        pair_columns(source, peer)
        .where("source.ts = peer.ts AND source.value <> peer.value")
        .groupBy("family", *aliased_columns(damage=corruption_type_sql))
        .agg(*aliased_columns(column_count="count(*)", example_key="min(row_key)"))
    )


def find_timestamp_offsets(
    source: DataFrame, peer: DataFrame, ranges: KeyRanges, max_offset_ms: int
) -> DataFrame:
    """Count small timestamp offsets between source and peer cells with equal values, per server.

    A recurring ``shift_ms`` suggests a copy job or client that reassigns write timestamps.
    Negative offsets make rows BAD even though no data is lost.
    """
    offsets = (
        pair_columns(source, peer)
        .where("source.value = peer.value AND source.ts <> peer.ts")
        .selectExpr("row_key", "try_subtract(peer.ts, source.ts) AS shift_ms")
        .where(f"shift_ms BETWEEN {-max_offset_ms} AND {max_offset_ms}")
    )
    counts = aliased_columns(
        column_count="count(*)", row_count="count(DISTINCT row_key)"
    )
    return ranges.assign(offsets).groupBy("server", "shift_ms").agg(*counts)


def compute_version_lag(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Locate each stale peer cell in the source's version history for its column.

    ``base_ts`` is the latest source version the cell could reflect; later ones count as missed.
    """
    stale_columns = lagging_columns(source, peer).where("peer_ts IS NOT NULL")
    return (
        join_lookup(source.select(*VERSION_KEY_FIELDS), stale_columns, COLUMN)
        .distinct()
        .groupBy(*COLUMN, "peer_ts")
        .agg(
            *aliased_columns(
                base_ts="max(ts) FILTER (WHERE ts <= peer_ts)",
                first_missed_ts="min(ts) FILTER (WHERE ts > peer_ts)",
                missed_versions="count_if(ts > peer_ts)",
            )
        )
    )


def find_torn_writes(
    source: DataFrame, peer: DataFrame, families: Families
) -> DataFrame:
    """Find writes (cells sharing a row key and timestamp) that were only partially replicated.

    A column that the peer has only at a later timestamp was overwritten, so it counts as neither
    replicated nor missing.
    """
    source = families.replicated(source)
    peer = families.replicated(peer)
    versions = compare_key_presence(source, peer, VERSION_KEY_FIELDS).where("on_source")
    lagging = lagging_columns(source, peer).selectExpr("*", "true AS lags")
    return (
        join_lookup(versions, lagging, COLUMN, "left", drawn_from=source)
        .groupBy("row_key", "ts")
        .agg(
            *aliased_columns(
                written_columns="count(*)",
                arrived_columns="count_if(on_peer)",
                lacking_columns="count_if(lags AND (peer_ts IS NULL OR peer_ts < ts))",
            )
        )
        .where("arrived_columns > 0 AND lacking_columns > 0")
    )
