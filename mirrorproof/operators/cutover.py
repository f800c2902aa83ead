"""Cutover readiness checks and replication watermarks."""

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import COLUMN, ROW_KEY_FIELDS, VERSION_KEY_FIELDS
from mirrorproof.operators.families import Families, unexpired_predicate
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.sides import lagging_columns, pair_columns
from mirrorproof.operators.verdicts import (
    find_differences,
    verdict_count_aggs,
    with_verdicts,
)
from mirrorproof.plans.joins import join_lookup

READINESS_CLASSES = ("missing", "incomplete", "stale", "corrupt", "safe")


def cutover_readiness(
    source: DataFrame, peer: DataFrame, families: Families
) -> DataFrame:
    """Count replicated source rows by the most severe issue clients would see after cutover.

    Columns are matched by name. Newer and extra cells on the peer are safe. ``ready`` is true
    when every row is safe, which is stricter than having no BAD rows.
    """
    readiness_expr = """
        CASE WHEN count(peer) = 0 THEN 'missing'
             WHEN bool_or(peer IS NULL) THEN 'incomplete'
             WHEN bool_or(peer.ts < source.ts) THEN 'stale'
             WHEN bool_or(peer.ts = source.ts AND peer.value <> source.value) THEN 'corrupt'
             ELSE 'safe' END"""
    count_aggs = {
        f"{name}_rows": f"count_if(worst = '{name}')" for name in READINESS_CLASSES
    }
    return (
        pair_columns(families.replicated(source), families.replicated(peer))
        .groupBy(*ROW_KEY_FIELDS)
        .agg(*aliased_columns(worst=readiness_expr, source_columns="count(source)"))
        .where("source_columns > 0")
        .agg(*aliased_columns(source_rows="count(*)", **count_aggs))
        .selectExpr("*", "safe_rows = source_rows AS ready")
    )


def verify_replicated_data(
    source: DataFrame, peer: DataFrame, families: Families, now_ms: int
) -> DataFrame:
    """Count verdicts using only the unexpired cells of replicated families.

    ``skipped_rows`` counts the source rows that have no such cell.
    """
    is_expected = f"replicated IS TRUE AND {unexpired_predicate(now_ms)}"
    source = families.attach(source)
    peer = families.attach(peer)
    rows = source.groupBy(*ROW_KEY_FIELDS).agg(
        *aliased_columns(expected=f"bool_or({is_expected})")
    )
    return (
        with_verdicts(
            rows, find_differences(source.where(is_expected), peer.where(is_expected))
        )
        .selectExpr("if(expected, verdict, NULL) AS verdict")
        .agg(
            *verdict_count_aggs(),
            *aliased_columns(skipped_rows="count_if(verdict IS NULL)"),
        )
    )


def compute_replication_watermarks(
    source: DataFrame,
    peer: DataFrame,
    ranges: KeyRanges,
    families: Families,
    since_ms: int,
) -> DataFrame:
    """Compute the replication watermark of each key range for writes since ``since_ms``.

    A write counts as replicated once the peer has its column at the same or a later timestamp.
    ``first_gap_ts`` is the earliest unreplicated write, and ``safe_ts`` the last write before it.
    """
    source, peer = (
        families.replicated(df).where(f"ts >= {since_ms}") for df in (source, peer)
    )
    writes = source.select(*VERSION_KEY_FIELDS)
    lagging_column_writes = join_lookup(writes, lagging_columns(source, peer), COLUMN)
    gaps = (
        ranges.assign(lagging_column_writes.where("peer_ts IS NULL OR peer_ts < ts"))
        .groupBy("range_id")
        .agg(*aliased_columns(gap_ts="min(ts)"))
    )
    watermarks = (
        join_lookup(ranges.assign(writes), gaps, ["range_id"], "left")
        .groupBy("range_id")
        .agg(
            *aliased_columns(
                first_gap_ts="min(gap_ts)",
                safe_ts="max(ts) FILTER (WHERE gap_ts IS NULL OR ts < gap_ts)",
            )
        )
    )
    return ranges.for_every_range(watermarks).drop("server")
