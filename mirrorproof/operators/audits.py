"""Audits of the peer's edit log for unapplied edits and conflicts with direct writes."""

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import CELL, COLUMN, VERSION_KEY_FIELDS
from mirrorproof.operators.edits import (
    IS_FAMILY_DELETE,
    IS_VALID_EDIT,
    ROW_FAMILY_FIELDS,
)
from mirrorproof.operators.scans import LATEST_CELL_EXPR
from mirrorproof.plans.joins import join_lookup, filter_by_keys
from mirrorproof.plans.running import (
    cumulative_max,
    with_running_measures,
    cumulative_sum,
)
from mirrorproof.plans.staging import stage


def find_unapplied_edits(
    peer: DataFrame, edits: DataFrame, snapshot_ms: int
) -> DataFrame:
    """Return edits that arrived before the peer's snapshot but are not reflected in it.

    A delete's ``finding`` is NOT_DELETED if the snapshot still has a version that it covers. A put
    not masked by a delete is NOT_STORED if its column is missing or older, and ALTERED if the
    stored value differs at the same timestamp.
    """
    delivered = stage(
        _get_valid_first_deliveries(edits.where(f"arrived_ms < {snapshot_ms}"))
    ).frame
    column_edits, family_deletes = (
        delivered.where(f"{negation} {IS_FAMILY_DELETE}") for negation in ("NOT", "")
    )

    deleted_ts_expr = "max(ts) FILTER (WHERE kind <> 'PUT')"
    edited_columns = stage(
        column_edits.groupBy(*COLUMN).agg(*aliased_columns(deleted_ts=deleted_ts_expr))
    )
    peer_columns = filter_by_keys(peer, edited_columns.select(*COLUMN)).groupBy(*COLUMN)
    peer_columns = peer_columns.agg(
        *aliased_columns(newest=LATEST_CELL_EXPR, oldest_ts="min(ts)")
    )
    family_tombstones = stage(
        family_deletes.groupBy(*ROW_FAMILY_FIELDS).agg(
            *aliased_columns(wiped_ts="max(ts)")
        )
    )
    peer_families = filter_by_keys(
        peer, family_tombstones.select(*ROW_FAMILY_FIELDS)
    ).groupBy(*ROW_FAMILY_FIELDS)

    column_edits = join_lookup(
        column_edits, family_tombstones, ROW_FAMILY_FIELDS, "left"
    )
    column_edits = join_lookup(
        column_edits,
        edited_columns.frame.join(peer_columns, list(COLUMN), "left"),
        COLUMN,
    )
    family_deletes = join_lookup(
        family_deletes,
        peer_families.agg(*aliased_columns(oldest_ts="min(ts)")),
        ROW_FAMILY_FIELDS,
    )
    finding_expr = """
        CASE WHEN kind <> 'PUT' THEN if(oldest_ts <= ts, 'NOT_DELETED', NULL)
             WHEN ts <= greatest(deleted_ts, wiped_ts) THEN NULL
             WHEN newest IS NULL OR newest.ts < ts THEN 'NOT_STORED'
             WHEN newest.ts = ts AND newest.value <> value THEN 'ALTERED' END"""
    return (
        column_edits.unionByName(family_deletes, allowMissingColumns=True)
        .select("edit_id", *VERSION_KEY_FIELDS, *aliased_columns(finding=finding_expr))
        .where("finding IS NOT NULL")
    )


def find_write_conflicts(edits: DataFrame) -> DataFrame:
    """Return replicated puts that arrived after a direct client write to their column on the peer.

    Each has the number of conflicting edits (``rival_edits``), their latest timestamp, and the side
    whose write loses (``loser``). To avoid a pairwise join, puts and direct writes are ordered by
    arrival, per column and per family, and running aggregates summarize what preceded each put.
    """
    changes = stage(
        _get_valid_first_deliveries(edits).selectExpr("*", "server IS NULL AS direct")
    ).frame
    direct_edits = changes.where("direct")
    shipped_puts = changes.where("NOT direct AND kind = 'PUT'")
    shipped_puts = filter_by_keys(
        shipped_puts, direct_edits.select(*ROW_FAMILY_FIELDS).distinct()
    )
    arrivals = direct_edits.selectExpr(
        "*", f"{IS_FAMILY_DELETE} AS whole_family"
    ).unionByName(
        shipped_puts.selectExpr("*", "explode(array(false, true)) AS whole_family")
    )
    target_expr = "if(whole_family, '', hex(qualifier)) AS target"
    # On timestamp ties, deletes take precedence over puts, then the greater value wins.
    precedence = "struct(ts, kind <> 'PUT' AS deletes, value)"
    running_totals = with_running_measures(
        stage(arrivals.selectExpr("*", target_expr)),
        [*ROW_FAMILY_FIELDS, "whole_family", "target"],
        ["arrived_ms", "direct", "edit_id"],
        rivals=cumulative_sum("int(direct)"),
        strongest=cumulative_max(f"if(direct, {precedence}, NULL)"),
    )
    conflict_aggs = aliased_columns(
        rival_edits="sum(rivals)",
        rival_ts="max(strongest.ts)",
        loser=f"if(bool_or(strongest > {precedence}), 'source', 'peer')",
    )
    conflicting_puts = running_totals.where("NOT direct AND rivals > 0")
    return conflicting_puts.groupBy("edit_id", *VERSION_KEY_FIELDS).agg(*conflict_aggs)


def _get_valid_first_deliveries(edits: DataFrame) -> DataFrame:
    """Deduplicate edits to their earliest delivery, then drop those that cannot be replayed."""
    first_expr = f"min(struct(arrived_ms, kind, {', '.join(CELL)}, server))"
    first_deliveries = edits.groupBy("edit_id").agg(*aliased_columns(first=first_expr))
    return first_deliveries.select("edit_id", "first.*").where(IS_VALID_EDIT)
