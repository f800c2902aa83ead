"""Plan and apply writes that sync a peer with its source, or the source with its peer on rollback."""

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import CELL, COLUMN, VERSION_KEY_FIELDS
from mirrorproof.operators.edits import (
    cells_as_states,
    apply_tombstones,
    edits_as_states,
    get_family_deletes,
    merge_states,
)
from mirrorproof.operators.families import Families
from mirrorproof.operators.sides import pair_columns, compare_key_presence
from mirrorproof.plans.components import find_connected_components
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.staging import stage


def plan_repairs(source: DataFrame, peer: DataFrame, families: Families) -> DataFrame:
    """Return the source cells to write to the peer, each with its ``action``.

    INSERT adds a column, ADVANCE adds a newer version, and OVERWRITE replaces a corrupted value.
    Columns that are newer on the peer are skipped.
    """
    action_expr = """
        CASE WHEN peer IS NULL THEN 'INSERT'
             WHEN peer.ts < source.ts THEN 'ADVANCE'
             WHEN peer.ts = source.ts AND peer.value <> source.value THEN 'OVERWRITE' END"""
    return (
        pair_columns(families.replicated(source), families.replicated(peer))
        .selectExpr(*COLUMN, f"{action_expr} AS action", "source.ts", "source.value")
        .where("action IS NOT NULL")
    )


def apply_repairs(peer: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the peer's records with the repairs applied. Only OVERWRITE replaces existing records."""
    overwrite_keys = repairs.where("action = 'OVERWRITE'").select(*VERSION_KEY_FIELDS)
    retained_cells = join_lookup(peer, overwrite_keys, VERSION_KEY_FIELDS, "left_anti")
    return retained_cells.select(*CELL).union(repairs.select(*CELL))


def plan_rollback(
    source: DataFrame, peer: DataFrame, edits: DataFrame, families: Families
) -> DataFrame:
    """Return the writes the source needs from the peer and its edit log if clients fail back.

    INSERT adds a column and ADVANCE adds a newer version. DELETE has no value and removes a column's
    versions up to its timestamp. Source cells that are only missing or corrupted on the peer are
    left unchanged.
    """
    states = cells_as_states(source, peer).unionByName(edits_as_states(edits))
    states = merge_states(families.replicated(states))
    action_expr = """
        CASE WHEN source IS NULL AND peer IS NOT NULL THEN 'INSERT'
             WHEN peer.ts > source.ts THEN 'ADVANCE'
             WHEN source.ts <= covered_ts THEN 'DELETE' END"""
    return (
        apply_tombstones(
            states, get_family_deletes(merge_states(edits_as_states(edits)))
        )
        .select(
            *COLUMN,
            *aliased_columns(action=action_expr, ts="coalesce(peer.ts, covered_ts)"),
            "peer.value",
        )
        .where("action IS NOT NULL")
    )


def apply_rollback(source: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the source's records with the writes applied. Only DELETE removes existing records."""
    deletes = writes.where("action = 'DELETE'").selectExpr(*COLUMN, "ts AS deleted_ts")
    retained_cells = join_lookup(source, deletes, COLUMN, "left").where(
        "(ts <= deleted_ts) IS NOT TRUE"
    )
    return retained_cells.select(*CELL).union(
        writes.where("action <> 'DELETE'").select(*CELL)
    )


def find_repair_groups(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Group rows that are missing writes from the same client batches, directly or transitively.

    Rows written in one batch share a timestamp. Each row with a missing write gets ``group_key``,
    the minimum row key in its group, and ``group_rows``, the group size.
    """
    missing_writes = compare_key_presence(source, peer, ["row_key", "ts"]).where(
        "NOT on_peer"
    )
    members = stage(
        find_connected_components(missing_writes, item="row_key", token="ts")
    ).frame
    groups = members.groupBy("component").agg(
        *aliased_columns(group_key="min(row_key)", group_rows="count(*)")
    )
    return join_lookup(members, groups, ["component"]).drop("component")
