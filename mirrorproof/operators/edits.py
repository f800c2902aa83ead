"""Validate the peer's edit log of puts and deletes, and apply it to a replica.

A delete masks every version up to its timestamp, regardless of when that version arrives.
Replaying a log is therefore order-independent and idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import CELL, COLUMN, ROW_KEY_FIELDS
from mirrorproof.operators.families import Families
from mirrorproof.operators.scans import LATEST_CELL_EXPR, deduplicate_versions
from mirrorproof.operators.sides import (
    union_with_side,
    pair_columns,
    pivot_by_side,
    union_cells_with_side,
)
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.staging import Staged, stage

ROW_FAMILY_FIELDS = ("row_key", "family")
PEER_STATE_FIELDS = ("peer", "deleted_ts")
STATE_FIELDS = ("source", *PEER_STATE_FIELDS)

IS_PUT = "kind = 'PUT' AND qualifier IS NOT NULL AND value IS NOT NULL"
IS_COLUMN_DELETE = "kind = 'DELETE_COLUMN' AND qualifier IS NOT NULL"
IS_FAMILY_DELETE = "kind = 'DELETE_FAMILY'"
IS_VALID_EDIT = f"({IS_PUT}) OR ({IS_COLUMN_DELETE}) OR ({IS_FAMILY_DELETE})"


def get_valid_edits(edits: DataFrame) -> DataFrame:
    """Return replayable edits. The qualifier is null if and only if the edit is a family delete."""
    other_fields = [name for name in edits.columns if name != "qualifier"]
    qualifier_sql = f"if({IS_FAMILY_DELETE}, NULL, qualifier) AS qualifier"
    return edits.where(IS_VALID_EDIT).selectExpr(*other_fields, qualifier_sql)


def get_rejected_edits(edits: DataFrame) -> DataFrame:
    """Return invalid edits, with the rejection reason in ``problem``."""
    reason_sql = """CASE kind WHEN 'PUT' THEN 'INCOMPLETE_PUT'
                 WHEN 'DELETE_COLUMN' THEN 'INCOMPLETE_DELETE' ELSE 'UNKNOWN_KIND' END"""
    return edits.where(f"({IS_VALID_EDIT}) IS NOT TRUE").select(
        "*", *aliased_columns(problem=reason_sql)
    )


def replay_edits(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edit log to ``cells`` and return the remaining versions, deduplicated."""
    live_cells = all_cells = cells.select(*CELL).union(
        edits.where(IS_PUT).select(*CELL)
    )
    for condition, join_keys in (
        (IS_FAMILY_DELETE, ROW_FAMILY_FIELDS),
        (IS_COLUMN_DELETE, COLUMN),
    ):
        deletes = _get_latest_delete_ts(edits.where(condition), join_keys)
        joined = join_lookup(
            live_cells, deletes, join_keys, "left", drawn_from=all_cells
        )
        live_cells = joined.where("deleted_ts IS NULL OR deleted_ts < ts").select(*CELL)
    return deduplicate_versions(live_cells)


def summarize_column_versions(versions: DataFrame) -> DataFrame:
    """Return each column's latest cell and ``version_count``. The input must be deduplicated."""
    columns = versions.groupBy(*COLUMN).agg(
        *aliased_columns(newest=LATEST_CELL_EXPR, version_count="count(*)")
    )
    return columns.select(*COLUMN, "newest.ts", "newest.value", "version_count")


def edits_as_states(edits: DataFrame) -> DataFrame:
    """Convert edits to column states: a ``peer`` cell for a put, a ``deleted_ts`` for a delete.

    A state is a paired column plus ``deleted_ts``. No version history is needed, because a delete
    that masks a column's latest version masks all of them.
    """
    return get_valid_edits(edits).selectExpr(
        *COLUMN,
        "if(false, struct(ts, value), NULL) AS source",
        "if(kind = 'PUT', struct(ts, value), NULL) AS peer",
        "if(kind = 'PUT', NULL, ts) AS deleted_ts",
    )


def cells_as_states(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Convert the cells of both replicas to column states, one per input record."""
    return union_cells_with_side({"source": source, "peer": peer}).selectExpr(
        *COLUMN,
        "if(side = 'source', struct(ts, value), NULL) AS source",
        "if(side = 'peer', struct(ts, value), NULL) AS peer",
        "bigint(NULL) AS deleted_ts",
    )


def merge_states(states: DataFrame, **aggregates: str) -> DataFrame:
    """Merge each column's states into one record, computing any additional ``aggregates``."""
    max_aggs = {name: f"max({name})" for name in STATE_FIELDS}
    return states.groupBy(*COLUMN).agg(*aliased_columns(**max_aggs, **aggregates))


def merge_changed_states(
    previous_states: DataFrame, edit_states: DataFrame, family_deletes: Staged
) -> DataFrame:
    """Merge ``edit_states`` into ``previous_states`` and return the columns that change.

    A column is returned if it is ``edited`` to a newer cell or a later delete, or if one of
    ``family_deletes`` masks its peer cell. Both state inputs hold only a few states per column.
    Each output record includes the family delete's ``wiped_ts`` and the pre-edit values
    ``known_peer`` and ``known_deleted_ts``.
    """
    states = union_with_side({"known": previous_states, "edits": edit_states})
    previous_aggs = {
        f"known_{name}": f"max({name}) FILTER (WHERE side = 'known')"
        for name in PEER_STATE_FIELDS
    }
    unchanged_sql = " AND ".join(
        f"{name} <=> known_{name}" for name in PEER_STATE_FIELDS
    )
    # Partial aggregation would not reduce the shuffle, so repartition first to avoid a sort.
    merged = merge_states(states.repartition(*COLUMN), **previous_aggs)
    return (
        join_lookup(
            merged, family_deletes, ROW_FAMILY_FIELDS, "left", drawn_from=states
        )
        .select(
            *COLUMN,
            *STATE_FIELDS,
            *previous_aggs,
            "wiped_ts",
            *aliased_columns(edited=f"NOT ({unchanged_sql})"),
        )
        .where("edited OR peer.ts <= wiped_ts")
    )


def get_family_deletes(states: DataFrame) -> DataFrame:
    """Extract each row and family's delete timestamp, ``wiped_ts``, from merged states."""
    return states.where("qualifier IS NULL").selectExpr(
        *ROW_FAMILY_FIELDS, "deleted_ts AS wiped_ts"
    )


def apply_tombstones(
    states: DataFrame, family_deletes: DataFrame, **extra_columns: str
) -> DataFrame:
    """Null out peer cells in merged states at or before ``covered_ts``, the latest delete time.

    ``extra_columns`` are SQL expressions over a state and its family's ``wiped_ts``.
    """
    tombstone_ts_sql = "greatest(deleted_ts, wiped_ts)"
    visible_peer_sql = f"if(peer.ts <= {tombstone_ts_sql}, NULL, peer)"
    return join_lookup(
        states.where("qualifier IS NOT NULL"), family_deletes, ROW_FAMILY_FIELDS, "left"
    ).select(
        *COLUMN,
        "source",
        *aliased_columns(
            peer=visible_peer_sql, covered_ts=tombstone_ts_sql, **extra_columns
        ),
    )


def get_visible_columns(states: DataFrame) -> DataFrame:
    """Convert merged states to paired columns, nulling out peer cells masked by a delete."""
    return apply_tombstones(states, get_family_deletes(states)).drop("covered_ts")


def explain_absent_cells(
    source: DataFrame, peer: DataFrame, edits: DataFrame, families: Families
) -> DataFrame:
    """Determine the ``cause`` for each source column that is missing or stale on the peer.

    The cause is NOT_REPLICATED, DELETED (on the peer), IN_LOG (still pending) or otherwise LOST.
    """
    timestamps = pivot_by_side(
        COLUMN,
        "max(ts)",
        source_ts=source,
        peer_ts=peer,
        put_ts=edits.where(IS_PUT),
        dropped_ts=edits.where(IS_COLUMN_DELETE),
    )
    absent_cells = stage(
        timestamps.where("source_ts IS NOT NULL AND (peer_ts >= source_ts) IS NOT TRUE")
    )
    family_deletes = _get_latest_delete_ts(
        edits.where(IS_FAMILY_DELETE), ROW_FAMILY_FIELDS
    )
    cause_sql = """
        CASE WHEN replicated IS NOT TRUE THEN 'NOT_REPLICATED'
             WHEN greatest(dropped_ts, deleted_ts) >= source_ts THEN 'DELETED'
             WHEN put_ts >= source_ts THEN 'IN_LOG'
             ELSE 'LOST' END"""
    enriched = families.attach(
        join_lookup(absent_cells.frame, family_deletes, ROW_FAMILY_FIELDS, "left")
    )
    return enriched.select(*COLUMN, *aliased_columns(ts="source_ts", cause=cause_sql))


def find_convergence_times(
    source: DataFrame, peer: DataFrame, edits: DataFrame, check_times_ms: Sequence[int]
) -> DataFrame:
    """Find the first check at which each mismatched source row matches the peer.

    Each check includes the edits that arrived before its time; ``check_times_ms`` holds a few such
    times in ascending order. ``settled_check`` is 1-based, or null if the row never converges. All
    checks are evaluated in a single pass, with the unedited snapshot as check 0.
    """
    check_indices = range(len(check_times_ms) + 1)
    edit_aggs = {}
    for n, cutoff_ms in enumerate(check_times_ms, start=1):
        edit_aggs[f"put_{n}"] = (
            f"{LATEST_CELL_EXPR} FILTER (WHERE kind = 'PUT' AND arrived_ms < {cutoff_ms})"
        )
        edit_aggs[f"deleted_{n}"] = (
            f"max(ts) FILTER (WHERE kind <> 'PUT' AND arrived_ms < {cutoff_ms})"
        )
    edits_by_column = (
        get_valid_edits(edits).groupBy(*COLUMN).agg(*aliased_columns(**edit_aggs))
    )
    visible_peer_exprs = {
        f"peer_{n}": f"if(greatest(peer, put_{n}).ts <= deleted_{n}, NULL, greatest(peer, put_{n}))"
        for n in check_indices[1:]
    }
    columns = (
        pair_columns(source, peer)
        .join(edits_by_column, list(COLUMN), "full")
        .select(
            "*",
            *aliased_columns(
                peer_0="peer", deleted_0="bigint(NULL)", **visible_peer_exprs
            ),
        )
    )
    row_matches_sql = ", ".join(f"bool_and(agrees_{n})" for n in check_indices)
    return (
        columns.groupBy(*ROW_FAMILY_FIELDS)
        .agg(
            *aliased_columns(
                width="count(source)",
                **{f"agrees_{n}": _family_matches_sql(n) for n in check_indices},
            )
        )
        .groupBy(*ROW_KEY_FIELDS)
        .agg(*aliased_columns(width="sum(width)", agrees=f"array({row_matches_sql})"))
        .where("width > 0 AND NOT agrees[0]")
        .selectExpr(
            *ROW_KEY_FIELDS,
            "int(nullif(array_position(agrees, true), 0) - 1) AS settled_check",
        )
    )


def _family_matches_sql(check_index: int) -> str:
    """Build a SQL aggregate that tests if a row's family matches at a check, after family deletes.

    A family delete must mask no source column and every peer-only column. Testing this needs only
    the minimum source and maximum peer-only timestamps, which avoids a join back to the columns
    of a wide row.
    """
    delete_ts_sql = f"max(deleted_{check_index}) FILTER (WHERE qualifier IS NULL)"
    peer_only_ts_sql = f"max(peer_{check_index}.ts) FILTER (WHERE source IS NULL)"
    return f"""bool_and(source IS NULL OR source <=> peer_{check_index})
               AND ({delete_ts_sql} >= min(source.ts)) IS NOT TRUE
               AND ({peer_only_ts_sql} IS NULL OR ({delete_ts_sql} >= {peer_only_ts_sql}) IS TRUE)"""


def _get_latest_delete_ts(deletes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return deletes.groupBy(*group_keys).agg(*aliased_columns(deleted_ts="max(ts)"))
