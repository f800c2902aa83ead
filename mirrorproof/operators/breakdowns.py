"""Multiple verifications in one pass: by direction, family, replica, cutoff, window or scope."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.stamps import floor_timestamp
from mirrorproof.model import COLUMN, COLUMN_NAME_FIELDS, ROW_KEY_FIELDS
from mirrorproof.operators.images import fingerprint_rows
from mirrorproof.operators.scans import LATEST_CELL_EXPR
from mirrorproof.operators.scope import Scope
from mirrorproof.operators.sides import (
    compare_key_presence,
    pivot_by_side,
    union_cells_with_side,
)
from mirrorproof.operators.verdicts import (
    count_verdicts,
    filter_differing_columns,
    find_differences,
    summarize_row_differences,
    with_verdicts,
)
from mirrorproof.plans.joins import filter_by_keys, salted_join
from mirrorproof.plans.running import (
    with_running_measures,
    with_running_measures_unsplit,
    cumulative_sum,
)
from mirrorproof.plans.spread import plan_shuffle
from mirrorproof.plans.staging import stage

# Above this many versions per column, shuffling all of them once costs more than the latest twice.
MAX_SHUFFLED_VERSIONS = 2


def verify_both_directions(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return mismatched rows from either side with ``forward_verdict`` and ``backward_verdict``.

    A verdict is NONE if the row is missing from the side acting as the source in that direction.
    """
    return (
        compare_key_presence(source, peer)
        .join(summarize_row_differences(find_differences(source, peer)), "row_key")
        .selectExpr(
            "row_key",
            "if(on_source, verdict, 'NONE') AS forward_verdict",
            "if(on_peer, backward_verdict, 'NONE') AS backward_verdict",
        )
    )


def verify_by_family(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Count verdicts per source column family, with both sides restricted to that family."""
    key_columns = ["row_key", "family"]
    row_families = source.select(*key_columns).distinct()
    verdicts = with_verdicts(row_families, find_differences(source, peer), key_columns)
    return count_verdicts(verdicts, by=["family"])


def verify_replicas(source: DataFrame, **replicas: DataFrame) -> DataFrame:
    """Return each source row with a ``<name>_verdict`` per replica, shuffling the source once."""
    stack_args = ", ".join(f"'{name}', {name}" for name in replicas)
    paired = pivot_by_side(
        COLUMN, LATEST_CELL_EXPR, source=source, **replicas
    ).selectExpr(
        *COLUMN, "source", f"stack({len(replicas)}, {stack_args}) AS (replica, peer)"
    )
    rows = (
        source.select(*ROW_KEY_FIELDS)
        .distinct()
        .join(_collect_mismatch_verdicts(paired, "replica"), "row_key", "left")
    )
    verdict_exprs = {
        f"{name}_verdict": f"coalesce(unequal['{name}'], 'GOOD')" for name in replicas
    }
    return rows.select(*ROW_KEY_FIELDS, *aliased_columns(**verdict_exprs))


def verify_as_of(
    source: DataFrame, peer: DataFrame, cutoffs_ms: Iterable[int]
) -> DataFrame:
    """Count verdicts as of each of a few cutoff times, using only earlier cells on both sides.

    Cells are shuffled once, pre-aggregated to the latest version per interval between cutoffs.
    """
    cutoffs = sorted(set(cutoffs_ms))
    if not cutoffs:
        raise ValueError("give at least one moment to verify at")
    intervals = [
        f"ts < {cutoffs[0]}",
        *(f"ts >= {start} AND ts < {end}" for start, end in zip(cutoffs, cutoffs[1:])),
    ]
    latest_aggs = {
        f"{side}_{n}": f"{LATEST_CELL_EXPR} FILTER (WHERE side = '{side}' AND {interval})"
        for side in ("source", "peer")
        for n, interval in enumerate(intervals)
    }

    def build_as_of_expr(side: str, cutoff_idx: int) -> str:
        return (
            f"greatest(NULL, {', '.join(f'{side}_{n}' for n in range(cutoff_idx + 1))})"
        )

    stack_args = [
        f"{cutoff}L, {build_as_of_expr('source', n)}, {build_as_of_expr('peer', n)}"
        for n, cutoff in enumerate(cutoffs)
    ]
    paired = (
        union_cells_with_side({"source": source, "peer": peer})
        .where(f"ts < {cutoffs[-1]}")
        .groupBy(*COLUMN)
        .agg(*aliased_columns(**latest_aggs))
        .where(" OR ".join(f"NOT source_{n} <=> peer_{n}" for n in range(len(cutoffs))))
        .selectExpr(
            *COLUMN,
            f"stack({len(cutoffs)}, {', '.join(stack_args)}) AS (cut_ms, source, peer)",
        )
    )

    explode_cutoffs = (
        f"explode(array({', '.join(f'{cutoff}L' for cutoff in cutoffs)})) AS cut_ms"
    )
    verdicts = (
        source.groupBy(*ROW_KEY_FIELDS)
        .agg(*aliased_columns(first_ts="min(ts)"))
        .join(_collect_mismatch_verdicts(paired, "cut_ms"), "row_key", "left")
        .selectExpr("first_ts", "unequal", explode_cutoffs)
        .where("first_ts < cut_ms")
        .selectExpr("cut_ms", "coalesce(unequal[cut_ms], 'GOOD') AS verdict")
    )
    # A placeholder with a null verdict keeps a cutoff in the result even if it precedes every row.
    placeholders = source.sparkSession.sql(
        f"SELECT {explode_cutoffs}, string(NULL) AS verdict"
    )
    return count_verdicts(verdicts.union(placeholders), by=["cut_ms"])


def verify_windows(source: DataFrame, peer: DataFrame, window_ms: int) -> DataFrame:
    """Count verdicts for each tumbling window that has a source cell, keyed by ``start_ms``.

    The counts match a verification scoped to that window. Peer cell positions are computed once
    per row rather than per window, so a wide row that is written in every window costs
    O(width + writes) rather than O(width * writes).
    """
    windowed = source.withColumn("start_ms", floor_timestamp("ts", window_ms))
    source_fingerprints = fingerprint_rows(windowed, within=["start_ms"]).drop(
        "cell_count"
    )
    peer_fingerprints = fingerprint_rows(peer).withColumnsRenamed(
        {"pos": "peer_pos", "ts": "peer_ts", "value": "peer_value"}
    )
    verdict_expr = """
        CASE WHEN bool_or(pos = peer_pos AND ts > peer_ts) THEN 'BAD'
             WHEN count_if(ts = peer_ts AND value = peer_value) = count(*)
                  AND count(*) = max(cell_count) THEN 'GOOD'
             ELSE 'UPDATED' END"""
    verdicts = (
        salted_join(
            source_fingerprints, peer_fingerprints, COLUMN, "left", drawn_from=source
        )
        .groupBy("start_ms", *ROW_KEY_FIELDS)
        .agg(*aliased_columns(verdict=verdict_expr))
    )
    return count_verdicts(verdicts, by=["start_ms"])


def verify_scopes(
    source: DataFrame, peers: Mapping[str, DataFrame], runs: Sequence[tuple[str, Scope]]
) -> DataFrame:
    """Count verdicts for a few ``(peer_id, scope)`` runs, keyed by their index ``run_no``.

    Runs are evaluated as columns to avoid duplicating records: each table is shuffled once, and
    one pass over each row tracks the offset between source and peer positions for all runs.

    Regular rows are partitioned by row key and verified within one task. Hot rows, and tables with
    many versions, are aggregated by column first to drop old versions and distribute wide rows
    across tasks.
    """
    peer_ids = sorted({peer_id for peer_id, _ in runs})
    peer_cells = {
        f"peer_{n}": _mask_out_of_scope_values(
            peers[peer_id],
            (scope for run_peer_id, scope in runs if run_peer_id == peer_id),
        )
        for n, peer_id in enumerate(peer_ids)
    }
    scope_conditions = [scope.condition() for _, scope in runs]
    source = source.where(reduce(or_, scope_conditions))
    shuffle_plan = plan_shuffle(
        union_cells_with_side({"source": source, **peer_cells}),
        "row_key",
        ["side", *COLUMN],
    )
    if all(scope.limits_time for _, scope in runs):
        row_keys = stage(source.select(*ROW_KEY_FIELDS).distinct())
        peer_cells = {
            side: filter_by_keys(cells, row_keys) for side, cells in peer_cells.items()
        }

    latest_aggs = {
        side: f"{LATEST_CELL_EXPR} FILTER (WHERE side = '{side}')"
        for side in peer_cells
    }
    flag_exprs, shifts, verdict_exprs = {}, {}, []
    for n, (peer_id, _) in enumerate(runs):
        source_col = f"source_{n}"
        peer_col = f"peer_{peer_ids.index(peer_id)}"
        latest_aggs[source_col] = (
            f"{LATEST_CELL_EXPR} FILTER (WHERE side = 'source' AND in_scope[{n}])"
        )
        flag_exprs[f"same_{n}"] = (
            f"if({source_col} IS NULL, NULL, {source_col} <=> {peer_col})"
        )
        flag_exprs[f"stale_{n}"] = f"{source_col}.ts > {peer_col}.ts"
        flag_exprs[f"step_{n}"] = f"int({peer_col} IS NULL) - int({source_col} IS NULL)"
        shifts[f"shift_{n}"] = cumulative_sum(f"step_{n}")
        verdict_exprs.append(f"""CASE WHEN count(same_{n}) = 0 THEN NULL
                     WHEN bool_and(same_{n}) AND min(step_{n}) = 0 THEN 'GOOD'
                     WHEN bool_or(stale_{n} AND shift_{n} = 0) THEN 'BAD'
                     ELSE 'UPDATED' END""")

    def compare_columns(cells: DataFrame) -> DataFrame:
        return (
            cells.withColumn("in_scope", array(*scope_conditions))
            .groupBy(*COLUMN)
            .agg(*aliased_columns(**latest_aggs))
            .select(*COLUMN, *aliased_columns(**flag_exprs))
        )

    def compute_verdicts(columns: DataFrame) -> DataFrame:
        return (
            columns.groupBy(*ROW_KEY_FIELDS)
            .agg(*aliased_columns(verdicts=f"array({', '.join(verdict_exprs)})"))
            .selectExpr("posexplode(verdicts) AS (run_no, verdict)")
        )

    all_cells = union_cells_with_side({"source": source, **peer_cells})
    shuffle_by_column = (
        shuffle_plan.is_hot
        if shuffle_plan.depth <= MAX_SHUFFLED_VERSIONS
        else lit(True)
    )
    row_partitioned = compare_columns(
        all_cells.where(~shuffle_by_column).repartition(
            shuffle_plan.tasks, *ROW_KEY_FIELDS
        )
    )
    column_partitioned = stage(
        compare_columns(all_cells.where(shuffle_by_column)), as_table=True
    )
    verdicts = compute_verdicts(
        with_running_measures_unsplit(
            row_partitioned, ROW_KEY_FIELDS, COLUMN_NAME_FIELDS, **shifts
        )
    ).union(
        compute_verdicts(
            with_running_measures(
                column_partitioned, ROW_KEY_FIELDS, COLUMN_NAME_FIELDS, **shifts
            )
        )
    )
    return count_verdicts(verdicts, by=["run_no"])


def _mask_out_of_scope_values(peer: DataFrame, scopes: Iterable[Scope]) -> DataFrame:
    """Null out values outside all scopes. Those cells never match, so only timestamps matter."""
    in_any_scope = reduce(or_, (scope.condition() for scope in scopes))
    return peer.withColumn("value", when(in_any_scope, col("value")))


def _collect_mismatch_verdicts(paired: DataFrame, comparison_col: str) -> DataFrame:
    """Collect each row's mismatches into ``unequal``, a small map from comparison to verdict."""
    return (
        summarize_row_differences(
            filter_differing_columns(paired), [comparison_col, *ROW_KEY_FIELDS]
        )
        .groupBy(*ROW_KEY_FIELDS)
        .agg(
            *aliased_columns(
                unequal=f"map_from_entries(collect_list(struct({comparison_col}, verdict)))"
            )
        )
    )
