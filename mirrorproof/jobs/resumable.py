"""Verification jobs that save progress after each step and can resume after an interruption."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.jobs.runs import VerificationRun, get_step_cells
from mirrorproof.model import COLUMN, COUNTERS, ROW_KEY_FIELDS
from mirrorproof.operators.edits import IS_PUT
from mirrorproof.operators.families import Families
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.scope import FULL_SCOPE, Scope
from mirrorproof.operators.verdicts import (
    classify_rows,
    count_verdicts,
    explain_differences,
    find_differences,
)
from mirrorproof.plans.running import with_running_measures, cumulative_sum
from mirrorproof.plans.staging import stage
from mirrorproof.sources.cells import Replicas
from mirrorproof.sources.saved import SavedTable
from mirrorproof.sources.tables import save_table

# Keep this small: every task that partitions the inputs writes one file per step.
NUM_STEPS = 16


def verify_ranges(
    spark: SparkSession,
    replicas: Replicas,
    peer_id: str,
    ranges: KeyRanges,
    folder: str,
    scope: Scope = FULL_SCOPE,
    ranges_per_step: int | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Verify the pending key ranges and return the counters for all completed ranges.

    Counters are saved to ``<folder>/counters``. Each step processes a batch of adjacent ranges and
    commits atomically; the default batch size gives at most ``NUM_STEPS`` steps. ``max_steps``
    stops the run early, for example to fit a maintenance window. Resuming with different tables,
    ranges or scope raises an error.
    """
    range_stats = ranges.frame.selectExpr(
        "count(*)", "bit_xor(xxhash64(range_id, start_key))"
    )
    num_ranges, checksum = range_stats.first()
    batch_size = (
        max(math.ceil(num_ranges / NUM_STEPS), 1)
        if ranges_per_step is None
        else ranges_per_step
    )
    if batch_size < 1:
        raise ValueError("a step must take at least one range")
    run = VerificationRun(
        spark, replicas, peer_id, folder, scope, ranges=(num_ranges, checksum)
    )
    progress = SavedTable(spark, f"{folder}/progress")

    ranked_ranges = with_running_measures(
        stage(ranges.frame), (), ["start_key"], rank=cumulative_sum("1")
    )
    step_plan = ranked_ranges.selectExpr(
        "range_id", "start_key", f"(rank - 1) DIV {batch_size} AS step"
    )
    pending_ranges = (
        step_plan.join(progress.read(), "range_id", "left_anti")
        if progress.exists()
        else step_plan
    )
    pending_ranges = stage(pending_ranges).frame
    steps = sorted(
        row.step for row in pending_ranges.select("step").distinct().collect()
    )
    if steps[:max_steps]:
        grouped_by_step = step_plan.groupBy(col("step").alias("range_id"))
        step_ranges = KeyRanges(
            grouped_by_step.agg(
                *aliased_columns(start_key="min(start_key)", server="''")
            )
        )
        cells_with_step = (
            step_ranges.assign(run.cells)
            .withColumnRenamed("range_id", "step")
            .drop("server")
        )
        partitioned_cells = run.split(
            cells_with_step.where(col("step") >= steps[0]), f"by-{batch_size}-ranges"
        )
        for step in steps[:max_steps]:
            verdicts = ranges.assign(
                classify_rows(*get_step_cells(partitioned_cells, step), scope)
            )
            range_ids = pending_ranges.where(col("step") == step).select("range_id")
            range_counts = range_ids.join(
                count_verdicts(verdicts, ["range_id"]), "range_id", "left"
            )
            progress.append(range_counts.fillna(0))
    empty_counts = pending_ranges.limit(0).select(
        "range_id", *aliased_columns(**dict.fromkeys(COUNTERS, "0L"))
    )
    return save_table(
        progress.read() if progress.exists() else empty_counts, f"{folder}/counters"
    )


def verify_window(
    spark: SparkSession,
    replicas: Replicas,
    peer_id: str,
    families: Families,
    arrivals: DataFrame,
    folder: str,
    scope: Scope = FULL_SCOPE,
    steps: int = NUM_STEPS,
    max_steps: int | None = None,
) -> DataFrame | None:
    """Verify a scope while the peer is receiving writes; return None if stopped by ``max_steps``.

    Saves ``row_key, verdict, reason, in_flight`` for each mismatched row to
    ``<folder>/differences`` and returns that table. ``arrivals`` is the peer's edit log since its
    snapshot, covering the maximum replication lag. A row is in flight if it has missing or stale
    cells on the peer and the log has an equally recent or newer put for each. The log is read
    after the last step, so a resumed run sees edits that arrived in the meantime.

    Raises an error for an undeclared column family, or if resumed with a different peer or scope.
    """
    if steps < 1:
        raise ValueError("a run needs at least one step")
    families.require_declared(scope.families or ())
    run = VerificationRun(spark, replicas, peer_id, folder, scope, steps=steps)
    progress = SavedTable(spark, f"{folder}/progress")
    remaining_steps = range(len(progress.paths()), steps)
    if steps_to_run := remaining_steps[:max_steps]:
        cells_with_step = run.cells.withColumn(
            "step", pmod(xxhash64(*ROW_KEY_FIELDS), lit(steps))
        )
        partitioned_cells = run.split(cells_with_step, "by-key-hash")
        for step in steps_to_run:
            progress.append(
                _find_mismatches_and_pending_cells(
                    *get_step_cells(partitioned_cells, step), scope
                )
            )
    if steps_to_run != remaining_steps:
        return None

    step_results = progress.read()
    latest_puts = (
        arrivals.where(IS_PUT).groupBy(*COLUMN).agg(*aliased_columns(put_ts="max(ts)"))
    )
    pending_cells = step_results.where("verdict IS NULL").join(
        latest_puts, list(COLUMN), "left"
    )
    in_flight_flags = pending_cells.groupBy(*ROW_KEY_FIELDS).agg(
        *aliased_columns(in_flight="bool_and((put_ts >= source_ts) IS TRUE)")
    )
    mismatches = step_results.where("verdict IS NOT NULL").select(
        *ROW_KEY_FIELDS, "verdict", "reason"
    )
    return save_table(
        mismatches.join(in_flight_flags, "row_key", "left").fillna(False),
        f"{folder}/differences",
    )


def _find_mismatches_and_pending_cells(
    source: DataFrame, peer: DataFrame, scope: Scope
) -> DataFrame:
    """Return mismatched rows, plus cells missing or stale on the peer (with a null verdict)."""
    differences = stage(find_differences(source, peer, scope)).frame
    mismatches = explain_differences(source, peer, differences).where(
        "verdict <> 'GOOD'"
    )
    pending_cells = differences.where("peer_ts IS NULL OR peer_ts < source_ts").select(
        *COLUMN, "source_ts"
    )
    return mismatches.drop("on_peer").unionByName(
        pending_cells, allowMissingColumns=True
    )
