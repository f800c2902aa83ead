"""Maintenance jobs that synchronize a replica through log replay, repair or rollback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mirrorproof.model import ROW_KEY_FIELDS
from mirrorproof.operators.edits import (
    get_rejected_edits,
    replay_edits,
    find_convergence_times,
)
from mirrorproof.operators.families import Families
from mirrorproof.operators.repairs import (
    apply_repairs,
    apply_rollback,
    plan_repairs,
    plan_rollback,
)
from mirrorproof.plans.staging import stage
from mirrorproof.sources.tables import save_table


class RepairError(RuntimeError):
    """Raised when a repaired copy still needs writes, e.g. because an input changed mid-repair."""


def merge_edits(peer: DataFrame, edits: DataFrame, folder: str) -> DataFrame:
    """Replay an edit log onto a snapshot, save the result to ``<folder>/cells`` and return it.

    Edits that cannot be replayed are saved to ``<folder>/rejected``.
    """
    save_table(get_rejected_edits(edits), f"{folder}/rejected")
    return save_table(replay_edits(peer, edits), f"{folder}/cells")


def repair_copy(
    source: DataFrame, peer: DataFrame, families: Families, folder: str
) -> DataFrame:
    """Save the writes needed to repair the peer to ``<folder>/writes`` and return them.

    The writes are validated on a copy of the peer, ``<folder>/cells``, which must need no further
    writes once they are applied.
    """
    writes = save_table(plan_repairs(source, peer, families), f"{folder}/writes")
    repaired = save_table(apply_repairs(peer, writes), f"{folder}/cells")
    if remaining_count := plan_repairs(source, repaired, families).count():
        raise RepairError(
            f"the repaired copy in {folder} still needs {remaining_count} writes"
        )
    return writes


def roll_back(
    source: DataFrame,
    peer: DataFrame,
    edits: DataFrame,
    families: Families,
    folder: str,
) -> DataFrame:
    """Save the writes the source needs for failback to ``<folder>/writes`` and return them.

    The writes are validated on a copy of the source, ``<folder>/cells``, which must need no further
    writes once they are applied.
    """
    writes = save_table(
        plan_rollback(source, peer, edits, families), f"{folder}/writes"
    )
    restored = save_table(apply_rollback(source, writes), f"{folder}/cells")
    if remaining_count := plan_rollback(restored, peer, edits, families).count():
        raise RepairError(
            f"the restored copy in {folder} still needs {remaining_count} writes"
        )
    return writes


def recheck_rows(
    source: DataFrame,
    peer: DataFrame,
    edits: DataFrame,
    check_times_ms: Sequence[int],
    folder: str,
) -> DataFrame:
    """Find the check at which each mismatched row converges.

    Rows that never converge are persistent mismatches; their keys go to ``<folder>/unsettled``.
    """
    convergence_times = stage(
        find_convergence_times(source, peer, edits, check_times_ms)
    ).frame
    unresolved_keys = convergence_times.where("settled_check IS NULL").select(
        *ROW_KEY_FIELDS
    )
    save_table(unresolved_keys, f"{folder}/unsettled")
    return convergence_times
