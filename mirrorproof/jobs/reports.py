"""Saved verification reports with one record per source row."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import ROW_KEY_FIELDS
from mirrorproof.operators.edits import (
    cells_as_states,
    edits_as_states,
    merge_states,
    get_visible_columns,
)
from mirrorproof.operators.scope import FULL_SCOPE, Scope
from mirrorproof.operators.verdicts import (
    classify_rows,
    filter_differing_columns,
    explain_rows,
    with_verdicts,
)
from mirrorproof.plans.joins import filter_by_keys
from mirrorproof.plans.staging import stage
from mirrorproof.sources.saved import KeyedTable
from mirrorproof.sources.tables import save_table

CHANGE_TYPE_SQL = """
    CASE WHEN old_verdict IS NULL THEN 'NEW'
         WHEN verdict IS NULL THEN 'GONE'
         WHEN verdict = 'GOOD' THEN 'HEALED'
         WHEN old_verdict = 'GOOD' THEN 'BROKE'
         WHEN old_verdict = verdict AND old_reason = reason THEN 'SAME'
         ELSE 'CHANGED' END"""


def write_report(
    source: DataFrame, peer: DataFrame, folder: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Save ``row_key, verdict, reason`` to ``<folder>/report``, partitioned by verdict.

    Returns ``row_count`` by verdict and reason, computed from the saved report.
    """
    verdicts = explain_rows(source, peer, scope).drop("on_peer")
    report = save_table(verdicts, f"{folder}/report", partition_by=["verdict"])
    return report.groupBy("verdict", "reason").agg(
        *aliased_columns(row_count="count(*)")
    )


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete report that ``write_report`` saved to ``folder``."""
    return spark.read.parquet(f"{folder}/report")


def compare_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return rows that mismatch in either report, with both results and a ``change`` type.

    The type is HEALED (now matches), BROKE (no longer matches), SAME (unchanged mismatch), CHANGED
    (different verdict or reason), NEW (only in the new report) or GONE (only in the old report).
    """
    return (
        old_report.selectExpr(
            *ROW_KEY_FIELDS, "verdict AS old_verdict", "reason AS old_reason"
        )
        .join(
            new_report.select(*ROW_KEY_FIELDS, "verdict", "reason"),
            list(ROW_KEY_FIELDS),
            "full",
        )
        .where("old_verdict <> 'GOOD' OR verdict <> 'GOOD'")
        .selectExpr("*", f"{CHANGE_TYPE_SQL} AS change")
    )


class IncrementalReport:
    """A report in ``<folder>/verdicts`` that is updated incrementally from the peer's edit log.

    Each row stores its ``old_verdict`` against the snapshot, its current ``verdict``, and
    whether it was ever ``rechecked``.
    """

    def __init__(self, source: DataFrame, peer: DataFrame, folder: str):
        self.source = source
        self.peer = peer
        self.table = KeyedTable(
            source.sparkSession, f"{folder}/verdicts", ROW_KEY_FIELDS
        )

    def refresh(self, edits: DataFrame) -> DataFrame:
        """Recheck the edited rows, upsert their verdicts and return the updated report.

        ``edits`` must be the entire log since the snapshot. The first call starts by saving a
        full report.
        """
        if not self.table.exists():
            initial_verdicts = classify_rows(self.source, self.peer)
            self.table.replace(
                initial_verdicts.selectExpr(
                    *ROW_KEY_FIELDS,
                    "verdict AS old_verdict",
                    "verdict",
                    "false AS rechecked",
                )
            )
        edited_keys = stage(edits.select(*ROW_KEY_FIELDS).distinct())
        snapshot_states = filter_by_keys(
            cells_as_states(self.source, self.peer), edited_keys
        )
        paired_columns = get_visible_columns(
            merge_states(snapshot_states.unionByName(edits_as_states(edits)))
        )
        old_verdicts = self.table.read(keys=edited_keys).select(
            *ROW_KEY_FIELDS, "old_verdict"
        )
        new_verdicts = with_verdicts(
            old_verdicts, filter_differing_columns(paired_columns)
        )
        self.table.upsert(
            new_verdicts.selectExpr(
                *ROW_KEY_FIELDS, "old_verdict", "verdict", "true AS rechecked"
            )
        )
        return self.table.read()
