"""Load raw exports and regular tables into validated cell tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import CELL, ROW_KEY_FIELDS, VERSION_KEY_FIELDS
from mirrorproof.operators.conversion import CellMapping
from mirrorproof.operators.families import Families
from mirrorproof.operators.sides import union_with_side, union_cells_with_side
from mirrorproof.plans.joins import join_lookup
from mirrorproof.sources.cells import select_cell_columns
from mirrorproof.sources.tables import PendingTable, save_table

RETAINED_STATUSES = ("ACCEPTED", "CONFLICT", "UNDECLARED_FAMILY", "INCOMPLETE")
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in CELL)


def load_snapshots(
    exports: Mapping[str, DataFrame], families: Families, folder: str
) -> DataFrame:
    """Deduplicate each side's export by cell version and save it to ``<folder>/<side>/cells``.

    Records that a store would never return go to ``<folder>/quarantine`` with their ``side`` and
    ``status``: INCOMPLETE (a null field), UNDECLARED_FAMILY, or CONFLICT (the same version also
    has a greater value, which is accepted and flagged ``disputed``). Duplicates of an accepted
    record are dropped as REPEAT; ``exported_records`` is the input record count per version.

    Returns ``record_count`` and ``row_count`` by side and status.
    """
    raw_cells = union_cells_with_side(
        {side: select_cell_columns(df, side) for side, df in exports.items()}
    )
    status_sql = f"""CASE WHEN NOT ({IS_COMPLETE}) THEN 'INCOMPLETE'
                      WHEN declared IS NULL THEN 'UNDECLARED_FAMILY' END"""
    classified_cells = families.attach(raw_cells).select(
        "side", *CELL, *aliased_columns(status=status_sql)
    )
    valid_cells = classified_cells.where("status IS NULL")
    dedup_aggs = aliased_columns(
        value="max(value)",
        disputed="min(value) < max(value)",
        exported_records="count(*)",
    )

    def deduplicate_side(side: str) -> PendingTable:
        versions = (
            valid_cells.where(col("side") == side)
            .groupBy(*VERSION_KEY_FIELDS)
            .agg(*dedup_aggs)
        )
        return PendingTable(versions, f"{folder}/{side}/cells")

    pending_tables = {side: deduplicate_side(side) for side in exports}
    conflicts = union_with_side(
        {side: table.frame for side, table in pending_tables.items()}
    ).where("disputed")
    conflicts = conflicts.selectExpr("side", *VERSION_KEY_FIELDS, "value AS winner")
    rejected_cells = (
        join_lookup(classified_cells, conflicts, ["side", *VERSION_KEY_FIELDS], "left")
        .where("status IS NOT NULL OR value < winner")
        .selectExpr("side", *CELL, "coalesce(status, 'CONFLICT') AS status")
    )
    quarantine = save_table(rejected_cells, f"{folder}/quarantine")
    return _summarize_load(
        union_with_side(
            {side: table.publish() for side, table in pending_tables.items()}
        ),
        quarantine,
    )


def convert_table(records: DataFrame, mapping: CellMapping, folder: str) -> DataFrame:
    """Convert a regular table to cells, save them to ``<folder>/cells`` and return the saved table.

    Records missing a key or timestamp are saved to ``<folder>/quarantine``.
    """
    pending_cells = PendingTable(mapping.cells(records), f"{folder}/cells")
    save_table(mapping.rejected(records), f"{folder}/quarantine")
    return pending_cells.publish()


def _summarize_load(accepted: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count records and rows by side and status. Input records in neither table were duplicates."""
    records = accepted.selectExpr(
        "side",
        *ROW_KEY_FIELDS,
        "'ACCEPTED' AS status",
        "exported_records - 1 AS repeats",
    ).union(
        quarantine.selectExpr(
            "side", *ROW_KEY_FIELDS, "status", "-int(status = 'CONFLICT')"
        )
    )
    count_exprs = {
        status: f"count_if(status = '{status}')" for status in RETAINED_STATUSES
    }
    count_exprs["REPEAT"] = "sum(repeats)"
    return (
        records.groupBy("side", *ROW_KEY_FIELDS)
        .agg(*aliased_columns(**count_exprs))
        .unpivot(["side", *ROW_KEY_FIELDS], list(count_exprs), "status", "records")
        .where("records > 0")
        .groupBy("side", "status")
        .agg(*aliased_columns(record_count="sum(records)", row_count="count(row_key)"))
    )
