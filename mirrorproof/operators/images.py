"""Row images: the latest cells of a row with their positions.

An image is stored as one record per cell. It is never collected into an array, so rows can be
arbitrarily wide.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, when

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.keys import fingerprint
from mirrorproof.model import COLUMN_NAME_FIELDS, ROW_KEY_FIELDS
from mirrorproof.operators.scans import newest_cells
from mirrorproof.operators.sides import pair_columns, compare_key_presence
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.running import group_sum, with_running_measures, cumulative_sum
from mirrorproof.plans.staging import stage

ROW_IMAGE_FIELDS = ("row_key", "pos", "family", "qualifier", "ts", "value")


def assemble_rows(cells: DataFrame) -> DataFrame:
    """Build each row's image: its latest cells, their 0-based ``pos`` and its ``cell_count``."""
    return _with_positions(newest_cells(cells)).select(*ROW_IMAGE_FIELDS, "cell_count")


def fingerprint_rows(cells: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build a comparison-only image per row and ``within`` group, with long values hashed."""
    latest_cells = newest_cells(cells, within).withColumn("value", fingerprint("value"))
    return _with_positions(latest_cells, within)


def lookup_rows(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return the peer's image of each source row. A missing row yields one record at ``pos`` -1."""
    # Few keys exist on only one side, so anti-join on those instead of joining on all shared keys.
    unmatched_keys = stage(
        compare_key_presence(source, peer).where("on_source <> on_peer")
    )
    matched_cells = join_lookup(
        peer, unmatched_keys.where("on_peer"), ROW_KEY_FIELDS, "left_anti"
    )
    missing_rows = unmatched_keys.frame.where("on_source").selectExpr(
        "row_key", "-1L AS pos"
    )
    return (
        assemble_rows(matched_cells)
        .select(*ROW_IMAGE_FIELDS)
        .unionByName(missing_rows, allowMissingColumns=True)
    )


def align_cells(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Pair each row's source and peer cells by position, up to the length of the shorter image."""
    cell_exprs = {
        side: when(
            expr(f"{side} IS NOT NULL"),
            struct(
                *COLUMN_NAME_FIELDS,
                f"{side}.ts",
                fingerprint(f"{side}.value").alias("value"),
            ),
        )
        for side in ("source", "peer")
    }
    running_counts = {
        f"{side}_nth": cumulative_sum(f"int({side} IS NOT NULL)") for side in cell_exprs
    }
    # Most columns have the same position on both sides and are emitted as a single record.
    same_position_sql = "source_nth = peer_nth"
    return (
        with_running_measures(
            pair_columns(source, peer).withColumns(cell_exprs),
            ROW_KEY_FIELDS,
            COLUMN_NAME_FIELDS,
            **running_counts,
        )
        .selectExpr(
            "row_key",
            f"""stack(2, source_nth - 1, source, if({same_position_sql}, peer, NULL),
                         peer_nth - 1, NULL, if({same_position_sql}, NULL, peer)) AS (pos, s, p)""",
        )
        .where("s IS NOT NULL OR p IS NOT NULL")
        .groupBy(*ROW_KEY_FIELDS, "pos")
        .agg(*aliased_columns(s="max(s)", p="max(p)"))
        .where("s IS NOT NULL AND p IS NOT NULL")
        .selectExpr(
            "row_key",
            "pos",
            "s.family AS source_family",
            "s.qualifier AS source_qualifier",
            "s.ts AS source_ts",
            "p.family AS peer_family",
            "p.qualifier AS peer_qualifier",
            "p.ts AS peer_ts",
            "s.family = p.family AND s.qualifier = p.qualifier AS same_column",
            "s.value = p.value AS same_value",
        )
    )


def _with_positions(latest_cells: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    numbered_cells = with_running_measures(
        latest_cells,
        [*within, *ROW_KEY_FIELDS],
        COLUMN_NAME_FIELDS,
        nth=cumulative_sum("1"),
        cell_count=group_sum("1"),
    )
    return numbered_cells.selectExpr(
        *latest_cells.columns, "nth - 1 AS pos", "cell_count"
    )
