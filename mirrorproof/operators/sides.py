"""Align replicas of a table for comparison.

Replicas are unioned and aggregated rather than joined. This needs one shuffle for any number of
replicas, allows map-side aggregation, and distributes wide rows across the cluster.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.keys import fingerprint
from mirrorproof.model import CELL, COLUMN, ROW_KEY_FIELDS
from mirrorproof.operators.scans import LATEST_CELL_EXPR
from mirrorproof.sources.cells import require_same_schema


def union_with_side(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that share a schema, tagging each record with the name of its ``side``."""
    require_same_schema(sides)
    tagged_dfs = (df.withColumn("side", lit(name)) for name, df in sides.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def union_cells_with_side(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Union the cells of all replicas, adding ``side`` and dropping any other columns."""
    # Reassigning the column names strips their table qualifier. Without this, Spark cannot tell that
    # a union of identically bucketed replicas preserves the bucketing, and adds a shuffle.
    return union_with_side(
        {name: df.selectExpr(*CELL).toDF(*CELL) for name, df in sides.items()}
    )


def pivot_by_side(
    keys: Sequence[str], agg_expr: str, *overall_aggs: Column, **sides: DataFrame
) -> DataFrame:
    """Group by ``keys`` and return one column per side with ``agg_expr`` applied to its cells.

    ``overall_aggs`` are computed over the cells of all sides.
    """
    side_aggs = {name: f"{agg_expr} FILTER (WHERE side = '{name}')" for name in sides}
    return (
        union_cells_with_side(sides)
        .groupBy(*keys)
        .agg(*aliased_columns(**side_aggs), *overall_aggs)
    )


def pair_columns(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return each column's latest ``(ts, value)`` as ``source`` and ``peer``; null where absent."""
    return pivot_by_side(COLUMN, LATEST_CELL_EXPR, source=source, peer=peer)


def pair_fingerprints(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Pair columns like ``pair_columns``, replacing values with fingerprints and adding ``tied``.

    A tied column has the same latest timestamp on both sides, and multiple values at that timestamp
    on at least one. Fingerprints do not preserve ordering, so they cannot identify the greatest
    value or determine whether a tied column differs.
    """
    sides = {"source": source, "peer": peer}

    def build_side_aggs(prefix: str, agg_expr: str) -> list[Column]:
        return aliased_columns(
            **{prefix + s: f"{agg_expr} FILTER (WHERE side = '{s}')" for s in sides}
        )

    has_multiple_values = " OR ".join(
        f"{side}.value <> least_{side}.value" for side in sides
    )
    return (
        union_cells_with_side(sides)
        .withColumn("value", fingerprint("value"))
        .groupBy(*COLUMN)
        .agg(
            *build_side_aggs("", LATEST_CELL_EXPR),
            *build_side_aggs("least_", "min(struct(~ts, value))"),
        )
        .selectExpr(
            *COLUMN,
            *sides,
            f"source.ts <=> peer.ts AND ({has_multiple_values}) AS tied",
        )
    )


def compare_key_presence(
    source: DataFrame, peer: DataFrame, keys: Sequence[str] = ROW_KEY_FIELDS
) -> DataFrame:
    """Return the distinct ``keys`` with ``on_source`` and ``on_peer`` flags. Reads only key columns."""
    counts = pivot_by_side(keys, "count(*)", source=source, peer=peer)
    return counts.selectExpr(*keys, "source > 0 AS on_source", "peer > 0 AS on_peer")


def compare_row_images(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return each row in either replica with ``on_source``, ``on_peer`` and ``identical`` flags."""
    return (
        pair_columns(source, peer)
        .groupBy(*ROW_KEY_FIELDS)
        .agg(
            *aliased_columns(
                on_source="bool_or(source IS NOT NULL)",
                on_peer="bool_or(peer IS NOT NULL)",
                identical="bool_and(source <=> peer)",
            )
        )
    )


def lagging_columns(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return source columns that are stale or missing on the peer; ``peer_ts`` is null if missing."""
    return (
        pivot_by_side(COLUMN, "max(ts)", source_ts=source, peer_ts=peer)
        .where("peer_ts IS NULL OR peer_ts < source_ts")
        .drop("source_ts")
    )
