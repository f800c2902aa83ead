"""Row-level listings for the verification counters, with diagnostic details for each row."""

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import COLUMN, ROW_KEY_FIELDS
from mirrorproof.operators.scans import newest_cells
from mirrorproof.operators.sides import (
    compare_key_presence,
    compare_row_images,
    union_cells_with_side,
)
from mirrorproof.operators.verdicts import (
    explain_rows,
    find_differences,
    summarize_row_differences,
)
from mirrorproof.plans.joins import join_lookup, filter_by_keys


def good_rows(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return the keys of rows whose source and peer images are identical."""
    return compare_row_images(source, peer).where("identical").select(*ROW_KEY_FIELDS)


def bad_rows(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return each BAD row with its first stale cell: ``pos``, the column and both timestamps."""
    bad_row_summaries = summarize_row_differences(find_differences(source, peer)).where(
        "verdict = 'BAD'"
    )
    columns = join_lookup(
        source.select(*COLUMN),
        bad_row_summaries.select(*ROW_KEY_FIELDS, "first_stale"),
        ROW_KEY_FIELDS,
    )
    return (
        columns.where(
            "(family, qualifier) <= (first_stale.family, first_stale.qualifier)"
        )
        .groupBy(*ROW_KEY_FIELDS, "first_stale")
        .agg(*aliased_columns(pos="count(DISTINCT family, qualifier) - 1"))
        .select(*ROW_KEY_FIELDS, "pos", "first_stale.*")
    )


def updated_rows(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return each UPDATED row, with ``on_peer`` false if the row is missing from the peer."""
    return (
        explain_rows(source, peer)
        .where("verdict = 'UPDATED'")
        .select(*ROW_KEY_FIELDS, "on_peer")
    )


def mismatch_reasons(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return ``row_key, verdict, reason`` for every source row that is not GOOD."""
    return explain_rows(source, peer).where("verdict <> 'GOOD'").drop("on_peer")


def get_updated_row_images(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return the latest cells on each ``side`` for UPDATED rows that exist on the peer."""
    keys = updated_rows(source, peer).where("on_peer").select(*ROW_KEY_FIELDS)
    cells = filter_by_keys(
        union_cells_with_side({"source": source, "peer": peer}), keys
    )
    images = newest_cells(cells, within=["side"])
    return images.select("row_key", "side", "family", "qualifier", "ts", "value")


def find_hidden_stale_rows(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Find stale rows classified as UPDATED because an added or missing column shifts positions."""
    return (
        summarize_row_differences(find_differences(source, peer))
        .where("verdict = 'UPDATED' AND lagging_columns > 0")
        .select(*ROW_KEY_FIELDS, "lagging_columns", "max_lag_ms")
    )


def missing_rows(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return the source row keys that are missing from the peer. Reads only the keys."""
    return (
        compare_key_presence(source, peer).where("NOT on_peer").select(*ROW_KEY_FIELDS)
    )


def find_peer_only_rows(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Find rows that exist only on the peer, with their column count and timestamp range."""
    return (
        filter_by_keys(peer.drop("value"), missing_rows(peer, source))
        .groupBy(*ROW_KEY_FIELDS)
        .agg(
            *aliased_columns(
                column_count="count(DISTINCT family, qualifier)",
                first_ts="min(ts)",
                last_ts="max(ts)",
            )
        )
    )


def find_possibly_deleted_rows(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Find peer rows with fewer columns than on the source, and return both column counts."""
    return (
        compare_key_presence(source, peer, COLUMN)
        .groupBy(*ROW_KEY_FIELDS)
        .agg(
            *aliased_columns(
                source_columns="count_if(on_source)", peer_columns="count_if(on_peer)"
            )
        )
        .where("source_columns > peer_columns AND peer_columns > 0")
    )
