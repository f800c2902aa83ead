"""Core verification logic: assign a verdict to every source row.

GOOD     The peer's row image is identical.
BAD      Both row images have the same column at some position, and the peer's cell is older.
UPDATED  Any other difference, including a row missing from the peer or a corrupted value.

Positions are never computed explicitly. A column has the same position in both images if and only
if it is preceded by equal numbers of source-only and peer-only columns, so the differing columns
determine the verdict. After one shuffle by column, the cost is proportional to the differences.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import (
    COLUMN,
    COLUMN_NAME_FIELDS,
    COUNTERS,
    ROW_KEY_FIELDS,
    VERDICTS,
)
from mirrorproof.operators.scope import FULL_SCOPE, Scope
from mirrorproof.operators.sides import (
    pair_columns,
    pair_fingerprints,
    compare_key_presence,
)
from mirrorproof.plans.joins import filter_by_keys
from mirrorproof.plans.running import with_running_measures, cumulative_sum
from mirrorproof.plans.staging import stage

DIGEST_CONF_KEY = "spark.mirrorproof.digestValues"

TIMESTAMP_EXPRS = ("source.ts AS source_ts", "peer.ts AS peer_ts")

# The row images match up to the first differing column, so that column is also at the first
# differing position.
REASON_EXPR = """
    CASE WHEN verdict = 'GOOD' THEN 'NONE'
         WHEN NOT on_peer THEN 'MISSING_ROW'
         WHEN surplus_columns <> 0 THEN 'CELL_COUNT'
         WHEN first_difference.source_ts = first_difference.peer_ts THEN 'VALUE'
         WHEN first_difference.source_ts <> first_difference.peer_ts THEN 'TIMESTAMP'
         ELSE 'COLUMN' END"""


def filter_differing_columns(paired: DataFrame) -> DataFrame:
    """Return paired columns whose cells differ, replacing the cells with ``source_ts`` and ``peer_ts``."""
    return paired.where("NOT source <=> peer").selectExpr(
        "* EXCEPT (source, peer)", *TIMESTAMP_EXPRS
    )


def compare_columns(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return the columns that differ between two replicas; see ``filter_differing_columns``.

    When ``DIGEST_CONF_KEY`` is enabled, only fingerprints are shuffled, which helps with large values.
    Fingerprints cannot break timestamp ties, so a second scan fetches values for tied columns only.
    """
    if source.sparkSession.conf.get(DIGEST_CONF_KEY, "false").lower() != "true":
        return filter_differing_columns(pair_columns(source, peer))
    candidates = stage(
        pair_fingerprints(source, peer).where("tied OR NOT source <=> peer")
    ).frame
    confirmed_differences = filter_differing_columns(
        candidates.where("NOT tied").drop("tied")
    )
    if not (tied_keys := stage(candidates.where("tied").select(*COLUMN))).rows:
        return confirmed_differences
    tied_pairs = pair_columns(
        filter_by_keys(source, tied_keys), filter_by_keys(peer, tied_keys)
    )
    return confirmed_differences.unionByName(filter_differing_columns(tied_pairs))


def find_differences(
    source: DataFrame, peer: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the columns that differ between the source's cells in ``scope`` and the peer's full rows.

    Only the peer's in-scope rows are shuffled. An out-of-scope family only shifts positions, so it
    is aggregated to one record per row, with its column count in ``stands_for``.
    """
    if scope == FULL_SCOPE:
        return compare_columns(source, peer)
    source = scope.apply(source)
    peer = filter_by_keys(peer, source.select(*ROW_KEY_FIELDS).distinct())
    if scope.families is None:
        return compare_columns(source, peer)
    family_in_scope = col("family").isin(*scope.families)
    differences = compare_columns(source, peer.where(family_in_scope))
    out_of_scope = (
        peer.where(~family_in_scope)
        .groupBy(*ROW_KEY_FIELDS, "family")
        .agg(
            *aliased_columns(peer_ts="max(ts)", stands_for="count(DISTINCT qualifier)")
        )
        .withColumn("qualifier", lit("").cast(peer.schema["qualifier"].dataType))
    )
    return differences.withColumn("stands_for", lit(1)).unionByName(
        out_of_scope, allowMissingColumns=True
    )


def summarize_row_differences(
    differences: DataFrame, group_keys: Sequence[str] = ROW_KEY_FIELDS
) -> DataFrame:
    """Aggregate the differing columns of each mismatched row.

    ``group_keys`` identifies one comparison; add a key to compare parts of a row separately.

    verdict           BAD or UPDATED
    backward_verdict  the verdict with source and peer swapped
    first_difference  the first column that differs, with both timestamps
    first_stale       the first column that makes the row BAD, with both timestamps
    surplus_columns   the source's column count minus the peer's
    lagging_columns   the number of columns that are older on the peer, regardless of position
    max_lag_ms        the maximum lag among those columns
    """
    order_by = [name for name in COLUMN_NAME_FIELDS if name not in group_keys]
    column_count = "stands_for" if "stands_for" in differences.columns else "1"
    count_delta = f"(int(peer_ts IS NULL) - int(source_ts IS NULL)) * {column_count}"
    first_column_expr = "min(struct(family, qualifier, source_ts, peer_ts))"
    peer_is_stale = "shift = 0 AND source_ts > peer_ts"
    peer_is_ahead = "shift = 0 AND source_ts < peer_ts"
    return (
        with_running_measures(
            stage(differences), group_keys, order_by, shift=cumulative_sum(count_delta)
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                verdict=f"if(bool_or({peer_is_stale}), 'BAD', 'UPDATED')",
                backward_verdict=f"if(bool_or({peer_is_ahead}), 'BAD', 'UPDATED')",
                first_difference=first_column_expr,
                first_stale=f"{first_column_expr} FILTER (WHERE {peer_is_stale})",
                surplus_columns=f"sum({count_delta})",
                lagging_columns="count_if(source_ts > peer_ts)",
                max_lag_ms="max(if(source_ts > peer_ts, source_ts - peer_ts, NULL))",
            )
        )
    )


def with_verdicts(
    rows: DataFrame, differences: DataFrame, group_keys: Sequence[str] = ROW_KEY_FIELDS
) -> DataFrame:
    """Add verdicts and difference summaries to distinct ``rows``. A row without differences is GOOD."""
    joined = rows.join(
        summarize_row_differences(differences, group_keys), list(group_keys), "left"
    )
    return joined.withColumn("verdict", expr("coalesce(verdict, 'GOOD')"))


def classify_rows(
    source: DataFrame, peer: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return ``row_key, verdict, last_ts`` for every source row with a cell in ``scope``.

    The scope filters only the source, so an identical row is UPDATED when some of its latest
    cells are out of scope. Apply the scope to both inputs for a like-for-like comparison.
    """
    rows = (
        scope.apply(source)
        .groupBy(*ROW_KEY_FIELDS)
        .agg(*aliased_columns(last_ts="max(ts)"))
    )
    classified = with_verdicts(rows, find_differences(source, peer, scope))
    return classified.select("row_key", "verdict", "last_ts")


def explain_rows(
    source: DataFrame, peer: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return ``row_key, verdict, reason, on_peer`` for every source row with a cell in ``scope``.

    The reason is NONE, MISSING_ROW, CELL_COUNT, or the type of mismatch at the first differing
    position: COLUMN, TIMESTAMP or VALUE.
    """
    return explain_differences(
        scope.apply(source), peer, find_differences(source, peer, scope)
    )


def explain_differences(
    source: DataFrame, peer: DataFrame, differences: DataFrame
) -> DataFrame:
    """Return the ``explain_rows`` result for an already scoped source and precomputed differences."""
    classified = with_verdicts(
        compare_key_presence(source, peer).where("on_source"), differences
    )
    return classified.selectExpr(
        "row_key", "verdict", f"{REASON_EXPR} AS reason", "on_peer"
    )


def verdict_count_aggs() -> list[Column]:
    """Build the ``good_rows, bad_rows, updated_rows`` aggregates over a ``verdict`` column."""
    return aliased_columns(
        **{name: f"count_if(verdict = '{v}')" for name, v in zip(COUNTERS, VERDICTS)}
    )


def count_verdicts(verdicts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count GOOD, BAD and UPDATED rows, overall or grouped by the ``by`` columns."""
    return verdicts.groupBy(*by).agg(*verdict_count_aggs())
