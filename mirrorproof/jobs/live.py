"""Verify tables under concurrent writes.

Two live tables cannot be read at the same point in time, so the initial comparison also reports
in-flight writes. Mismatched columns are therefore rechecked after a delay, and only persistent
mismatches are counted.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import COLUMN, ROW_KEY_FIELDS
from mirrorproof.operators.scans import newest_cells
from mirrorproof.operators.scope import FULL_SCOPE, Scope
from mirrorproof.operators.sides import pair_columns
from mirrorproof.operators.verdicts import (
    REASON_EXPR,
    filter_differing_columns,
    with_verdicts,
)
from mirrorproof.plans.joins import join_lookup, filter_by_keys
from mirrorproof.plans.staging import Staged, stage
from mirrorproof.sources.cells import Replicas


def verify_live(
    spark: SparkSession,
    replicas: Replicas,
    peer_id: str,
    scope: Scope = FULL_SCOPE,
    rechecks: int = 2,
    pause_seconds: float = 60,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Return ``row_key, verdict, reason, in_flight`` per in-scope source row in the initial scan.

    ``in_flight`` flags a GOOD row that initially mismatched. Set ``pause_seconds`` above the
    typical replication lag. As in other jobs, the scope filters only the source.
    """
    # Derive rows and mismatches from a single scan, since a second scan could see newer writes.
    source, peer = replicas.open(spark, peer_id)
    if scope != FULL_SCOPE:
        source = stage(scope.apply(source)).frame
        peer = filter_by_keys(peer, source.select(*ROW_KEY_FIELDS).distinct())
    initial_scan = stage(
        pair_columns(source, peer).select(
            *ROW_KEY_FIELDS,
            *aliased_columns(
                on_source="source IS NOT NULL",
                on_peer="peer IS NOT NULL",
                difference="if(source <=> peer, NULL, struct(family, qualifier, source, peer))",
            ),
        )
    ).frame
    row_aggs = aliased_columns(
        source_columns="count_if(on_source)",
        on_peer="bool_or(on_peer)",
        differed="count(difference) > 0",
    )
    source_rows = (
        initial_scan.groupBy(*ROW_KEY_FIELDS).agg(*row_aggs).where("source_columns > 0")
    )
    mismatches = stage(
        initial_scan.where("difference IS NOT NULL").select(
            *ROW_KEY_FIELDS, "difference.*"
        )
    )
    for _ in range(rechecks):
        if not mismatches.rows:
            break
        sleep(pause_seconds)
        source, peer = replicas.open(spark, peer_id)
        mismatches = stage(
            _recheck_mismatches(mismatches, scope.apply(source), peer), as_table=True
        )
    return (
        with_verdicts(source_rows, filter_differing_columns(mismatches.frame))
        .withColumn("on_peer", expr("on_peer OR surplus_columns < source_columns"))
        .select(
            *ROW_KEY_FIELDS,
            "verdict",
            *aliased_columns(
                reason=REASON_EXPR, in_flight="differed AND verdict = 'GOOD'"
            ),
        )
    )


def _recheck_mismatches(
    mismatches: Staged, source: DataFrame, peer: DataFrame
) -> DataFrame:
    """Return the unresolved column mismatches, each with the peer's current cell.

    A mismatch is resolved if both sides have deleted the column, or if the peer has the source
    version from the initial scan or any later one, so even continuously updated columns can
    resolve. The source may expose only its latest version, so a peer timestamp between the
    source's initial and current timestamps also counts as a later version.
    """
    current_peer = newest_cells(filter_by_keys(peer, mismatches.select(*COLUMN)))
    still_mismatched = stage(
        mismatches.frame.drop("peer")
        .join(
            current_peer.selectExpr(*COLUMN, "struct(ts, value) AS peer"),
            list(COLUMN),
            "left",
        )
        .where("NOT source <=> peer")
    )
    current_source = (
        join_lookup(source, still_mismatched, COLUMN)
        .groupBy(*COLUMN)
        .agg(
            *aliased_columns(
                holds_peer_cell="bool_or(peer <=> struct(ts, value))", now_ts="max(ts)"
            )
        )
    )
    has_later_version = "holds_peer_cell AND (source IS NULL OR peer > source)"
    has_intermediate_version = "source.ts < peer.ts AND peer.ts < now_ts"
    deleted_on_both = "holds_peer_cell IS NULL AND peer IS NULL"
    return (
        still_mismatched.frame.join(current_source, list(COLUMN), "left")
        .where(
            f"({has_later_version} OR {has_intermediate_version} OR {deleted_on_both}) IS NOT TRUE"
        )
        .drop("holds_peer_cell", "now_ts")
    )
