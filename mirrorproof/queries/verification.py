"""Full-table and scoped verification queries, with breakdowns by various dimensions."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.jobs import reports
from mirrorproof.jobs.live import verify_live
from mirrorproof.jobs.resumable import verify_ranges, verify_window
from mirrorproof.jobs.verification import verify_spans, verify_table
from mirrorproof.model import HOUR_MS
from mirrorproof.operators import breakdowns, cutover
from mirrorproof.operators.families import Families
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.requests import verify_requests
from mirrorproof.operators.scope import FULL_SCOPE, Scope
from mirrorproof.operators.verdicts import classify_rows, count_verdicts
from mirrorproof.plans.staging import new_run_path
from mirrorproof.queries import sql_parts as sql
from mirrorproof.queries.migration import (
    AUDIT_SCOPE,
    EXPORT_MS,
    IN_FLIGHT_UNTIL_MS,
    LAST_FULL_RUN_MS,
    LAST_MIDNIGHTS_MS,
    LIVE_WINDOW_END_MS,
    RECHECKED_SPANS,
)
from mirrorproof.sources.exports import MAIN_PEER, Exports


def verify_summary(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Compare the full source table with the peer and count GOOD, BAD and UPDATED rows."""
    replicas = Exports(spark, folder).replicas
    return verify_table(
        spark, replicas, MAIN_PEER, out or new_run_path(spark, "verify")
    )


VERIFY_SUMMARY_SQL = f"SELECT {sql.VERDICT_COUNTS} FROM {sql.verdicts()}"


def verify_scoped(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Count verdicts for the source's audited week and families against the unfiltered peer."""
    replicas = Exports(spark, folder).replicas
    out = out or new_run_path(spark, "verify")
    return verify_table(spark, replicas, MAIN_PEER, out, AUDIT_SCOPE)


VERIFY_SCOPED_SQL = f"""
    SELECT {sql.VERDICT_COUNTS} FROM {sql.verdicts(sql.filter_where("source_cells", sql.IN_AUDIT_SCOPE))}"""


def verify_symmetric_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Count verdicts with the audit scope applied to both sides, so identical rows are GOOD."""
    exports = Exports(spark, folder)
    source_df = AUDIT_SCOPE.apply(exports.source)
    peer_df = AUDIT_SCOPE.apply(exports.peer)
    return count_verdicts(classify_rows(source_df, peer_df))


VERIFY_SYMMETRIC_SCOPE_SQL = f"""
    WITH source AS {sql.filter_where("source_cells", sql.IN_AUDIT_SCOPE)},
         peer AS {sql.filter_where("peer_cells", sql.IN_AUDIT_SCOPE)}
    SELECT {sql.VERDICT_COUNTS} FROM {sql.verdicts("source", "peer")}"""


def verify_since(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict and latest timestamp of rows written since the last full verification."""
    exports = Exports(spark, folder)
    return classify_rows(exports.source, exports.peer, Scope.of(LAST_FULL_RUN_MS))


VERIFY_SINCE_SQL = f"""
    SELECT row_key, verdict, last_ts
    FROM {sql.verdicts(sql.filter_where("source_cells", f"ts >= {LAST_FULL_RUN_MS}"))}"""


def write_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save every row's verdict and reason, and return the totals of the saved report."""
    exports = Exports(spark, folder)
    return reports.write_report(
        exports.source, exports.peer, out or new_run_path(spark, "report")
    )


WRITE_REPORT_SQL = f"""
    SELECT verdict, reason, count(*) AS row_count FROM {sql.verdicts()} GROUP BY ALL"""


def verify_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each verification request, with verdict counts for the valid ones."""
    exports = Exports(spark, folder)
    requests_df = exports.read("verify_requests")
    return verify_requests(
        requests_df, exports.source, exports.peers, Families(exports.families)
    )


VERIFY_REQUEST_BATCH_SQL = f"""
    WITH asked AS (
        SELECT request_id, peer_id, nullif(start_ms, 0) AS low,
            CASE WHEN start_ms <> 0 THEN nullif(end_ms, 0) END AS high,
            string_split(nullif(rtrim(families, ','), ''), ',') AS names
        FROM verify_requests),
    checked AS (
        SELECT *, CASE WHEN peer_id IS NULL OR peer_id NOT IN ('1', '2') THEN 'UNKNOWN_PEER'
                       WHEN high < low THEN 'BAD_RANGE'
                       WHEN EXISTS (FROM unnest(names) AS listed(family)
                           ANTI JOIN column_families USING (family)) THEN 'UNKNOWN_FAMILY'
                       ELSE 'OK' END AS status
        FROM asked),
    source AS (
        SELECT request_id, peer_id, c.* FROM checked JOIN source_cells c
            ON status = 'OK' AND (low IS NULL OR ts >= low) AND (high IS NULL OR ts < high)
                AND (names IS NULL OR list_contains(names, family))),
    peers AS (SELECT '1' AS peer_id, * FROM peer_cells UNION ALL SELECT '2', * FROM standby_cells),
    counted AS (
        SELECT request_id, {sql.VERDICT_COUNTS}
        FROM checked
        LEFT JOIN {sql.verdicts("source", "peers", ["request_id", "peer_id"], ["peer_id"])}
            USING (request_id)
        WHERE status = 'OK' GROUP BY ALL)
    SELECT request_id, status, good_rows, bad_rows, updated_rows
    FROM checked LEFT JOIN counted USING (request_id)"""


def verify_resumable(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Count verdicts per key range, stopping the run after one step and then resuming it."""
    exports = Exports(spark, folder)
    ranges = KeyRanges(exports.ranges)
    out = out or new_run_path(spark, "ranges")
    step_size = ranges.frame.count() // 2 + 1
    run = partial(
        verify_ranges,
        spark,
        exports.replicas,
        MAIN_PEER,
        ranges,
        out,
        FULL_SCOPE,
        step_size,
    )
    run(max_steps=1)
    return run()


VERIFY_RESUMABLE_SQL = f"""
    SELECT range_id, {sql.VERDICT_COUNTS}
    FROM key_ranges LEFT JOIN {sql.with_key_ranges(sql.verdicts())} USING (range_id) GROUP BY ALL"""


def verify_live_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's verdict after rereading both tables to rule out in-flight writes."""
    replicas = Exports(spark, folder).replicas
    return verify_live(spark, replicas, MAIN_PEER, rechecks=1, pause_seconds=0)


# Assumes static tables with no in-flight writes.
VERIFY_LIVE_CLUSTERS_SQL = f"""
    SELECT row_key, verdict, reason, false AS in_flight FROM {sql.verdicts()}"""


def verify_live_window(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return mismatched rows from the last two days, flagging those with in-flight writes.

    The run stops after one step and is then resumed.
    """
    exports = Exports(spark, folder)
    out = out or new_run_path(spark, "window")
    families = Families(exports.families)
    scope = Scope(LAST_FULL_RUN_MS, LIVE_WINDOW_END_MS, families.replicated_names())
    edits_df = exports.edits.where(_ARRIVES_IN_TIME)
    run = partial(
        verify_window,
        spark,
        exports.replicas,
        MAIN_PEER,
        families,
        edits_df,
        out,
        scope,
    )
    run(steps=2, max_steps=1)
    return run(steps=2)


_ARRIVES_IN_TIME = f"arrived_ms >= {EXPORT_MS} AND arrived_ms < {IN_FLIGHT_UNTIL_MS}"

VERIFY_LIVE_WINDOW_SQL = f"""
    WITH source AS (FROM {sql.replicated("source_cells")}
                    WHERE ts >= {LAST_FULL_RUN_MS} AND ts < {LIVE_WINDOW_END_MS}),
    owed AS (
        SELECT row_key, EXISTS (FROM peer_edits e
            WHERE kind = 'PUT' AND e.value IS NOT NULL AND {sql.same_column("s", "e")}
                AND e.ts >= s.ts AND {_ARRIVES_IN_TIME}) AS arrives
        FROM {sql.newest("source")} s
        WHERE NOT EXISTS (FROM peer_cells p WHERE {sql.same_column("s", "p")} AND p.ts >= s.ts))
    SELECT row_key, verdict, reason, coalesce(bool_and(arrives), false) AS in_flight
    FROM {sql.verdicts("source")} LEFT JOIN owed USING (row_key)
    WHERE verdict <> 'GOOD' GROUP BY ALL"""


def verify_key_span(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Count verdicts and missing rows for selected key spans, such as one that was recopied."""
    replicas = Exports(spark, folder).replicas
    out = out or new_run_path(spark, "spans")
    return verify_spans(spark, replicas, MAIN_PEER, RECHECKED_SPANS, out)


VERIFY_KEY_SPAN_SQL = f"""
    SELECT start_key, stop_key, {sql.VERDICT_COUNTS},
        count(*) FILTER (reason = 'MISSING_ROW') AS missing_rows
    FROM (VALUES {", ".join(str(astuple(span)) for span in RECHECKED_SPANS)})
        AS spans(start_key, stop_key)
    LEFT JOIN {sql.verdicts()} ON start_key <= row_key AND (stop_key = '' OR row_key < stop_key)
    GROUP BY ALL"""


def verify_both_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatched rows with a verdict per direction; BAD in both means a write conflict."""
    exports = Exports(spark, folder)
    return breakdowns.verify_both_directions(exports.source, exports.peer)


VERIFY_BOTH_DIRECTIONS_SQL = f"""
    SELECT row_key, coalesce(f.verdict, 'NONE') AS forward_verdict,
        coalesce(b.verdict, 'NONE') AS backward_verdict
    FROM {sql.verdicts()} f FULL JOIN {sql.verdicts("peer_cells", "source_cells")} b USING (row_key)
    WHERE forward_verdict <> 'GOOD' OR backward_verdict <> 'GOOD'"""


def verify_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Count verdicts per column family to identify which families fail to replicate."""
    exports = Exports(spark, folder)
    return breakdowns.verify_by_family(exports.source, exports.peer)


VERIFY_BY_FAMILY_SQL = f"""
    SELECT family, {sql.VERDICT_COUNTS}
    FROM {sql.verdicts(by=["family"], peer_by=["family"])} GROUP BY ALL"""


def verify_hourly_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count verdicts for each one-hour tumbling window of the table's history."""
    exports = Exports(spark, folder)
    hourly_counts_df = breakdowns.verify_windows(exports.source, exports.peer, HOUR_MS)
    return hourly_counts_df.withColumnRenamed("start_ms", "hour_ms")


VERIFY_HOURLY_WINDOWS_SQL = f"""
    WITH source AS (SELECT *, {sql.floor_timestamp("ts", HOUR_MS)} AS hour_ms FROM source_cells)
    SELECT hour_ms, {sql.VERDICT_COUNTS} FROM {sql.verdicts("source", by=["hour_ms"])} GROUP BY ALL"""


def verify_as_of_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count verdicts as of each of the last seven midnights to show consistency over time."""
    exports = Exports(spark, folder)
    return breakdowns.verify_as_of(exports.source, exports.peer, LAST_MIDNIGHTS_MS)


VERIFY_AS_OF_DAYS_SQL = f"""
    WITH cuts AS (SELECT unnest({list(LAST_MIDNIGHTS_MS)}) AS cut_ms),
         source AS (FROM source_cells JOIN cuts ON ts < cut_ms),
         peer AS (FROM peer_cells JOIN cuts ON ts < cut_ms)
    SELECT cut_ms, {sql.VERDICT_COUNTS}
    FROM cuts LEFT JOIN {sql.verdicts("source", "peer", ["cut_ms"], ["cut_ms"])} USING (cut_ms)
    GROUP BY ALL"""


def verify_all_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows for each combination of peer and standby verdicts."""
    exports = Exports(spark, folder)
    df = breakdowns.verify_replicas(
        exports.source, peer=exports.peer, standby=exports.standby
    )
    return df.groupBy("peer_verdict", "standby_verdict").agg(
        *aliased_columns(row_count="count(*)")
    )


VERIFY_ALL_PEERS_SQL = f"""
    SELECT a.verdict AS peer_verdict, b.verdict AS standby_verdict, count(*) AS row_count
    FROM {sql.verdicts()} a JOIN {sql.verdicts(peer="standby_cells")} b USING (row_key)
    GROUP BY ALL"""


def verify_replicated_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count verdicts, excluding false positives from unreplicated families and expired cells."""
    exports = Exports(spark, folder)
    families = Families(exports.families)
    return cutover.verify_replicated_data(
        exports.source, exports.peer, families, EXPORT_MS
    )


VERIFY_REPLICATED_DATA_SQL = f"""
    WITH kept AS (SELECT family, {EXPORT_MS} - ttl_ms AS oldest
                  FROM column_families WHERE replicated),
         source AS (FROM source_cells JOIN kept USING (family) WHERE ts >= coalesce(oldest, ts)),
         peer AS (FROM peer_cells JOIN kept USING (family) WHERE ts >= coalesce(oldest, ts))
    SELECT {sql.VERDICT_COUNTS},
        (SELECT count(DISTINCT row_key) FROM source_cells) - count(*) AS skipped_rows
    FROM {sql.verdicts("source", "peer")}"""


def cutover_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether clients can cut over to the peer without data loss, and any blockers."""
    exports = Exports(spark, folder)
    return cutover.cutover_readiness(
        exports.source, exports.peer, Families(exports.families)
    )


CUTOVER_READINESS_SQL = f"""
    WITH s AS {sql.newest(sql.replicated("source_cells"))},
         p AS {sql.newest(sql.replicated("peer_cells"))},
    classes AS (
        SELECT CASE WHEN row_key NOT IN (SELECT row_key FROM p) THEN 'missing'
                    WHEN count(p.ts) < count(*) THEN 'incomplete'
                    WHEN bool_or(p.ts < s.ts) THEN 'stale'
                    WHEN bool_or(p.ts = s.ts AND p.value <> s.value) THEN 'corrupt'
                    ELSE 'safe' END AS class
        FROM s LEFT JOIN p USING (row_key, family, qualifier) GROUP BY row_key)
    SELECT count(*) AS source_rows,
        count(*) FILTER (class = 'missing') AS missing_rows,
        count(*) FILTER (class = 'incomplete') AS incomplete_rows,
        count(*) FILTER (class = 'stale') AS stale_rows,
        count(*) FILTER (class = 'corrupt') AS corrupt_rows,
        count(*) FILTER (class = 'safe') AS safe_rows,
        safe_rows = source_rows AS ready
    FROM classes"""
