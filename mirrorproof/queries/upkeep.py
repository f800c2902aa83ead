"""Queries for replaying and auditing the peer's edit log and repairing the peer."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.jobs import reports
from mirrorproof.jobs.upkeep import merge_edits, recheck_rows, repair_copy, roll_back
from mirrorproof.model import HOUR_MS
from mirrorproof.operators import audits, deliveries, edits, repairs
from mirrorproof.operators.families import Families
from mirrorproof.operators.scans import with_hex_values
from mirrorproof.plans.staging import new_run_path
from mirrorproof.queries import sql_parts as sql
from mirrorproof.queries.migration import (
    EXPORT_MS,
    FIRST_WRITE_MS,
    LOG_END_MS,
    LOG_START_MS,
    RECHECKS_MS,
)
from mirrorproof.sources.exports import Exports


def apply_peer_edits(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Merge the edit log into a saved copy of the peer snapshot and summarize each column."""
    exports = Exports(spark, folder)
    merged_df = merge_edits(
        exports.peer, exports.edits, out or new_run_path(spark, "merge")
    )
    return with_hex_values(edits.summarize_column_versions(merged_df))


APPLY_PEER_EDITS_SQL = f"""
    WITH merged AS {sql.replay_edits()}
    SELECT row_key, family, qualifier, ts, hex(value) AS value_hex, version_count
    FROM {sql.newest("merged")}
    JOIN (SELECT row_key, family, qualifier, count(DISTINCT ts) AS version_count
          FROM merged GROUP BY ALL) USING (row_key, family, qualifier)"""


def upsert_report(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Incrementally refresh a saved report, reverifying only the rows in the edit log."""
    exports = Exports(spark, folder)
    out = out or new_run_path(spark, "report")
    return reports.IncrementalReport(exports.source, exports.peer, out).refresh(
        exports.edits
    )


UPSERT_REPORT_SQL = f"""
    SELECT row_key, earlier.verdict AS old_verdict, later.verdict,
        row_key IN (SELECT row_key FROM peer_edits) AS rechecked
    FROM {sql.verdicts()} earlier JOIN {sql.verdicts(peer=sql.replay_edits())} later USING (row_key)"""


def compare_reports(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Diff reports before and after log replay to find resolved, new and remaining mismatches."""
    exports = Exports(spark, folder)
    out = out or new_run_path(spark, "reports")
    merged_df = merge_edits(exports.peer, exports.edits, f"{out}/merged")
    peer_by_path = {f"{out}/before": exports.peer, f"{out}/after": merged_df}
    for path, peer_df in peer_by_path.items():
        reports.write_report(exports.source, peer_df, path)
    return reports.compare_reports(
        *(reports.read_report(spark, path) for path in peer_by_path)
    )


COMPARE_REPORTS_SQL = f"""
    SELECT row_key, a.verdict AS old_verdict, a.reason AS old_reason, b.verdict, b.reason,
        CASE WHEN b.reason = 'NONE' THEN 'HEALED' WHEN a.reason = 'NONE' THEN 'BROKE'
             WHEN (a.verdict, a.reason) <> (b.verdict, b.reason) THEN 'CHANGED'
             ELSE 'SAME' END AS change
    FROM {sql.verdicts()} a JOIN {sql.verdicts(peer=sql.replay_edits())} b USING (row_key)
    WHERE a.reason <> 'NONE' OR b.reason <> 'NONE'"""


def recheck_until_settled(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return the first six-hourly recheck at which each mismatched row converges.

    A null ``settled_round`` indicates a persistent mismatch rather than transient lag.
    """
    exports = Exports(spark, folder)
    out = out or new_run_path(spark, "recheck")
    rechecked_df = recheck_rows(
        exports.source, exports.peer, exports.edits, RECHECKS_MS, out
    )
    return rechecked_df.withColumnRenamed("settled_check", "settled_round")


_GOOD_AT_EACH_CHECK = " UNION ALL ".join(
    f"""SELECT row_key, {check_no} AS check_no
        FROM {sql.verdicts(peer=sql.replay_edits(sql.filter_where("peer_edits", f"arrived_ms < {cutoff_ms}")))}
        WHERE verdict = 'GOOD'"""
    for check_no, cutoff_ms in enumerate(RECHECKS_MS, start=1)
)

RECHECK_UNTIL_SETTLED_SQL = f"""
    SELECT row_key, min(check_no) AS settled_round
    FROM {sql.verdicts()} LEFT JOIN ({_GOOD_AT_EACH_CHECK}) USING (row_key)
    WHERE verdict <> 'GOOD' GROUP BY ALL"""


def explain_absent_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Classify missing or stale peer cells, separating data loss from deletes and late edits."""
    exports = Exports(spark, folder)
    families = Families(exports.families)
    return edits.explain_absent_cells(
        exports.source, exports.peer, exports.edits, families
    )


EXPLAIN_ABSENT_CELLS_SQL = f"""
    SELECT s.row_key, s.family, s.qualifier, s.ts,
        CASE WHEN s.family NOT IN (SELECT family FROM column_families WHERE replicated)
                THEN 'NOT_REPLICATED'
             WHEN bool_or(kind = 'DELETE_FAMILY'
                 OR kind = 'DELETE_COLUMN' AND e.qualifier = s.qualifier) THEN 'DELETED'
             WHEN bool_or(kind = 'PUT' AND e.qualifier = s.qualifier AND e.value IS NOT NULL)
                THEN 'IN_LOG'
             ELSE 'LOST' END AS cause
    FROM {sql.newest("source_cells")} s
    LEFT JOIN peer_edits e ON e.row_key = s.row_key AND e.family = s.family AND e.ts >= s.ts
    WHERE NOT EXISTS (FROM peer_cells p WHERE {sql.same_column("s", "p")} AND p.ts >= s.ts)
    GROUP BY s.row_key, s.family, s.qualifier, s.ts"""


def backlog_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each server's replication backlog at every hour boundary of the edit log."""
    shipped_df = deliveries.get_shipped_edits(
        Exports(spark, folder).edits, FIRST_WRITE_MS
    )
    return deliveries.backlog_by_hour(shipped_df, LOG_START_MS, LOG_END_MS)


BACKLOG_BY_HOUR_SQL = f"""
    SELECT server, at_ms, count(*) AS pending_edits, min(ts) AS oldest_ts
    FROM {sql.SHIPMENTS}
    JOIN generate_series({LOG_START_MS}, {LOG_END_MS}, {HOUR_MS}) AS hours(at_ms)
        ON ts <= at_ms AND at_ms < arrived_ms
    GROUP BY ALL"""


def repair_peer(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Return the writes that sync the peer with the source, validated on a saved copy."""
    exports = Exports(spark, folder)
    families = Families(exports.families)
    out = out or new_run_path(spark, "repair")
    return with_hex_values(repair_copy(exports.source, exports.peer, families, out))


REPAIR_PEER_SQL = f"""
    SELECT row_key, family, qualifier,
        CASE WHEN p.ts IS NULL THEN 'INSERT' WHEN p.ts < s.ts THEN 'ADVANCE' ELSE 'OVERWRITE' END
            AS action,
        s.ts, hex(s.value) AS value_hex
    FROM {sql.newest(sql.replicated("source_cells"))} s
    LEFT JOIN {sql.newest("peer_cells")} p USING (row_key, family, qualifier)
    WHERE p.ts IS NULL OR p.ts < s.ts OR p.ts = s.ts AND p.value <> s.value"""


def rollback_writes(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return the writes the source needs to roll back the cutover, validated on a saved copy."""
    exports = Exports(spark, folder)
    families = Families(exports.families)
    out = out or new_run_path(spark, "rollback")
    return with_hex_values(
        roll_back(exports.source, exports.peer, exports.edits, families, out)
    )


ROLLBACK_WRITES_SQL = f"""
    WITH source AS (
        SELECT *, (SELECT max(d.ts) FROM peer_edits d WHERE {sql.delete_covers("d", "c")}) AS covered_ts
        FROM {sql.newest("source_cells")} c),
    writes AS (
        SELECT row_key, family, qualifier,
            CASE WHEN s.ts IS NULL THEN 'INSERT' WHEN p.ts > s.ts THEN 'ADVANCE'
                 WHEN covered_ts IS NOT NULL THEN 'DELETE' END AS action,
            if(action = 'DELETE', covered_ts, p.ts) AS ts,
            if(action = 'DELETE', NULL, hex(p.value)) AS value_hex
        FROM source s FULL JOIN {sql.newest(sql.replay_edits())} p USING (row_key, family, qualifier))
    FROM {sql.replicated("writes")} WHERE action IS NOT NULL"""


def audit_applied_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Find edits that reached the peer before its export but were lost, corrupted or ignored."""
    exports = Exports(spark, folder)
    return audits.find_unapplied_edits(exports.peer, exports.edits, EXPORT_MS)


AUDIT_APPLIED_EDITS_SQL = f"""
    WITH arrived AS (FROM {sql.VALID_CHANGES} WHERE arrived_ms < {EXPORT_MS}),
    judged AS (
        SELECT edit_id, e.row_key, e.family, e.qualifier, e.ts,
            CASE WHEN EXISTS (FROM peer_cells c WHERE {sql.delete_covers("e", "c")}) THEN 'NOT_DELETED'
                 WHEN kind <> 'PUT' OR EXISTS (FROM arrived d WHERE {sql.delete_covers("d", "e")})
                    THEN NULL
                 WHEN p.ts IS NULL OR p.ts < e.ts THEN 'NOT_STORED'
                 WHEN p.ts = e.ts AND p.value <> e.value THEN 'ALTERED' END AS finding
        FROM arrived e LEFT JOIN {sql.newest("peer_cells")} p ON {sql.same_column("e", "p")})
    FROM judged WHERE finding IS NOT NULL"""


def write_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find source writes that conflict with direct client edits on the peer, and the losing side."""
    return audits.find_write_conflicts(Exports(spark, folder).edits)


WRITE_CONFLICTS_SQL = f"""
    WITH changes AS {sql.VALID_CHANGES}
    SELECT s.edit_id, s.row_key, s.family, s.qualifier, s.ts,
        count(*) AS rival_edits, max(r.ts) AS rival_ts,
        if(bool_or(r.ts > s.ts OR r.ts = s.ts AND (r.kind <> 'PUT' OR r.value > s.value)),
           'source', 'peer') AS loser
    FROM changes s JOIN changes r ON r.row_key = s.row_key AND r.family = s.family
    WHERE s.kind = 'PUT' AND s.server IS NOT NULL AND r.server IS NULL
        AND r.arrived_ms < s.arrived_ms AND (r.kind = 'DELETE_FAMILY' OR r.qualifier = s.qualifier)
    GROUP BY s.edit_id, s.row_key, s.family, s.qualifier, s.ts"""


def repair_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group rows that must be repaired together because they lack writes from the same batches."""
    exports = Exports(spark, folder)
    return repairs.find_repair_groups(exports.source, exports.peer)


REPAIR_GROUPS_SQL = """
    WITH RECURSIVE
    missed AS (SELECT row_key, ts FROM source_cells EXCEPT SELECT row_key, ts FROM peer_cells),
    links AS (SELECT DISTINCT a.ts, b.ts AS other FROM missed a JOIN missed b USING (row_key)),
    reach AS (
        SELECT ts, min(row_key) AS origin FROM missed GROUP BY ts
        UNION SELECT other, origin FROM reach JOIN links USING (ts))
    SELECT row_key, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_rows
    FROM missed JOIN reach USING (ts) GROUP BY row_key"""
