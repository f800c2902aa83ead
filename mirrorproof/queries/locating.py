"""Queries that locate replica divergence by key range and time."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.jobs.exchange import save_checksums
from mirrorproof.model import HOUR_MS
from mirrorproof.operators import cutover, locating
from mirrorproof.operators.families import Families
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.summaries import compare_checksums
from mirrorproof.plans.staging import new_run_path
from mirrorproof.queries import sql_parts as sql
from mirrorproof.queries.migration import LOG_START_MS
from mirrorproof.sources.exports import Exports

BUCKET_ROWS = 16
RECOPY_SPANS = 32


def range_checksums(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Save and compare source and peer checksums to check whether each key range is in sync."""
    exports = Exports(spark, folder)
    ranges = KeyRanges(exports.ranges)
    out = out or new_run_path(spark, "checksums")
    return compare_checksums(
        save_checksums(exports.source, ranges, f"{out}/source"),
        save_checksums(exports.peer, ranges, f"{out}/peer"),
    )


# Expected result of the checksum comparison, computed by comparing cells directly.
RANGES_IN_SYNC_SQL = f"""
    WITH cells AS (
        SELECT row_key, s.ts AS source_ts, p.ts AS peer_ts
        FROM {sql.newest("source_cells")} s
        FULL JOIN {sql.newest("peer_cells")} p USING (row_key, family, qualifier, ts, value))
    SELECT range_id, count(source_ts) AS source_columns, count(peer_ts) AS peer_columns,
        bool_and(source_ts IS NOT DISTINCT FROM peer_ts) AS in_sync
    FROM key_ranges LEFT JOIN {sql.with_key_ranges("cells")} USING (range_id) GROUP BY ALL"""


def mismatch_key_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous ranges of mismatched keys that can be recopied in bulk."""
    exports = Exports(spark, folder)
    return locating.find_mismatched_key_ranges(exports.source, exports.peer)


MISMATCH_KEY_RUNS_SQL = f"""
    SELECT min(row_key) AS first_key, max(row_key) AS last_key, count(*) AS row_count,
        count(*) FILTER (reason = 'MISSING_ROW') AS missing_rows
    FROM (SELECT *, row_number() OVER (ORDER BY row_key)
              - row_number() OVER (PARTITION BY verdict = 'GOOD' ORDER BY row_key) AS stretch
          FROM {sql.verdicts()})
    WHERE verdict <> 'GOOD' GROUP BY stretch"""


def plan_recopy_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 32 key spans that cover all mismatched rows and minimize the bytes to copy."""
    exports = Exports(spark, folder)
    return locating.plan_recopy_spans(exports.source, exports.peer, RECOPY_SPANS)


PLAN_RECOPY_SPANS_SQL = f"""
    WITH sized AS (
        SELECT row_key, verdict <> 'GOOD' AS differs, sum(octet_length(value)) AS size
        FROM {sql.newest("source_cells")} JOIN {sql.verdicts()} USING (row_key) GROUP BY ALL),
    placed AS (
        SELECT *, max(row_key) FILTER (differs) OVER (ORDER BY row_key) AS after_key,
            min(row_key) FILTER (differs) OVER (ORDER BY row_key DESC) AS before_key
        FROM sized QUALIFY after_key IS NOT NULL AND before_key IS NOT NULL),
    skipped AS (
        SELECT before_key FROM placed WHERE NOT differs GROUP BY before_key
        ORDER BY sum(size) DESC, count(*) DESC, before_key LIMIT {RECOPY_SPANS - 1}),
    copied AS (
        SELECT *, (SELECT count(*) FROM skipped s WHERE s.before_key <= p.row_key) AS span
        FROM placed p WHERE differs OR before_key NOT IN (FROM skipped))
    SELECT min(row_key) AS first_key, max(row_key) AS last_key, count(*) AS row_count,
        count(*) FILTER (differs) AS differing_rows, sum(size)::BIGINT AS value_bytes
    FROM copied GROUP BY span"""


def narrow_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Find key prefixes that cover at most 16 rows and contain a mismatch."""
    exports = Exports(spark, folder)
    return locating.find_divergent_prefixes(exports.source, exports.peer, BUCKET_ROWS)


NARROW_DIVERGENCE_SQL = f"""
    WITH keys AS (SELECT row_key FROM source_cells UNION SELECT row_key FROM peer_cells),
    prefixes AS (
        SELECT row_key, size, count(*) OVER (PARTITION BY substr(row_key, 1, size)) AS crowd
        FROM (SELECT row_key, unnest(range(length(row_key) + 1)) AS size FROM keys)),
    buckets AS (
        SELECT row_key,
            coalesce(substr(row_key, 1, min(size) FILTER (crowd <= {BUCKET_ROWS})), row_key)
                AS prefix
        FROM prefixes GROUP BY row_key)
    SELECT prefix, count(*) AS row_count,
        count(*) FILTER (verdict IS DISTINCT FROM 'GOOD') AS differing_rows
    FROM buckets LEFT JOIN {sql.verdicts()} USING (row_key)
    GROUP BY ALL HAVING differing_rows > 0"""


def outage_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each source server's replication outage windows from the snapshots."""
    exports = Exports(spark, folder)
    ranges = KeyRanges(exports.ranges)
    families = Families(exports.families)
    return locating.find_outage_windows(exports.source, exports.peer, ranges, families)


OUTAGE_WINDOWS_SQL = f"""
    WITH down AS (
        SELECT server, {sql.floor_timestamp("ts", HOUR_MS)} AS hour_ms, count(*) AS written,
            count(*) FILTER (p.value IS NULL) AS absent
        FROM {sql.with_key_ranges(sql.versions(sql.replicated("source_cells")))}
        LEFT JOIN {sql.versions("peer_cells")} p USING (row_key, family, qualifier, ts)
        WHERE server IS NOT NULL GROUP BY ALL HAVING absent * 2 > written)
    SELECT server, min(hour_ms) AS start_ms, max(hour_ms) + {HOUR_MS} AS end_ms,
        sum(written)::BIGINT AS version_count, sum(absent)::BIGINT AS absent_versions
    FROM (SELECT *, hour_ms // {HOUR_MS} - row_number() OVER (PARTITION BY server ORDER BY hour_ms)
              AS outage FROM down)
    GROUP BY server, outage"""


def consistent_until(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peer's replication watermark per key range over the last week."""
    exports = Exports(spark, folder)
    ranges = KeyRanges(exports.ranges)
    families = Families(exports.families)
    return cutover.compute_replication_watermarks(
        exports.source, exports.peer, ranges, families, LOG_START_MS
    )


CONSISTENT_UNTIL_SQL = f"""
    WITH taken AS (
        SELECT range_id, ts,
            EXISTS (FROM peer_cells p WHERE {sql.same_column("s", "p")} AND p.ts >= s.ts) AS covered
        FROM {sql.with_key_ranges(sql.replicated("source_cells"))} s WHERE ts >= {LOG_START_MS}),
    gaps AS (SELECT range_id, min(ts) AS first_gap_ts FROM taken WHERE NOT covered GROUP BY ALL)
    SELECT range_id, first_gap_ts,
        max(ts) FILTER (first_gap_ts IS NULL OR ts < first_gap_ts) AS safe_ts
    FROM key_ranges LEFT JOIN gaps USING (range_id) LEFT JOIN taken USING (range_id) GROUP BY ALL"""
