"""Column-level and version-level diffs between replicas."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.model import MINUTE_MS
from mirrorproof.operators import diffs
from mirrorproof.operators.families import Families
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.queries import sql_parts as sql
from mirrorproof.sources.exports import Exports

WORST_COLUMNS = 20


def cell_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns, matched by name, that differ or are missing on either the source or peer."""
    exports = Exports(spark, folder)
    return diffs.cell_diff(exports.source, exports.peer)


CELL_DIFF_SQL = f"""
    SELECT row_key, family, qualifier,
        CASE WHEN p.ts IS NULL THEN 'SOURCE_ONLY' WHEN s.ts IS NULL THEN 'PEER_ONLY'
             WHEN p.ts < s.ts THEN 'PEER_BEHIND' WHEN p.ts > s.ts THEN 'PEER_AHEAD'
             ELSE 'VALUE' END AS state,
        s.ts AS source_ts, p.ts AS peer_ts, s.value = p.value AS same_value
    FROM {sql.newest("source_cells")} s
    FULL JOIN {sql.newest("peer_cells")} p USING (row_key, family, qualifier)
    WHERE s.ts IS DISTINCT FROM p.ts OR s.value <> p.value"""


def version_history_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing versions and silently corrupted values across the full version history."""
    exports = Exports(spark, folder)
    return diffs.version_history_diff(exports.source, exports.peer)


VERSION_HISTORY_DIFF_SQL = f"""
    SELECT *,
        EXISTS (FROM source_cells c WHERE {sql.same_column("c", "d")} AND c.ts > d.ts)
        AND EXISTS (FROM peer_cells c WHERE {sql.same_column("c", "d")} AND c.ts > d.ts)
        AS superseded
    FROM (SELECT row_key, family, qualifier, ts,
              CASE WHEN p.value IS NULL THEN 'SOURCE_ONLY' WHEN s.value IS NULL THEN 'PEER_ONLY'
                   ELSE 'VALUE' END AS state
          FROM {sql.versions("source_cells")} s
          FULL JOIN {sql.versions("peer_cells")} p USING (row_key, family, qualifier, ts)
          WHERE s.value IS DISTINCT FROM p.value) d"""


def replica_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the outlier by majority vote for each column where the three replicas disagree."""
    exports = Exports(spark, folder)
    return diffs.replica_majority(exports.source, exports.peer, exports.standby)


REPLICA_MAJORITY_SQL = f"""
    SELECT row_key, family, qualifier,
        CASE WHEN pb THEN 'source' WHEN sb THEN 'peer' WHEN sp THEN 'standby' ELSE 'all' END
            AS outlier,
        CASE WHEN pb OR sp THEN peer_ts WHEN sb THEN source_ts END AS majority_ts
    FROM (SELECT row_key, family, qualifier, s.ts AS source_ts, p.ts AS peer_ts,
              (s.ts, s.value) IS NOT DISTINCT FROM (p.ts, p.value) AS sp,
              (s.ts, s.value) IS NOT DISTINCT FROM (b.ts, b.value) AS sb,
              (p.ts, p.value) IS NOT DISTINCT FROM (b.ts, b.value) AS pb
          FROM {sql.newest("source_cells")} s
          FULL JOIN {sql.newest("peer_cells")} p USING (row_key, family, qualifier)
          FULL JOIN {sql.newest("standby_cells")} b USING (row_key, family, qualifier))
    WHERE NOT (sp AND sb)"""


def worst_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 columns by number of source rows that differ from the peer."""
    exports = Exports(spark, folder)
    return diffs.top_mismatched_columns(exports.source, exports.peer, WORST_COLUMNS)


WORST_COLUMNS_SQL = f"""
    SELECT row_number() OVER (ORDER BY differing_rows DESC, family, qualifier)::INT AS place, *,
        differing_rows / source_rows AS differing_share
    FROM (SELECT family, qualifier, count(*) AS source_rows,
              count(*) FILTER (s.ts IS DISTINCT FROM p.ts OR s.value <> p.value) AS differing_rows
          FROM {sql.newest("source_cells")} s
          LEFT JOIN {sql.newest("peer_cells")} p USING (row_key, family, qualifier) GROUP BY ALL)
    WHERE differing_rows > 0 QUALIFY place <= {WORST_COLUMNS}"""


def staleness_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-family percentiles of how far stale peer cells lag behind the source."""
    exports = Exports(spark, folder)
    return diffs.staleness_percentiles(exports.source, exports.peer)


STALENESS_PERCENTILES_SQL = f"""
    SELECT family, n AS stale_columns, gaps[(n * 50 + 99) // 100] AS p50_ms,
        gaps[(n * 90 + 99) // 100] AS p90_ms, gaps[(n * 99 + 99) // 100] AS p99_ms,
        gaps[n] AS max_ms
    FROM (SELECT family, count(*) AS n, list_sort(list(source_ts - peer_ts)) AS gaps
          FROM ({CELL_DIFF_SQL}) WHERE state = 'PEER_BEHIND' GROUP BY ALL)"""


def value_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Count truncated, padded and otherwise corrupted peer values per family."""
    exports = Exports(spark, folder)
    return diffs.classify_value_corruption(exports.source, exports.peer)


VALUE_DAMAGE_SQL = f"""
    SELECT family,
        CASE WHEN starts_with(hex(s.value), hex(p.value)) THEN 'TRUNCATED'
             WHEN starts_with(hex(p.value), hex(s.value)) THEN 'PADDED'
             WHEN length(hex(s.value)) = length(hex(p.value)) THEN 'ALTERED'
             ELSE 'REPLACED' END AS damage,
        count(*) AS column_count, min(row_key) AS example_key
    FROM {sql.newest("source_cells")} s
    JOIN {sql.newest("peer_cells")} p USING (row_key, family, qualifier, ts)
    WHERE s.value <> p.value GROUP BY ALL"""


def stamp_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Find peer timestamp offsets of up to one minute on cells with matching values, per server."""
    exports = Exports(spark, folder)
    return diffs.find_timestamp_offsets(
        exports.source, exports.peer, KeyRanges(exports.ranges), MINUTE_MS
    )


STAMP_SHIFTS_SQL = f"""
    SELECT server, peer_ts - source_ts AS shift_ms, count(*) AS column_count,
        count(DISTINCT row_key) AS row_count
    FROM ({CELL_DIFF_SQL}) ASOF LEFT JOIN key_ranges ON row_key >= start_key
    WHERE same_value AND abs(shift_ms) <= {MINUTE_MS} GROUP BY ALL"""


def versions_behind(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missed version count and first missed timestamp for each stale peer cell."""
    exports = Exports(spark, folder)
    return diffs.compute_version_lag(exports.source, exports.peer)


VERSIONS_BEHIND_SQL = f"""
    SELECT row_key, family, qualifier, p.ts AS peer_ts,
        max(s.ts) FILTER (s.ts <= p.ts) AS base_ts,
        min(s.ts) FILTER (s.ts > p.ts) AS first_missed_ts,
        count(DISTINCT s.ts) FILTER (s.ts > p.ts) AS missed_versions
    FROM source_cells s JOIN {sql.newest("peer_cells")} p USING (row_key, family, qualifier)
    GROUP BY ALL HAVING missed_versions > 0"""


def torn_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Find writes that were only partially replicated to the peer."""
    exports = Exports(spark, folder)
    return diffs.find_torn_writes(
        exports.source, exports.peer, Families(exports.families)
    )


TORN_WRITES_SQL = f"""
    SELECT row_key, ts, count(*) AS written_columns, count(*) FILTER (arrived) AS arrived_columns,
        count(*) FILTER (NOT reached) AS lacking_columns
    FROM (SELECT row_key, ts,
              EXISTS (FROM peer_cells p WHERE {sql.same_column("s", "p")} AND p.ts = s.ts)
                  AS arrived,
              EXISTS (FROM peer_cells p WHERE {sql.same_column("s", "p")} AND p.ts >= s.ts)
                  AS reached
          FROM {sql.versions(sql.replicated("source_cells"))} s)
    GROUP BY ALL HAVING arrived_columns > 0 AND lacking_columns > 0"""
