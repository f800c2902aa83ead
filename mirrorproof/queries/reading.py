"""Queries that scan, profile and load tables."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.jobs import loading
from mirrorproof.model import VERSION_KEY_FIELDS
from mirrorproof.operators import images, profiles, scans
from mirrorproof.operators.conversion import CellMapping
from mirrorproof.operators.families import Families
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.scans import scan, with_hex_values
from mirrorproof.operators.scope import Scope
from mirrorproof.plans.staging import new_run_path
from mirrorproof.queries import sql_parts as sql
from mirrorproof.queries.migration import AUDIT_SCOPE, EXPORT_MS, LAST_FULL_RUN_MS
from mirrorproof.sources.exports import Exports

WIDEST_ROWS = 100

# The product must fit in a 64-bit integer. The range check also excludes NaN and infinite values.
CENTS = """if(o_totalprice * 100 >= -pow(2, 63) AND o_totalprice * 100 < pow(2, 63),
              bigint(round(o_totalprice * 100)), NULL)"""

ORDERS_AS_CELLS = CellMapping(
    row_key="'o' || string(o_orderkey)",
    stamp="o_orderdate",
    columns={
        ("info", "status"): "o_orderstatus",
        ("info", "priority"): "o_orderpriority",
        ("ref", "cust"): "o_custkey",
        ("money", "cents"): CENTS,
    },
)


def _latest_cells_sql(condition: str) -> str:
    return f"""SELECT row_key, family, qualifier, ts, hex(value) AS value_hex
        FROM {sql.newest(sql.filter_where("source_cells", condition))}"""


def scan_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cell for each source column, as a client would read it."""
    return with_hex_values(scan(Exports(spark, folder).source))


SCAN_LATEST_SQL = _latest_cells_sql("true")


def scan_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cell written during the audit week for each column."""
    scope = Scope.of(AUDIT_SCOPE.start_ms, AUDIT_SCOPE.end_ms)
    return with_hex_values(scan(Exports(spark, folder).source, scope))


SCAN_TIME_RANGE_SQL = _latest_cells_sql(sql.IN_AUDIT_WEEK)


def scan_since(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cell for each column written since the last full verification."""
    return with_hex_values(
        scan(Exports(spark, folder).source, Scope.of(LAST_FULL_RUN_MS))
    )


SCAN_SINCE_SQL = _latest_cells_sql(f"ts >= {LAST_FULL_RUN_MS}")


def scan_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cells in the audited column families."""
    scope = Scope.of(families=AUDIT_SCOPE.families)
    return with_hex_values(scan(Exports(spark, folder).source, scope))


SCAN_FAMILIES_SQL = _latest_cells_sql(sql.IN_AUDIT_FAMILIES)


def scan_retained(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions within their family's TTL and version limit at export time."""
    exports = Exports(spark, folder)
    retained_df = scans.filter_retained_versions(
        exports.source, Families(exports.families), EXPORT_MS
    )
    return with_hex_values(retained_df)


SCAN_RETAINED_SQL = f"""
    SELECT row_key, family, qualifier, ts, hex(value) AS value_hex,
        row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS version_rank
    FROM {sql.versions("source_cells")} JOIN column_families USING (family)
    WHERE ttl_ms IS NULL OR ts >= {EXPORT_MS} - ttl_ms
    QUALIFY version_rank <= max_versions"""


def assemble_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cells of each source row, numbered in column order."""
    return with_hex_values(images.assemble_rows(Exports(spark, folder).source))


ASSEMBLE_ROWS_SQL = f"""
    SELECT row_key, pos, family, qualifier, ts, hex(value) AS value_hex, width AS cell_count
    FROM {sql.row_images("source_cells")}"""


def lookup_peer(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the full current peer row for each source row key."""
    exports = Exports(spark, folder)
    return with_hex_values(images.lookup_rows(exports.source, exports.peer))


LOOKUP_PEER_SQL = f"""
    SELECT row_key, coalesce(pos, -1) AS pos, family, qualifier, ts, hex(value) AS value_hex
    FROM (SELECT DISTINCT row_key FROM source_cells)
    LEFT JOIN {sql.row_images("peer_cells")} USING (row_key)"""


def align_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Join source and peer cells on row key and position, as in the staleness check."""
    exports = Exports(spark, folder)
    return images.align_cells(exports.source, exports.peer)


ALIGN_CELLS_SQL = f"""
    SELECT row_key, pos,
        s.family AS source_family, s.qualifier AS source_qualifier, s.ts AS source_ts,
        p.family AS peer_family, p.qualifier AS peer_qualifier, p.ts AS peer_ts,
        {sql.same_column("s", "p")} AS same_column, s.value = p.value AS same_value
    FROM {sql.row_images("source_cells")} s JOIN {sql.row_images("peer_cells")} p USING (row_key, pos)"""


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of logical rows in the source."""
    return scans.count_rows(Exports(spark, folder).source)


COUNT_ROWS_SQL = "SELECT count(DISTINCT row_key) AS row_count FROM source_cells"


def count_rows_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and peer row counts per key range, a quick check before full verification."""
    exports = Exports(spark, folder)
    return profiles.count_rows_by_range(
        exports.source, exports.peer, KeyRanges(exports.ranges)
    )


COUNT_ROWS_BY_RANGE_SQL = f"""
    WITH s AS (SELECT range_id, count(DISTINCT row_key) AS n
               FROM {sql.with_key_ranges("source_cells")} GROUP BY ALL),
         p AS (SELECT range_id, count(DISTINCT row_key) AS n
               FROM {sql.with_key_ranges("peer_cells")} GROUP BY ALL)
    SELECT range_id, server, coalesce(s.n, 0) AS source_rows, coalesce(p.n, 0) AS peer_rows,
        source_rows - peer_rows AS difference
    FROM key_ranges LEFT JOIN s USING (range_id) LEFT JOIN p USING (range_id)"""


def widest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 widest source rows, with their column counts on the peer."""
    exports = Exports(spark, folder)
    return profiles.find_widest_rows(exports.source, exports.peer, WIDEST_ROWS)


WIDEST_ROWS_SQL = f"""
    WITH s AS (SELECT row_key, count(DISTINCT (family, qualifier)) AS source_columns,
                   count(*) AS version_count, sum(octet_length(value))::BIGINT AS value_bytes
               FROM {sql.versions("source_cells")} GROUP BY ALL),
         p AS (SELECT row_key, count(DISTINCT (family, qualifier)) AS n
               FROM peer_cells GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY source_columns DESC, version_count DESC, row_key)::INT
        AS place, s.*, coalesce(p.n, 0) AS peer_columns
    FROM s LEFT JOIN p USING (row_key) QUALIFY place <= {WIDEST_ROWS}"""


def family_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, columns, versions and bytes per family in each of the three replicas."""
    return profiles.profile_families(Exports(spark, folder).copies)


FAMILY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, family, count(DISTINCT row_key) AS row_count,
            count(DISTINCT (row_key, qualifier)) AS column_count, count(*) AS version_count,
            sum(octet_length(value))::BIGINT AS value_bytes, min(ts) AS min_ts, max(ts) AS max_ts
        FROM {sql.versions(f"{side}_cells")} GROUP BY family"""
    for side in ("source", "peer", "standby")
)


def load_snapshots(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Save cleaned source and peer snapshots, and return record counts by load status."""
    exports = Exports(spark, folder)
    raw_dfs = {
        side: exports.address(f"{side}_cells").read(spark)
        for side in ("source", "peer")
    }
    out = out or new_run_path(spark, "snapshots")
    return loading.load_snapshots(raw_dfs, Families(exports.families), out)


LOAD_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, status, count(*) AS record_count,
            count(DISTINCT row_key) AS row_count
        FROM (SELECT row_key,
                CASE WHEN family NOT IN (SELECT family FROM column_families)
                        THEN 'UNDECLARED_FAMILY'
                     WHEN rank() OVER by_value > 1 THEN 'CONFLICT'
                     WHEN row_number() OVER by_value > 1 THEN 'REPEAT'
                     ELSE 'ACCEPTED' END AS status
            FROM {side}_cells
            WINDOW by_value AS (PARTITION BY row_key, family, qualifier, ts ORDER BY value DESC))
        GROUP BY status""" for side in ("source", "peer")
)


def table_to_cells(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Save the orders table in the cell schema and return the cells with values cast to strings."""
    orders_df = Exports(spark, folder).address("orders").read(spark)
    cells_df = loading.convert_table(
        orders_df, ORDERS_AS_CELLS, out or new_run_path(spark, "orders")
    )
    return cells_df.selectExpr(*VERSION_KEY_FIELDS, "string(value) AS value")


TABLE_TO_CELLS_SQL = """
    SELECT row_key, family, qualifier, ts, value FROM (
        SELECT 'o' || o_orderkey AS row_key,
            (epoch_us(o_orderdate) - (epoch_us(o_orderdate) % 1000 + 1000) % 1000) // 1000 AS ts,
            unnest(['info', 'info', 'ref', 'money']) AS family,
            unnest(['status', 'priority', 'cust', 'cents']) AS qualifier,
            unnest([o_orderstatus, o_orderpriority, o_custkey::VARCHAR,
                    TRY_CAST(round(o_totalprice * 100) AS BIGINT)::VARCHAR]) AS value
        FROM orders)
    WHERE ts IS NOT NULL AND value IS NOT NULL"""
