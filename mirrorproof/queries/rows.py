"""Row-level queries that break down the verdict counts."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.operators import listings, verdicts
from mirrorproof.operators.scans import with_hex_values
from mirrorproof.queries import sql_parts as sql
from mirrorproof.sources.exports import Exports


def classify_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict for each source row."""
    exports = Exports(spark, folder)
    return verdicts.classify_rows(exports.source, exports.peer).drop("last_ts")


CLASSIFY_ROWS_SQL = f"SELECT row_key, verdict FROM {sql.verdicts()}"


def good_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that match exactly between the source and the peer."""
    exports = Exports(spark, folder)
    return listings.good_rows(exports.source, exports.peer)


GOOD_ROWS_SQL = f"SELECT row_key FROM {sql.verdicts()} WHERE verdict = 'GOOD'"


def bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that are stale on the peer, each with its first stale cell."""
    exports = Exports(spark, folder)
    return listings.bad_rows(exports.source, exports.peer)


BAD_ROWS_SQL = f"""
    SELECT row_key, pos, family, qualifier, s.ts AS source_ts, p.ts AS peer_ts
    FROM {sql.row_images("source_cells")} s
    JOIN {sql.row_images("peer_cells")} p USING (row_key, pos, family, qualifier)
    WHERE s.ts > p.ts
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY pos) = 1"""


def updated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that differ on the peer but are not classified as stale."""
    exports = Exports(spark, folder)
    return listings.updated_rows(exports.source, exports.peer)


UPDATED_ROWS_SQL = f"""
    SELECT row_key, row_key IN (SELECT row_key FROM peer_cells) AS on_peer
    FROM {sql.verdicts()} WHERE verdict = 'UPDATED'"""


def mismatch_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mismatch reason for each row that differs on the peer."""
    exports = Exports(spark, folder)
    return listings.mismatch_reasons(exports.source, exports.peer)


MISMATCH_REASONS_SQL = f"""
    SELECT row_key, verdict, reason FROM {sql.verdicts()} WHERE verdict <> 'GOOD'"""


def updated_row_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source and peer row images for each UPDATED row that exists on the peer."""
    exports = Exports(spark, folder)
    return with_hex_values(
        listings.get_updated_row_images(exports.source, exports.peer)
    )


UPDATED_ROW_IMAGES_SQL = f"""
    SELECT row_key, side, family, qualifier, ts, hex(value) AS value_hex
    FROM (SELECT 'source' AS side, * FROM {sql.newest("source_cells")}
          UNION ALL SELECT 'peer', * FROM {sql.newest("peer_cells")})
    WHERE row_key IN (SELECT row_key FROM ({UPDATED_ROWS_SQL}) WHERE on_peer)"""


def hidden_stale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows classified as UPDATED that have stale cells on the peer."""
    exports = Exports(spark, folder)
    return listings.find_hidden_stale_rows(exports.source, exports.peer)


HIDDEN_STALE_ROWS_SQL = f"""
    SELECT row_key, count(*) AS lagging_columns, max(s.ts - p.ts) AS max_lag_ms
    FROM {sql.newest("source_cells")} s
    JOIN {sql.newest("peer_cells")} p USING (row_key, family, qualifier)
    WHERE s.ts > p.ts AND row_key IN (SELECT row_key FROM ({UPDATED_ROWS_SQL}))
    GROUP BY ALL"""


def missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return source rows missing from the peer, which the verdict counts report as UPDATED."""
    exports = Exports(spark, folder)
    return listings.missing_rows(exports.source, exports.peer)


MISSING_ROWS_SQL = (
    "SELECT row_key FROM source_cells EXCEPT SELECT row_key FROM peer_cells"
)


def peer_only_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that exist only on the peer, which verification does not cover."""
    exports = Exports(spark, folder)
    return listings.find_peer_only_rows(exports.source, exports.peer)


PEER_ONLY_ROWS_SQL = """
    SELECT row_key, count(DISTINCT (family, qualifier)) AS column_count,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM peer_cells ANTI JOIN source_cells USING (row_key) GROUP BY ALL"""


def possibly_deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that exist on the peer with fewer columns than on the source."""
    exports = Exports(spark, folder)
    return listings.find_possibly_deleted_rows(exports.source, exports.peer)


POSSIBLY_DELETED_ROWS_SQL = f"""
    SELECT row_key, s.width AS source_columns, p.width AS peer_columns
    FROM {sql.row_images("source_cells")} s JOIN {sql.row_images("peer_cells")} p USING (row_key, pos)
    WHERE pos = 0 AND s.width > p.width"""
