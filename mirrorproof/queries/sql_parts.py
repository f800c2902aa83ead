"""SQL fragments shared by the DuckDB reference queries.

They implement the definitions literally, by numbering cells and joining on position, so their
logic is independent of the operators they validate.
"""

from collections.abc import Sequence

from mirrorproof.model import COLUMN
from mirrorproof.queries.migration import AUDIT_SCOPE, FIRST_WRITE_MS

VERDICT_COUNTS = """count(*) FILTER (verdict = 'GOOD') AS good_rows,
    count(*) FILTER (verdict = 'BAD') AS bad_rows,
    count(*) FILTER (verdict = 'UPDATED') AS updated_rows"""

IN_AUDIT_WEEK = f"ts >= {AUDIT_SCOPE.start_ms} AND ts < {AUDIT_SCOPE.end_ms}"
IN_AUDIT_FAMILIES = f"family IN {AUDIT_SCOPE.families}"
IN_AUDIT_SCOPE = f"{IN_AUDIT_WEEK} AND {IN_AUDIT_FAMILIES}"

SHIPMENTS = f"""(
    SELECT *, arrived_ms - ts AS lag_ms
    FROM (FROM peer_edits QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY arrived_ms) = 1)
    WHERE server IS NOT NULL AND ts >= {FIRST_WRITE_MS})"""

VALID_CHANGES = """(
    FROM (FROM peer_edits QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY arrived_ms) = 1)
    WHERE kind = 'DELETE_FAMILY' OR kind = 'DELETE_COLUMN' AND qualifier IS NOT NULL
        OR kind = 'PUT' AND qualifier IS NOT NULL AND value IS NOT NULL)"""


def filter_where(relation: str, condition: str) -> str:
    """Build a subquery that filters ``relation`` by ``condition``."""
    return f"(SELECT * FROM {relation} WHERE {condition})"


def replicated(cells: str) -> str:
    """Build a subquery that filters ``cells`` to replicated column families."""
    return filter_where(
        cells, "family IN (SELECT family FROM column_families WHERE replicated)"
    )


def floor_timestamp(ts_expr: str, interval_ms: int) -> str:
    """Build an expression flooring a possibly negative timestamp to an ``interval_ms`` boundary."""
    return f"{ts_expr} - ({ts_expr} % {interval_ms} + {interval_ms}) % {interval_ms}"


def same_column(left: str, right: str) -> str:
    """Build a join condition matching two table aliases on the ``COLUMN`` keys."""
    return " AND ".join(f"{left}.{key} = {right}.{key}" for key in COLUMN)


def delete_covers(edit: str, cell: str) -> str:
    """Build a predicate on two aliases: ``edit`` is a delete that masks the ``cell`` version."""
    return f"""{edit}.row_key = {cell}.row_key AND {edit}.family = {cell}.family
        AND {edit}.ts >= {cell}.ts AND ({edit}.kind = 'DELETE_FAMILY'
            OR {edit}.kind = 'DELETE_COLUMN' AND {edit}.qualifier = {cell}.qualifier)"""


def with_key_ranges(relation: str) -> str:
    """Build a subquery that adds the ``range_id`` and ``server`` for each row key."""
    return f"""(SELECT r.*, k.range_id, k.server
        FROM {relation} r ASOF JOIN key_ranges k ON r.row_key >= k.start_key)"""


def versions(cells: str) -> str:
    """Build a subquery that deduplicates cell versions, keeping the maximum value."""
    return f"(SELECT row_key, family, qualifier, ts, max(value) AS value FROM {cells} GROUP BY ALL)"


def newest(cells: str, by: Sequence[str] = ()) -> str:
    """Build a subquery that selects the latest cell for each column of each row."""
    partition_keys = ", ".join([*by, "row_key", "family", "qualifier"])
    return f"""(SELECT * FROM {cells}
        QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY ts DESC, value DESC) = 1)"""


def row_images(cells: str, by: Sequence[str] = ()) -> str:
    """Build a subquery of each row's latest cells with their ``pos`` and the row's ``width``."""
    partition_keys = ", ".join([*by, "row_key"])
    return f"""(SELECT *, count(*) OVER (PARTITION BY {partition_keys}) AS width,
        row_number() OVER (PARTITION BY {partition_keys} ORDER BY family, qualifier) - 1 AS pos
        FROM {newest(cells, by)})"""


def verdicts(
    source: str = "source_cells",
    peer: str = "peer_cells",
    by: Sequence[str] = (),
    peer_by: Sequence[str] = (),
) -> str:
    """Build a subquery that computes ``verdict`` and ``reason`` per source row and ``by`` group."""
    group_keys = ", ".join(f"s.{key}" for key in [*by, "row_key"])
    join_condition = " AND ".join(
        f"s.{key} = p.{key}" for key in [*peer_by, "row_key", "pos"]
    )
    return f"""(
        SELECT * EXCLUDE (stale),
            CASE WHEN reason = 'NONE' THEN 'GOOD' WHEN stale THEN 'BAD' ELSE 'UPDATED' END
                AS verdict
        FROM (
            SELECT {group_keys}, max(s.ts) AS last_ts,
                bool_or({same_column("s", "p")} AND s.ts > p.ts) AS stale,
                CASE WHEN count(p.pos) = 0 THEN 'MISSING_ROW'
                     WHEN max(s.width) <> max(p.width) THEN 'CELL_COUNT'
                     ELSE coalesce(arg_min(
                        CASE WHEN NOT ({same_column("s", "p")}) THEN 'COLUMN'
                             WHEN s.ts <> p.ts THEN 'TIMESTAMP'
                             WHEN s.value <> p.value THEN 'VALUE' END, s.pos), 'NONE') END AS reason
            FROM {row_images(source, by)} s LEFT JOIN {row_images(peer, peer_by)} p ON {join_condition}
            GROUP BY {group_keys}))"""


def replay_edits(edits: str = "peer_edits") -> str:
    """Build a subquery that applies an edit log to the peer's cells."""
    return f"""(
        SELECT * FROM (
            SELECT row_key, family, qualifier, ts, value FROM peer_cells
            UNION ALL
            SELECT row_key, family, qualifier, ts, value FROM {edits}
            WHERE kind = 'PUT' AND qualifier IS NOT NULL AND value IS NOT NULL) c
        WHERE NOT EXISTS (FROM {edits} d
                WHERE d.kind = 'DELETE_COLUMN' AND {same_column("c", "d")} AND d.ts >= c.ts)
            AND NOT EXISTS (FROM {edits} d WHERE d.kind = 'DELETE_FAMILY'
                AND d.row_key = c.row_key AND d.family = c.family AND d.ts >= c.ts))"""
