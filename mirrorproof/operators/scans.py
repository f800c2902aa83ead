"""Scans that return a single table as its clients see it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import CELL, COLUMN, VERSION_KEY_FIELDS
from mirrorproof.operators.families import Families, unexpired_predicate
from mirrorproof.operators.scope import FULL_SCOPE, Scope
from mirrorproof.plans.running import with_running_measures, cumulative_sum

# Break timestamp ties by the greater value, so the result never depends on record order.
LATEST_CELL_EXPR = "max(struct(ts, value))"


def newest_cells(cells: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest cell of each column, using ``within`` as additional grouping keys.

    Uses an aggregate rather than a window so long version histories are reduced before the shuffle.
    """
    latest = cells.groupBy(*within, *COLUMN).agg(
        *aliased_columns(newest=LATEST_CELL_EXPR)
    )
    return latest.select(*within, *COLUMN, "newest.ts", "newest.value")


def deduplicate_versions(cells: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one record per version, keeping the greatest value."""
    return cells.groupBy(*within, *VERSION_KEY_FIELDS).agg(
        *aliased_columns(value="max(value)")
    )


def scan(cells: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return the latest cell of each column within ``scope``.

    The scope is applied first, so a column updated later still returns its in-scope version.
    """
    return newest_cells(scope.apply(cells))


def filter_retained_versions(
    cells: DataFrame, families: Families, now_ms: int
) -> DataFrame:
    """Return the versions within their family's retention policy; ``version_rank`` 1 is the latest."""
    unexpired = families.attach(cells).where(
        f"declared AND {unexpired_predicate(now_ms)}"
    )
    versions = deduplicate_versions(unexpired, within=["max_versions"]).selectExpr(
        "*", "~ts AS age"
    )
    ranked = with_running_measures(
        versions, COLUMN, ["age"], version_rank=cumulative_sum("1")
    )
    return ranked.where("version_rank <= max_versions").select(*CELL, "version_rank")


def count_rows(cells: DataFrame) -> DataFrame:
    """Return one record with ``row_count``, the number of distinct row keys. Reads only the keys."""
    return cells.agg(*aliased_columns(row_count="count(DISTINCT row_key)"))


def with_hex_values(df: DataFrame) -> DataFrame:
    """Replace ``value`` with ``value_hex``, since values are often not printable."""
    return df.selectExpr(
        *("hex(value) AS value_hex" if name == "value" else name for name in df.columns)
    )
