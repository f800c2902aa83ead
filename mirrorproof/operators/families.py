"""Apply the declared column family settings to cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from mirrorproof.plans.inline import collect_if_small
from mirrorproof.plans.joins import join_lookup, filter_by_keys
from mirrorproof.plans.limits import INLINE_ROWS


def unexpired_predicate(now_ms: int) -> str:
    """Build a SQL predicate for cells within their TTL. Family settings must be attached first."""
    return f"coalesce(ts >= try_subtract({now_ms}, ttl_ms), true)"


class Families:
    """Wraps a table of ``family, max_versions, ttl_ms, replicated``, one record per family."""

    def __init__(self, frame: DataFrame):
        self.frame = frame.selectExpr(
            "family", "max_versions", "ttl_ms", "replicated", "true AS declared"
        )
        self._rows = collect_if_small(self.frame, INLINE_ROWS.of(frame))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each record's family settings and ``declared`` flag; all null if undeclared."""
        if self._rows is None:
            return join_lookup(df, self.frame, ["family"], "left")
        return df.join(broadcast(self.frame), "family", "left")

    def require_declared(self, names: Sequence[str]) -> None:
        """Raise if any of ``names`` is undeclared; a misspelt name would silently match nothing."""
        declared = self.frame.where(col("family").isin(*names)).collect()
        if undeclared := set(names) - {row.family for row in declared}:
            raise ValueError(f"undeclared families: {sorted(undeclared)}")

    def replicated(self, cells: DataFrame) -> DataFrame:
        """Filter ``cells`` to the families that have replication enabled."""
        if self._rows is None:
            return filter_by_keys(
                cells, self.frame.where("replicated").select("family")
            )
        return cells.where(
            col("family").isin([r.family for r in self._rows if r.replicated])
        )

    def replicated_names(self) -> tuple[str, ...]:
        """Return the sorted names of the replicated families, for use in a scope."""
        if self._rows is None:
            raise ValueError("there are too many families to list them in a scope")
        return tuple(sorted(row.family for row in self._rows if row.replicated))


def require_families_present(names: Sequence[str], cells: DataFrame) -> None:
    """Raise if any of ``names`` has no cells. Used in place of a list of declared families.

    The scan for each family stops at the first matching cell.
    """
    if unknown := [
        name for name in names if cells.where(col("family") == name).isEmpty()
    ]:
        raise ValueError(f"unknown families: {unknown}")
