"""Map row keys to key ranges and their servers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import ROW_KEY_FIELDS
from mirrorproof.plans.inline import inline_sorted_array
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.limits import INLINE_ROWS
from mirrorproof.plans.running import cumulative_max, with_running_measures
from mirrorproof.plans.staging import stage


class KeyRanges:
    """Wraps a table of ``range_id, start_key, server``; a range runs up to the next start key."""

    def __init__(self, frame: DataFrame):
        self.frame = frame.select("start_key", "range_id", "server")
        self._sorted = inline_sorted_array(self.frame, INLINE_ROWS.of(frame))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``range_id`` and ``server``, both null for a key below the first range.

        Uses a map-side binary search. A shuffle is needed only with too many ranges to inline.
        """
        if self._sorted is None:
            with_range = join_lookup(
                df, self._locate_by_sorting(df), ROW_KEY_FIELDS, "left"
            )
        else:
            matched_range = self._sorted.floor(col("row_key"), "start_key")
            with_range = df.withColumn("_range", matched_range)
        return with_range.select(*df.columns, "_range.range_id", "_range.server")

    def for_every_range(self, totals: DataFrame, zero: Sequence[str] = ()) -> DataFrame:
        """Return one record per range with its ``server`` and its ``totals``.

        A range without totals gets 0 in the ``zero`` columns and null in the others.
        """
        all_ranges = join_lookup(
            self.frame.select("range_id", "server"), totals, ["range_id"], "left"
        )
        return all_ranges.withColumns(
            {name: expr(f"coalesce({name}, 0)") for name in zero}
        )

    def _locate_by_sorting(self, df: DataFrame) -> DataFrame:
        """Sort the range start keys together with the row keys and forward-fill the range."""
        range_starts = self.frame.selectExpr(
            "start_key AS row_key", "struct(*) AS starts_here"
        )
        keys = (
            range_starts.unionByName(
                df.select(*ROW_KEY_FIELDS), allowMissingColumns=True
            )
            .groupBy(*ROW_KEY_FIELDS)
            .agg(*aliased_columns(starts_here="max(starts_here)"))
        )
        return with_running_measures(
            stage(keys), (), ROW_KEY_FIELDS, _range=cumulative_max("starts_here")
        ).drop("starts_here")
