"""Running sums and maxima within groups of any size.

A window function processes an entire group in one task. To avoid skew, large groups are split into
consecutive chunks at sampled keys. Each chunk is aggregated independently, and the results are
combined with an offset computed from the preceding chunks.
"""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, call_function, struct

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.keys import hash_sample_predicate
from mirrorproof.plans.inline import inline_sorted_array
from mirrorproof.plans.joins import filter_by_keys
from mirrorproof.plans.limits import MAX_PIECES, SAMPLES_PER_CHUNK, TASK_ROWS
from mirrorproof.plans.staging import Staged, stage

# Below this row count, the overhead of a separate chunk outweighs the benefit.
MIN_PIECE_ROWS = 512


@dataclass(frozen=True)
class Measure:
    """A cumulative or whole-group aggregate of a SQL expression."""

    function: str
    expression: str
    whole_group: bool = False

    def over(self, value: str, window_spec: str, upper_bound: str) -> str:
        """Return SQL that aggregates ``value`` from the start of an ordered window."""
        frame_end = "UNBOUNDED FOLLOWING" if self.whole_group else upper_bound
        window_frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"{self.function}({value}) OVER ({window_spec} {window_frame})"

    def corrected(self, chunk_result: str, offset: str) -> str:
        """Return SQL that combines a chunk's result with the offset from other chunks."""
        if self.whole_group:
            return f"coalesce({offset}, {chunk_result})"
        if self.function == "max":
            return f"greatest({offset}, {chunk_result})"
        return f"coalesce({offset} + {chunk_result}, {offset}, {chunk_result})"


def cumulative_sum(expression: str) -> Measure:
    """Define a sum from the start of the group through the current row."""
    return Measure("sum", expression)


def cumulative_max(expression: str) -> Measure:
    """Define a maximum from the start of the group through the current row."""
    return Measure("max", expression)


def group_sum(expression: str) -> Measure:
    """Define a sum over all rows in the group."""
    return Measure("sum", expression, whole_group=True)


def group_max(expression: str) -> Measure:
    """Define a maximum over all rows in the group."""
    return Measure("max", expression, whole_group=True)


def with_running_measures(
    records: DataFrame | Staged,
    group_cols: Sequence[str],
    order: Sequence[str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``group_cols`` in ascending ``order``.

    The group and order columns must be non-null and together form a unique key. If ``group_cols``
    is empty, the input is ordered globally. The input is read once to sample its keys and once in
    full, so stage it if it is expensive to compute. Small staged inputs also skip sampling.
    """
    df = records.frame if isinstance(records, Staged) else records
    split_points = _find_split_points(records, group_cols, order)
    if split_points is None:
        return _apply_window_measures(df, group_cols, order, measures)

    chunk_id = inline_sorted_array(split_points.frame, split_points.rows).count_up_to(
        struct(*group_cols, *order)
    )
    partition_cols = [*group_cols, "_piece"]
    chunked_df = _repartition_for_exchange_reuse(
        df.withColumn("_piece", chunk_id), partition_cols
    )
    offsets_df = _compute_chunk_offsets(chunked_df, split_points, group_cols, measures)
    combined_exprs = {
        name: m.corrected(name, f"_carried_{name}") for name, m in measures.items()
    }
    # There are at most two offset rows per split point, which bounds the broadcast size.
    return (
        _apply_window_measures(chunked_df, partition_cols, order, measures)
        .join(broadcast(offsets_df), partition_cols, "left")
        .select(*df.columns, *aliased_columns(**combined_exprs))
    )


def with_running_measures_unsplit(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Like ``with_running_measures``, but skip sampling for groups known to fit in one task."""
    return _apply_window_measures(df, group_cols, order, measures)


def _repartition_for_exchange_reuse(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` so that all branches of a plan read the same shuffle files.

    Spark reuses an exchange only between identical subplans. Observing every column blocks filter
    and projection pushdown, which keeps the subplans identical.
    """
    non_null_row_count = call_function("count", *frame.columns)
    return frame.repartition(*key).observe(
        f"pieces_{uuid.uuid4().hex}", non_null_row_count
    )


def _window_spec_sql(group_cols: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(group_cols)} " if group_cols else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _apply_window_measures(
    frame: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    window_spec = _window_spec_sql(group_cols, order)
    window_exprs = {
        name: m.over(m.expression, window_spec, "CURRENT ROW")
        for name, m in measures.items()
    }
    return frame.select("*", *aliased_columns(**window_exprs))


def _compute_chunk_offsets(
    chunked_df: DataFrame,
    split_points: Staged,
    group_cols: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute the cross-chunk aggregates for each chunk of a split group."""
    if group_cols:
        hash_expr = f"xxhash64({', '.join(group_cols)})"
        split_group_hashes = {
            f"{row[0]}L" for row in split_points.frame.selectExpr(hash_expr).collect()
        }
        chunked_df = chunked_df.where(
            f"{hash_expr} IN ({', '.join(sorted(split_group_hashes))})"
        )
    window_spec = _window_spec_sql(group_cols, ["_piece"])
    agg_exprs = {name: f"{m.function}({m.expression})" for name, m in measures.items()}
    offset_exprs = {
        f"_carried_{n}": m.over(n, window_spec, "1 PRECEDING")
        for n, m in measures.items()
    }
    return (
        chunked_df.groupBy(*group_cols, "_piece")
        .agg(*aliased_columns(**agg_exprs))
        .select(*group_cols, "_piece", *aliased_columns(**offset_exprs))
    )


def _find_split_points(
    records: DataFrame | Staged, group_cols: Sequence[str], order: Sequence[str]
) -> Staged | None:
    """Return up to about ``MAX_PIECES`` split keys, or None if no group needs splitting."""
    df = records.frame if isinstance(records, Staged) else records
    rows_per_chunk = TASK_ROWS.of(df)
    if isinstance(records, Staged):
        if not group_cols:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            rows_per_chunk = min(
                rows_per_chunk, max(records.rows // parallelism, MIN_PIECE_ROWS)
            )
        if records.rows <= rows_per_chunk:
            return None

    key_cols = [*group_cols, *order]
    samples_per_chunk = min(SAMPLES_PER_CHUNK, rows_per_chunk)
    stride = rows_per_chunk // samples_per_chunk
    sample = stage(
        df.select(*key_cols).where(
            hash_sample_predicate(stride, key_cols, "cut points")
        )
    )
    if sample.rows < 2 * samples_per_chunk:
        return None

    if group_cols and sample.rows > MAX_PIECES * samples_per_chunk:
        # Exclude groups too small to split so they don't count toward the split point limit.
        group_counts_df = sample.frame.groupBy(*group_cols).agg(
            *aliased_columns(_samples="count(*)")
        )
        large_groups_df = group_counts_df.where(
            f"_samples >= {samples_per_chunk}"
        ).select(*group_cols)
        sample = stage(filter_by_keys(sample.frame, large_groups_df))
    downsample_factor = max(
        math.ceil(sample.rows / (MAX_PIECES * samples_per_chunk)), 1
    )
    split_points = stage(
        sample.frame.where(
            hash_sample_predicate(stride * downsample_factor, key_cols, "cut points")
        )
        .select(
            "*",
            *aliased_columns(
                _rank=f"row_number() OVER ({_window_spec_sql(group_cols, order)})"
            ),
        )
        .where(f"_rank % {samples_per_chunk} = 0")
        .drop("_rank")
    )
    return split_points if split_points.rows else None
