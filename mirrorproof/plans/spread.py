"""Sample-based shuffle sizing and hot key detection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rand, when, xxhash64

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.keys import hash_sample_predicate
from mirrorproof.plans.limits import MAX_PIECES, SAMPLES_PER_CHUNK, TASK_ROWS
from mirrorproof.plans.staging import stage

# Rows sampled per full task. Higher values detect hot keys in smaller tables.
SAMPLES_PER_TASK = 256

# Divide the sampling rate by this factor for whole groups, so they add little to the sample size.
GROUP_DOWNSAMPLE_FACTOR = 16


@dataclass(frozen=True)
class ShufflePlan:
    """The partition count (``tasks``) and hot key predicate (``is_hot``) for a shuffle.

    A hot key has more than one task's share of rows, so there are fewer hot keys than tasks.
    ``depth`` is the mean row count per group for the remaining keys, if any groups were sampled.
    """

    tasks: int
    is_hot: Column
    depth: float = 1


def plan_shuffle(
    df: DataFrame, key_col: str, group_cols: Sequence[str] = ()
) -> ShufflePlan:
    """Size a shuffle on ``key_col`` by sampling it. The sample does not affect query results.

    If ``group_cols`` is given, the same scan also samples whole groups.
    """
    rows_per_task = TASK_ROWS.of(df)
    stride = max(rows_per_task // SAMPLES_PER_TASK, 1)
    is_sampled = rand(0) < 1 / stride
    group_hash = lit(None).cast("bigint")
    if group_cols:
        group_hash = when(
            hash_sample_predicate(
                stride * GROUP_DOWNSAMPLE_FACTOR, group_cols, "depth"
            ),
            xxhash64(*group_cols),
        )
    flagged_df = df.select(
        key_col, is_sampled.alias("_drawn"), group_hash.alias("_group")
    )
    sample = stage(flagged_df.where("_drawn OR _group IS NOT NULL"))
    min_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(min_tasks, min(sample.rows * stride // rows_per_task, MAX_PIECES))
    key_counts_df = sample.frame.groupBy(key_col).agg(
        *aliased_columns(_samples="count_if(_drawn)")
    )
    hot_keys_df = key_counts_df.where(
        f"_samples > {max(sample.rows // num_tasks, SAMPLES_PER_CHUNK)}"
    )
    is_hot = _matches_any_key(hot_keys_df, key_col)
    if not group_cols:
        return ShufflePlan(num_tasks, is_hot)
    mean_group_size_sql = (
        "coalesce(try_divide(count(_group), count(DISTINCT _group)), 1)"
    )
    return ShufflePlan(
        num_tasks,
        is_hot,
        sample.frame.where(~is_hot).selectExpr(mean_group_size_sql).first()[0],
    )


def _matches_any_key(keys_df: DataFrame, key_col: str) -> Column:
    """Return a non-null predicate that tests whether a row's key is in the small ``keys_df``.

    Keys are inlined as literals to allow predicate pushdown. If any key is null or invalid UTF-8,
    match by hash instead, because a pushed-down filter would drop those rows.
    """
    key_exprs = aliased_columns(
        digest=f"xxhash64({key_col})", text=f"try_validate_utf8({key_col})"
    )
    key_rows = keys_df.select(*key_exprs).collect()
    if any(row.text is None for row in key_rows):
        return xxhash64(key_col).isin([row.digest for row in key_rows])
    key_literals = [
        lit(row.text).cast(keys_df.schema[key_col].dataType) for row in key_rows
    ]
    return col(key_col).isNotNull() & col(key_col).isin(key_literals)
