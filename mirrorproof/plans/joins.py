"""Skew-aware many-to-one joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.plans.bloom import BLOCK_BYTES, BloomFilterLayout
from mirrorproof.plans.limits import (
    BROADCAST_BYTES,
    MAX_PIECES,
    SAMPLES_PER_CHUNK,
    TASK_ROWS,
)
from mirrorproof.plans.staging import Staged, stage

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Uses two bytes per lookup key; about 3% of unmatched records are shuffled as false positives.
FACTS_PER_BLOCK = 32

# No join follows a prefilter to remove false positives, so use fewer keys per block as long as
# the Bloom filter can still be broadcast.
SIEVE_KEYS_PER_BLOCK = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Staged,
    on: Sequence[str],
    how: str = "inner",
    drawn_from: DataFrame | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with ``lookup``, whose keys must be unique.

    The lookup table is measured first, and its size determines the join strategy:

    1. Broadcast the lookup table, so ``df`` is not shuffled.
    2. Broadcast a Bloom filter of the lookup keys, and shuffle only the records that pass it.
    3. Shuffle all records. A left join keeps every record, so it skips the Bloom filter.

    Shuffle joins spread each hot key over several tasks; see ``salted_join``. Detecting hot keys
    requires a scan of ``df``; pass ``hot_keys=False`` to skip it if there are known to be none.
    """
    _check_join_type(how)
    if isinstance(lookup, DataFrame):
        lookup = stage(lookup)
    on, broadcast_limit = list(on), BROADCAST_BYTES.of(df)
    if lookup.size_bytes <= broadcast_limit:
        return df.join(broadcast(lookup.frame), on, how)

    def shuffle_join(candidates: DataFrame) -> DataFrame:
        if hot_keys:
            return salted_join(candidates, lookup.frame, on, how, drawn_from)
        return candidates.join(lookup.frame.hint("merge"), on, how)

    bloom = BloomFilterLayout(on, lookup.rows // FACTS_PER_BLOCK + 1)
    if (
        how == "left"
        or not _key_types_match(df, lookup, on)
        or bloom.blocks * BLOCK_BYTES > broadcast_limit
    ):
        return shuffle_join(df)

    blocks = broadcast(bloom.fill(lookup.frame))
    probed = df.select("*", bloom.block()).join(blocks, "bloom_block", "left")
    candidates = probed.where(bloom.passes()).select(*df.columns)
    joined = shuffle_join(candidates)
    if how == "left_anti":
        return joined.unionByName(probed.where(~bloom.passes()).select(*df.columns))
    return joined


def filter_by_keys(
    df: DataFrame, keys: DataFrame | Staged, hot_keys: bool = True
) -> DataFrame:
    """Semi-join ``df`` with the distinct ``keys`` on all columns of ``keys``."""
    key_columns = (keys if isinstance(keys, DataFrame) else keys.frame).columns
    matched = join_lookup(df, keys, key_columns, "left_semi", hot_keys=hot_keys)
    return matched.select(*df.columns)


def prefilter_by_keys(df: DataFrame, *key_sets: Staged) -> DataFrame:
    """Return the records that may match any of the key sets, using Bloom filters in a single scan.

    Records with equal values in all key columns are kept or dropped together. False positives are
    rare, but if any set's Bloom filter is too large to broadcast, ``df`` is returned unfiltered.
    """
    max_blocks = BROADCAST_BYTES.of(df) // BLOCK_BYTES
    probed = df.withColumn("_passes", lit(False))
    for keys in (keys for keys in key_sets if keys.rows):
        on = keys.frame.columns
        if keys.rows > max_blocks * FACTS_PER_BLOCK or not _key_types_match(
            df, keys, on
        ):
            return df
        bloom = BloomFilterLayout(
            on, min(keys.rows // SIEVE_KEYS_PER_BLOCK + 1, max_blocks)
        )
        probed = (
            probed.select("*", bloom.block())
            .join(broadcast(bloom.fill(keys.frame)), "bloom_block", "left")
            .select(*df.columns, (col("_passes") | bloom.passes()).alias("_passes"))
        )
    return probed.where("_passes").drop("_passes")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys and replicating their lookup records for each salt.

    Hot keys are detected by sampling ``df``. If it is expensive to compute, pass its upstream
    table as ``drawn_from`` to sample that instead.
    """
    _check_join_type(how)
    on, sample_source = list(on), df if drawn_from is None else drawn_from
    # A stream cannot be sampled in advance; its micro-batch size bounds the task size instead.
    if (
        sample_source.isStreaming
        or not (salt_counts := _find_hot_keys(sample_source, on)).rows
    ):
        return df.join(lookup.hint("merge"), on, how)

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side_df.join(broadcast(salt_counts.frame), on, "left")
        return with_salt_counts.withColumn("_salt", expr(salt_expr)).drop("_salts")

    # Salting by input partition is deterministic across retries and also spreads identical records.
    salted_df = add_salt(df, "pmod(spark_partition_id(), coalesce(_salts, 1))")
    salted_lookup = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _check_join_type(how: str) -> None:
    """Reject join types that keep unmatched lookup records, which salting would duplicate."""
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}, not {how!r}")


def _key_types_match(df: DataFrame, lookup: Staged, on: Sequence[str]) -> bool:
    return df.select(*on).dtypes == lookup.frame.select(*on).dtypes


def _find_hot_keys(df: DataFrame, on: list[str]) -> Staged:
    """Return up to ``MAX_PIECES`` of the hottest keys, with the number of salts for each.

    Any key excluded by this limit accounts for less than ``1 / MAX_PIECES`` of the records.
    """
    task_rows = TASK_ROWS.of(df)
    samples_per_task = min(SAMPLES_PER_CHUNK, task_rows)
    return stage(
        df.select(*on)
        .sample(samples_per_task / task_rows, seed=0)
        .groupBy(*on)
        .agg(
            *aliased_columns(
                _salts=f"int(least(count(*) DIV {samples_per_task}, {MAX_PIECES}))"
            )
        )
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_PIECES)
    )
