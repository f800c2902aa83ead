"""Byte-balanced sharding by histogram sort, using only built-in DataFrame functions."""

import json
import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.llm.frames import restore_columns, stash_columns
from mirrorproof.plans.inline import SortedArrayLiteral
from mirrorproof.plans.limits import MAX_PIECES, TASK_ROWS
from mirrorproof.plans.staging import Scratch

# Rows are ordered by the sort key, with a hash of the id as the tiebreaker.
SortKey = tuple[int, int]
KEY_TYPE = "struct<major: bigint, minor: bigint>"
MIN_INT64 = -(1 << 63)

# Maximum number of probes (candidate split keys) added per pass, in total and per bin.
PROBES_PER_PASS = 4 * MAX_PIECES
PROBES_PER_BIN = 64

# Each shard is sorted in partitions of about this size, one task each. Partition boundaries
# within a shard can be approximate.
PARTITION_BYTES = 128 << 20
PARTITION_TOLERANCE = 0.25


def text_bytes(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a text (0 if null), plus one for a trailing separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    sort_key: Column,
    size: Column,
    tolerance: float = 0.01,
    identifier: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position in the shard in key order.

    ``sort_key`` is an integer, such as a text hash, and sorts nulls first. A null or negative
    ``size`` counts as 0. Every shard boundary lies within ``tolerance`` times the shard size of its
    target offset, or else within half the size of the largest row. Rows with the same key stay
    together if that bound allows it, and are otherwise split by id; only rows with the same key and
    id cannot be split. With very few rows, some shards are empty.

    Boundaries are computed from keys and sizes alone. The full rows are shuffled once.
    """
    if not 1 <= num_shards <= MAX_PIECES:
        raise ValueError(f"the number of shards must be from 1 to {MAX_PIECES}")
    keyed = stash_columns(
        df,
        major=coalesce(sort_key.cast("long"), lit(MIN_INT64)),
        minor=xxhash64(identifier),
        size=greatest(size.cast("long"), lit(0)),
    )
    with Scratch(df.sparkSession) as scratch:
        keys = scratch.stage(keyed.select("major", "minor", "size")).frame
        partitions = _plan_partitions(keys, num_shards, tolerance)
    partition_lookup = _to_sorted_list_literal(
        partitions, f"struct<start: {KEY_TYPE}, piece: int, shard: int, base: bigint>"
    )
    # Use inline: a plain projection of an in-memory table would reparse the lookup for every row.
    assignment = inline(
        array(partition_lookup.floor(struct("major", "minor"), "start"))
    )
    partitioned = keyed.select("*", assignment).repartitionById(
        max(len(partitions), 1), "piece"
    )
    row_number = F.row_number().over(
        Window.partitionBy("piece").orderBy("major", "minor")
    )
    return restore_columns(
        partitioned, df, shard=col("shard"), slot=col("base") + row_number - 1
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to ``<folder>/shard=N`` without another shuffle.

    Reading a shard's files in name order yields its rows in slot order. The folder must not exist.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


@dataclass(frozen=True)
class Bin:
    """Key bounds and size statistics for the rows between two adjacent probes."""

    low: SortKey
    high: SortKey
    rows: int
    size: int
    largest_row: int

    @property
    def has_one_sort_key(self) -> bool:
        """Whether all rows share a sort key, so the bin can only be split by id."""
        return self.low[0] == self.high[0]

    def probes(self, count: int) -> set[SortKey]:
        """Return up to ``count`` evenly spaced keys, at least one of which splits the bin."""
        key_index = 1 if self.has_one_sort_key else 0
        low = self.low[key_index]
        span = self.high[key_index] - self.low[key_index]
        values = {low + 1 + span * step // (count + 1) for step in range(1, count + 1)}
        return {
            (self.low[0], value) if key_index else (value, MIN_INT64)
            for value in values
        }


class Histogram:
    """Exact cumulative row and byte counts below each probe, across all partitions."""

    def __init__(self, keys: DataFrame, probes: set[SortKey]):
        lower_bounds = [(MIN_INT64, MIN_INT64), *sorted(probes)]
        probe_lookup = _to_sorted_list_literal(
            [_as_struct(key) for key in lower_bounds[1:]], KEY_TYPE
        )
        # Take min/max per key field rather than on the whole struct to allow a hash aggregate.
        aggregates = aliased_columns(
            low="struct(min(major), min(minor))",
            high="struct(max(major), max(minor))",
            rows="count(*)",
            size="sum(size)",
            largest_row="max(size)",
        )
        bin_stats = keys.groupBy(
            probe_lookup.count_up_to(struct("major", "minor"))
        ).agg(*aggregates)
        self.bins = [
            Bin(max(tuple(low), lower_bounds[bin_index]), tuple(high), *stats)
            for bin_index, low, high, *stats in sorted(bin_stats.collect())
        ]
        self.rows_below = [0, *accumulate(bin_.rows for bin_ in self.bins)]
        self.bytes_below = [0, *accumulate(bin_.size for bin_ in self.bins)]

    def bin_at(self, target: float) -> int:
        """Return the index of the bin containing byte offset ``target``."""
        return min(bisect_right(self.bytes_below, target), len(self.bins)) - 1

    def edge_near(self, target: float) -> int:
        """Return the index of the bin edge closest to byte offset ``target``."""
        bin_index = self.bin_at(target)
        return min(
            bin_index,
            bin_index + 1,
            key=lambda edge: abs(self.bytes_below[edge] - target),
        )

    def misses(self, targets: list[float]) -> Iterator[tuple[Bin, float]]:
        """Yield each target's bin and the target's distance in bytes from the closest edge."""
        for target in targets:
            distance = abs(self.bytes_below[self.edge_near(target)] - target)
            yield self.bins[self.bin_at(target)], distance


def _plan_partitions(keys: DataFrame, num_shards: int, tolerance: float) -> list[dict]:
    """Return the start key, index, shard and ``base`` slot offset of each non-empty partition."""
    histogram = Histogram(keys, set())
    if not histogram.bins:
        return []
    (totals,) = histogram.bins
    parallelism = keys.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        totals.size / PARTITION_BYTES, totals.rows / TASK_ROWS.of(keys), parallelism
    )
    partitions_per_shard = min(
        math.ceil(num_tasks / num_shards), MAX_PIECES // num_shards
    )
    partition_bytes = totals.size / (num_shards * partitions_per_shard)
    targets = [
        index * partition_bytes for index in range(num_shards * partitions_per_shard)
    ]

    def get_max_error(index: int, bin_: Bin) -> float:
        if index % partitions_per_shard:
            return PARTITION_TOLERANCE * partition_bytes
        return max(
            tolerance * totals.size / num_shards,
            bin_.has_one_sort_key * totals.largest_row / 2,
        )

    while bins_to_split := {
        bin_
        for index, (bin_, error) in enumerate(histogram.misses(targets))
        if bin_.low != bin_.high and error > get_max_error(index, bin_)
    }:
        # Keep the edges around each target so that converged boundaries stay within tolerance.
        target_bin_indices = {histogram.bin_at(target) for target in targets}
        edges = {
            bin_.low
            for index in target_bin_indices
            for bin_ in histogram.bins[index : index + 2]
        }
        num_probes = min(PROBES_PER_PASS // len(bins_to_split), PROBES_PER_BIN)
        histogram = Histogram(
            keys, edges.union(*(bin_.probes(num_probes) for bin_ in bins_to_split))
        )

    boundaries = [0, *map(histogram.edge_near, targets[1:]), len(histogram.bins)]
    non_empty_indices = [
        index
        for index in range(len(targets))
        if boundaries[index] < boundaries[index + 1]
    ]
    row_offsets = [histogram.rows_below[boundary] for boundary in boundaries]
    return [
        {
            "start": _as_struct(histogram.bins[boundaries[index]].low),
            "piece": partition_id,
            "shard": index // partitions_per_shard,
            "base": row_offsets[index]
            - row_offsets[index - index % partitions_per_shard],
        }
        for partition_id, index in enumerate(non_empty_indices)
    ]


def _as_struct(key: SortKey) -> dict:
    return {"major": key[0], "minor": key[1]}


def _to_sorted_list_literal(items: list[dict], item_type: str) -> SortedArrayLiteral:
    return SortedArrayLiteral(
        from_json(lit(json.dumps(items)), f"array<{item_type}>"), len(items)
    )
