"""Link 64-bit fingerprints within a Hamming distance using a binary trie self-join."""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col

from mirrorproof.llm.arrays import counts_to_offsets, merge_roots, find_run_offsets
from mirrorproof.llm.tasks import prepare_workers
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.limits import TASK_ROWS
from mirrorproof.plans.staging import stage

BITS = 64
SUBTRIE = ("mask", "prefix")

# A subtrie of this depth or less has at most 65,536 leaves and is never split.
SHALLOW_LEVELS = 16

# Batch sizes for the leaves and node pairs that a task processes in one step.
LEAVES_PER_WALK = 1 << 15
PAIRS_PER_STEP = 1 << 15


def find_hamming_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return ``node, root`` edges that link fingerprints within ``max_distance`` bits.

    ``nodes`` holds distinct fingerprints in the ``node`` column. The edges form the same connected
    components as the full set of matching pairs.

    The bits are split into ``max_distance + 1`` blocks, so by the pigeonhole principle two matching
    fingerprints agree on at least one block. Using that block as the trie prefix puts them in the
    same subtrie, so each task only self-joins its own subtries. Subtries that are too large for one
    task are split recursively in the same way, without losing any pairs.
    """
    if not 0 <= max_distance < SHALLOW_LEVELS:
        raise ValueError(f"the distance must be from 0 to {SHALLOW_LEVELS - 1} bits")
    prepare_workers()

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves, offsets in _iter_complete_subtries(batches):
            # Flip the sign bit so that Spark's signed sort order matches the trie order.
            unsigned = leaves.view(np.uint64) ^ np.uint64(1 << BITS - 1)
            roots = np.arange(len(leaves))
            for left, right in find_close_pairs(unsigned, offsets, max_distance):
                roots = merge_roots(roots, left, right)
            is_linked = np.bincount(roots)[roots] > 1
            yield pa.record_batch(
                {"node": leaves[is_linked], "root": leaves[roots[is_linked]]}
            )

    return (
        _assign_subtries(nodes, max_distance + 1)
        .repartition(*SUBTRIE)
        .sortWithinPartitions(*SUBTRIE, "node")
        .mapInArrow(join_partition, "node bigint, root bigint")
    )


def find_close_pairs(
    leaves: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``max_distance`` bits in each sorted run.

    A run of distinct sorted values is an implicit binary trie: each node is an index range, and its
    children are the subranges whose next bit is 0 and 1. Nodes are traversed in pairs, tracking the
    Hamming distance between their prefixes. A pair that exceeds ``max_distance`` is pruned along
    with its descendants.
    """
    zeros_before = [
        counts_to_offsets(leaves >> bit & 1 == 0).astype(np.int32)
        for bit in range(BITS)
    ]
    starts, ends = offsets[:-1], offsets[1:]
    stack = [
        (BITS - 1, np.stack((starts, ends, starts, ends, 0 * starts)).astype(np.int32))
    ]
    while stack:
        bit, pairs = stack.pop()
        left, left_end, right, right_end, _ = pairs
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        left = left[is_leaf_pair]
        right = right[is_leaf_pair]
        is_match = (left < right) & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            child_pairs = _expand_child_pairs(
                pairs[:, ~is_leaf_pair], zeros_before[bit], max_distance
            )
            batch_starts = range(0, child_pairs.shape[1], PAIRS_PER_STEP)
            stack += [
                (bit - 1, child_pairs[:, start : start + PAIRS_PER_STEP])
                for start in batch_starts
            ]


def _expand_child_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs within ``max_distance``, without symmetric duplicates."""

    def split_node(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        middle = start + zeros_before[end] - zeros_before[start]
        return [(start, middle), (middle, end)]

    lefts, rights, distance = split_node(*pairs[:2]), split_node(*pairs[2:4]), pairs[4]
    child_pairs = np.hstack(
        [
            np.stack((*lefts[a], *rights[b], distance + (a ^ b)))
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    left, left_end, right, right_end, distance = child_pairs
    return child_pairs[
        :,
        (left < left_end)
        & (right < right_end)
        & (left <= right)
        & (distance <= max_distance),
    ]


def _assign_subtries(nodes: DataFrame, num_blocks: int) -> DataFrame:
    """Return a ``mask, prefix, node`` row for every subtrie in which a node must be compared."""
    finished_dfs, leaves, masks = [], nodes.selectExpr("0L AS mask", "node"), [0]
    while masks:
        # The number of masks depends on the number of blocks, not on the input size.
        map_entries = ", ".join(
            f"{mask}L, {_extended_masks_sql(mask, num_blocks)}" for mask in masks
        )
        leaves = leaves.selectExpr(f"explode(map({map_entries})[mask]) AS mask", "node")
        leaves = leaves.selectExpr("mask", "node & mask AS prefix", "node")
        sizes = (
            leaves.where(BITS - bit_count("mask") > SHALLOW_LEVELS)
            .groupBy(*SUBTRIE)
            .count()
        )
        oversized = stage(
            sizes.where(col("count") > TASK_ROWS.of(nodes)).drop("count"), True
        )
        if not oversized.rows:
            break
        finished_dfs.append(join_lookup(leaves, oversized, SUBTRIE, "left_anti"))
        leaves = stage(
            join_lookup(leaves, oversized, SUBTRIE, "left_semi"), as_table=True
        ).frame
        masks = [
            row.mask for row in oversized.frame.select("mask").distinct().collect()
        ]
    return reduce(DataFrame.unionByName, finished_dfs, leaves)


def _extended_masks_sql(mask: int, num_blocks: int) -> str:
    """Split the unset bits of ``mask`` into blocks and return a SQL array of ``mask | block``."""
    bits = np.int64(1) << np.arange(BITS)
    blocks = np.array_split(bits[bits & mask == 0], num_blocks)
    return f"array({', '.join(f'{mask | block.sum()}L' for block in blocks)})"


def _iter_complete_subtries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches into ``(leaves, offsets)`` chunks that hold only complete subtries."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            (buffer, [batch[name].to_numpy() for name in (*SUBTRIE, "node")])
        )
        starts = find_run_offsets(buffer[0], buffer[1])[:-1]
        # Keep the last subtrie buffered because it may continue in the next batch.
        for first, end in pairwise(find_run_offsets(starts[:-1] // LEAVES_PER_WALK)):
            yield buffer[2, starts[first] : starts[end]], starts[
                first : end + 1
            ] - starts[first]
        buffer = buffer[:, starts.max(initial=0) :]
    if buffer.size:
        yield buffer[2], np.array([0, buffer.shape[1]])
