"""Build and compare compact replica summaries: checksums, Bloom filters and sketches.

Each cluster summarizes its own replica, so no cells or keys are transferred between clusters.
"""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import CELL, ROW_KEY_FIELDS
from mirrorproof.operators.estimates import estimate_row_count
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.scans import newest_cells
from mirrorproof.operators.sides import union_with_side
from mirrorproof.plans.bloom import BloomFilterLayout
from mirrorproof.plans.joins import join_lookup

CELL_FIELDS = ", ".join(CELL)

# Gives the row key Bloom filter a false positive rate of about 1 in 2,000.
KEYS_PER_BLOCK = 12

# A cell sketch retains 2^14 hashes, so similarity estimates have a standard error of at most 0.004.
CELL_SKETCH_BITS = 14


def compute_range_checksums(cells: DataFrame, ranges: KeyRanges) -> DataFrame:
    """Return each range's column count (``columns``) and a 128-bit ``digest`` of its latest cells.

    Cell hashes are combined with XOR, so the result is independent of order and partitioning.
    The digest detects accidental corruption but is not cryptographically secure.
    """
    hash_aggs = {
        f"half_{seed}": f"bit_xor(xxhash64({seed}, {CELL_FIELDS}))" for seed in (1, 2)
    }
    checksums = (
        ranges.assign(newest_cells(cells))
        .groupBy("range_id")
        .agg(*aliased_columns(columns="count(*)", **hash_aggs))
    )
    digest_expr = " || ".join(f"lpad(hex({name}), 16, '0')" for name in hash_aggs)
    all_ranges = ranges.for_every_range(checksums, zero=["columns", *hash_aggs])
    return all_ranges.select(
        "range_id", "columns", *aliased_columns(digest=digest_expr)
    )


def compare_checksums(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return the source and peer checksums for each range, with an ``in_sync`` flag."""
    source, peer = (
        df.selectExpr(
            "range_id", f"columns AS {side}_columns", f"digest AS {side}_digest"
        )
        for side, df in (("source", source), ("peer", peer))
    )
    return source.join(peer, "range_id", "full").selectExpr(
        "range_id",
        "source_columns",
        "peer_columns",
        "source_digest",
        "peer_digest",
        "source_digest <=> peer_digest AS in_sync",
    )


def key_filter(cells: DataFrame) -> DataFrame:
    """Build a Bloom filter of the row keys, using about three bytes per key."""
    bloom = BloomFilterLayout(
        ROW_KEY_FIELDS, estimate_row_count(cells) // KEYS_PER_BLOCK + 1
    )
    return bloom.fill(cells).selectExpr("*", f"{bloom.blocks}L AS blocks")


def find_keys_not_in_filter(cells: DataFrame, filter_blocks: DataFrame) -> DataFrame:
    """Return the row keys of ``cells`` that are definitely absent from a ``key_filter`` result."""
    first_block = filter_blocks.select("blocks").first()
    bloom = BloomFilterLayout(ROW_KEY_FIELDS, first_block.blocks if first_block else 1)
    keys = (
        cells.select(*ROW_KEY_FIELDS).distinct().select(*ROW_KEY_FIELDS, bloom.block())
    )
    probed = join_lookup(keys, filter_blocks.drop("blocks"), ["bloom_block"], "left")
    return probed.where(~bloom.passes()).select(*ROW_KEY_FIELDS)


def cell_sketch(cells: DataFrame) -> DataFrame:
    """Return one record with a fixed-size Theta ``sketch`` of the latest cells."""
    sketch_expr = f"theta_sketch_agg(xxhash64({CELL_FIELDS}), {CELL_SKETCH_BITS})"
    return newest_cells(cells).agg(*aliased_columns(sketch=sketch_expr))


def estimate_jaccard_similarities(sketches: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the pairwise Jaccard ``similarity`` of a small number of named cell sketches."""

    def build_similarity_expr(left: str, right: str) -> str:
        # Both counts come from the union's sample, so equal sets give exactly 1.
        union = f"theta_union(`{left}`, `{right}`, {CELL_SKETCH_BITS})"
        intersection = (
            f"theta_intersection(theta_intersection(`{left}`, `{right}`), {union})"
        )
        ratio = f"try_divide(theta_sketch_estimate({intersection}), theta_sketch_estimate({union}))"
        return f"'{left}', '{right}', coalesce({ratio}, 1D)"

    pair_exprs = [
        build_similarity_expr(left, right) for left, right in combinations(sketches, 2)
    ]
    side_aggs = {
        side: f"max(sketch) FILTER (WHERE side = '{side}')" for side in sketches
    }
    stack_expr = f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (left_side, right_side, similarity)"
    return (
        union_with_side(sketches)
        .agg(*aliased_columns(**side_aggs))
        .selectExpr(stack_expr)
    )
