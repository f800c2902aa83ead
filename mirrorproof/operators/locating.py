"""Locate replication failures by key range and time window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.keys import common_prefix_length
from mirrorproof.functions.stamps import floor_timestamp
from mirrorproof.model import HOUR_MS, ROW_KEY_FIELDS, VERSION_KEY_FIELDS
from mirrorproof.operators.families import Families
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.sides import (
    pair_columns,
    compare_key_presence,
    compare_row_images,
)
from mirrorproof.plans.inline import inline_sorted_array
from mirrorproof.plans.limits import MAX_PIECES
from mirrorproof.plans.running import with_running_measures, cumulative_sum
from mirrorproof.plans.staging import stage

# Sorted keys are processed in blocks of this many buckets; only boundary keys are duplicated.
BUCKETS_PER_BLOCK = 64


def find_mismatched_key_ranges(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Find contiguous ranges of mismatched source keys, with total and missing row counts."""
    rows = stage(compare_row_images(source, peer).where("on_source"))
    # Gaps and islands: keys in the same range are preceded by the same number of identical rows.
    return (
        with_running_measures(
            rows, (), ROW_KEY_FIELDS, stretch=cumulative_sum("int(identical)")
        )
        .where("NOT identical")
        .groupBy("stretch")
        .agg(
            *aliased_columns(
                first_key="min(row_key)",
                last_key="max(row_key)",
                row_count="count(*)",
                missing_rows="count_if(NOT on_peer)",
            )
        )
        .drop("stretch")
    )


def plan_recopy_spans(source: DataFrame, peer: DataFrame, max_spans: int) -> DataFrame:
    """Plan up to ``max_spans`` source key spans covering all mismatched rows in the fewest bytes.

    A span runs from ``first_key`` to ``last_key`` inclusive, and ``value_bytes`` is the size of its
    latest source cells. The optimal plan excludes the largest gaps of identical rows by bytes,
    breaking ties by highest row count and then by key order.
    """
    if not 1 <= max_spans <= MAX_PIECES:
        raise ValueError(
            f"the number of spans must be from 1 to {MAX_PIECES}, not {max_spans}"
        )
    row_aggs = aliased_columns(
        identical="bool_and(source <=> peer)", size="sum(octet_length(source.value))"
    )
    rows = stage(
        pair_columns(source, peer)
        .groupBy(*ROW_KEY_FIELDS)
        .agg(*row_aggs)
        .where("size IS NOT NULL")
    )
    # Group each mismatched row with the gap of identical rows that follows it.
    mismatches = stage(
        with_running_measures(
            rows, (), ROW_KEY_FIELDS, nth=cumulative_sum("int(NOT identical)")
        )
        .where("nth > 0")
        .groupBy("nth")
        .agg(
            *aliased_columns(
                row_key="min(row_key)",
                size="sum(size)",
                gap_rows="count_if(identical)",
                gap_size="sum(if(identical, size, 0))",
            )
        )
    )
    gaps = mismatches.frame.where(f"gap_rows > 0 AND nth < {mismatches.rows}")
    largest_gaps = gaps.orderBy(desc("gap_size"), desc("gap_rows"), "nth").limit(
        max_spans - 1
    )
    span_id = inline_sorted_array(largest_gaps.select("nth"), max_spans).count_up_to(
        col("nth") - 1, "nth"
    )
    span_aggs = aliased_columns(
        first_key="min(row_key)",
        last_key="max(row_key)",
        row_count="sum(1 + gap_rows) - max_by(gap_rows, nth)",
        differing_rows="count(*)",
        value_bytes="sum(size) - max_by(gap_size, nth)",
    )
    return (
        mismatches.frame.withColumn("span", span_id)
        .groupBy("span")
        .agg(*span_aggs)
        .drop("span")
    )


def find_divergent_prefixes(
    source: DataFrame, peer: DataFrame, bucket_rows: int
) -> DataFrame:
    """Find the shortest key prefixes with at most ``bucket_rows`` keys and at least one mismatch.

    A prefix is too short exactly when two keys ``bucket_rows`` apart in sort order share it. Each
    key's prefix can therefore be derived from its neighbours in one pass, regardless of key length.
    """
    ranked = with_running_measures(
        stage(compare_row_images(source, peer)),
        (),
        ROW_KEY_FIELDS,
        rank=cumulative_sum("1"),
    )
    block_rows = bucket_rows * BUCKETS_PER_BLOCK
    block_bounds = [
        f"(rank + {offset}) DIV {block_rows}" for offset in (-bucket_rows, bucket_rows)
    ]
    window_spec = "PARTITION BY block ORDER BY rank"
    max_common_length_sql = (
        f"max(shared) OVER ({window_spec} ROWS {bucket_rows} PRECEDING)"
    )
    return (
        ranked.selectExpr("*", f"explode(sequence({', '.join(block_bounds)})) AS block")
        .selectExpr(
            "*", f"lead(row_key, {bucket_rows}) OVER ({window_spec}) AS far_key"
        )
        .withColumn("shared", common_prefix_length("row_key", "far_key"))
        .selectExpr(
            "*",
            f"substr(row_key, 1, coalesce({max_common_length_sql} + 1, 0)) AS prefix",
        )
        .where(f"block = rank DIV {block_rows}")
        .groupBy("prefix")
        .agg(
            *aliased_columns(
                row_count="count(*)", differing_rows="count_if(NOT identical)"
            )
        )
        .where("differing_rows > 0")
    )


def find_outage_windows(
    source: DataFrame, peer: DataFrame, ranges: KeyRanges, families: Families
) -> DataFrame:
    """Find consecutive hours in which over half of a server's versions never reached the peer."""
    versions = compare_key_presence(
        families.replicated(source), families.replicated(peer), VERSION_KEY_FIELDS
    )
    outage_hours = stage(
        ranges.assign(versions.where("on_source"))
        .groupBy("server", floor_timestamp("ts", HOUR_MS).alias("hour_ms"))
        .agg(*aliased_columns(versions="count(*)", absent="count_if(NOT on_peer)"))
        .where("absent * 2 > versions")
    ).where("server IS NOT NULL")
    return (
        with_running_measures(
            outage_hours, ["server"], ["hour_ms"], nth=cumulative_sum("1")
        )
        .groupBy("server", *aliased_columns(outage=f"hour_ms DIV {HOUR_MS} - nth"))
        .agg(
            *aliased_columns(
                start_ms="min(hour_ms)",
                end_ms=f"try_add(max(hour_ms), {HOUR_MS})",
                version_count="sum(versions)",
                absent_versions="sum(absent)",
            )
        )
        .drop("outage")
    )
