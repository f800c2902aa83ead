"""Profile the size and shape of the replicas to plan a verification."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count_distinct,
    desc,
    expr,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import (
    COLUMN,
    COLUMN_NAME_FIELDS,
    ROW_KEY_FIELDS,
    VERSION_KEY_FIELDS,
)
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.ranking import rank_top_n
from mirrorproof.operators.scans import deduplicate_versions
from mirrorproof.operators.sides import compare_key_presence, union_cells_with_side
from mirrorproof.plans.joins import join_lookup, filter_by_keys
from mirrorproof.plans.spread import plan_shuffle
from mirrorproof.plans.staging import stage

# A hot row's salt buckets are hash-partitioned, so each task needs several for an even load.
PARTITIONS_PER_TASK = 16


def count_rows_by_range(
    source: DataFrame, peer: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Count rows per range on both replicas, with their ``difference``. Reads only the keys."""
    counts = (
        ranges.assign(compare_key_presence(source, peer))
        .groupBy("range_id")
        .agg(
            *aliased_columns(
                source_rows="count_if(on_source)", peer_rows="count_if(on_peer)"
            )
        )
    )
    all_ranges = ranges.for_every_range(counts, zero=["source_rows", "peer_rows"])
    return all_ranges.selectExpr("*", "source_rows - peer_rows AS difference")


def profile_families(replicas: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize rows, columns, versions, value bytes and timestamp range per ``side`` and family.

    Cells are shuffled once, with value lengths in place of values, and each non-hot row is counted
    within its partition. Only hot rows keep their keys while versions are rolled up into columns,
    rows and families. The few versions with conflicting value lengths pass through as separate
    ``disputed`` records, and only their values are re-read to find the greatest.
    """
    cells = union_cells_with_side(replicas)
    group_keys = ["side", "family"]
    conflict_keys_sql = f"array(NULL, struct({', '.join(VERSION_KEY_FIELDS)}))"
    version_stats = _compute_version_stats(cells).selectExpr(
        *group_keys,
        "hot",
        "opens_row",
        "opens_column",
        "if(hot, row_key, NULL) AS hot_row",
        "if(hot, qualifier, NULL) AS hot_qualifier",
        f"explode(slice({conflict_keys_sql}, 1, 1 + int(shortest < longest))) AS disputed",
        "if(shortest < longest, 0, longest) AS value_bytes",
        "1 AS version_count",
        "ts AS min_ts",
        "ts AS max_ts",
    )
    rollup_aggs = aliased_columns(
        version_count="sum(version_count)",
        value_bytes="sum(value_bytes)",
        min_ts="min(min_ts)",
        max_ts="max(max_ts)",
    )
    row_group_keys = [*group_keys, "disputed", "hot", "hot_row"]
    column_stats = version_stats.groupBy(*row_group_keys, "hot_qualifier").agg(
        *aliased_columns(
            row_count="count_if(opens_row)",
            column_count="if(hot, 1, count_if(opens_column))",
        ),
        *rollup_aggs,
    )
    row_stats = column_stats.groupBy(*row_group_keys).agg(
        *aliased_columns(
            row_count="if(hot, 1, sum(row_count))", column_count="sum(column_count)"
        ),
        *rollup_aggs,
    )
    count_aggs = aliased_columns(
        row_count="sum(row_count)", column_count="sum(column_count)"
    )
    family_stats = stage(
        row_stats.groupBy(*group_keys, "disputed").agg(*count_aggs, *rollup_aggs)
    ).frame

    conflicts = family_stats.where("disputed IS NOT NULL").select("side", "disputed.*")
    resolved = deduplicate_versions(filter_by_keys(cells, conflicts), within=["side"])
    resolved = resolved.groupBy(group_keys).agg(
        *aliased_columns(settled_bytes="sum(octet_length(value))")
    )
    return (
        family_stats.where("disputed IS NULL")
        .join(resolved, group_keys, "left")
        .withColumn("value_bytes", expr("value_bytes + coalesce(settled_bytes, 0)"))
        .drop("disputed", "settled_bytes")
    )


def find_widest_rows(source: DataFrame, peer: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` source rows by column count, with their size and peer column count.

    Widths are computed from keys alone. Values are shuffled only for top-N candidates.
    """
    source_widths = stage(_widths(source, "source_columns")).frame
    widest_rows = source_widths.orderBy(desc("source_columns")).take(top_n)
    min_width = min((row.source_columns for row in widest_rows), default=0)
    candidates = stage(source_widths.where(f"source_columns >= {min_width}"))
    sizes = (
        deduplicate_versions(
            join_lookup(source, candidates, ROW_KEY_FIELDS), within=["source_columns"]
        )
        .groupBy(*ROW_KEY_FIELDS, "source_columns")
        .agg(
            *aliased_columns(
                version_count="count(*)", value_bytes="sum(octet_length(value))"
            )
        )
    )
    peer_widths = _widths(
        filter_by_keys(peer, candidates.select(*ROW_KEY_FIELDS)), "peer_columns"
    )
    row_stats = sizes.join(peer_widths, "row_key", "left").fillna({"peer_columns": 0})
    return rank_top_n(
        row_stats, top_n, most=["source_columns", "version_count"], ties=ROW_KEY_FIELDS
    )


def _compute_version_stats(cells: DataFrame) -> DataFrame:
    """Return one record per side and version, with its ``shortest`` and ``longest`` value length.

    ``opens_row`` flags the first version per row and family, and ``opens_column`` the first per
    column. The flags are not valid for a ``hot`` row, whose versions are salted across all tasks.
    """
    shuffle_plan = plan_shuffle(cells, "row_key")
    num_salt_buckets = when(
        shuffle_plan.is_hot, shuffle_plan.tasks * PARTITIONS_PER_TASK
    ).otherwise(1)
    salt = pmod(xxhash64(*VERSION_KEY_FIELDS), num_salt_buckets)
    value_lengths = cells.select(
        "side",
        *VERSION_KEY_FIELDS,
        octet_length("value").alias("bytes"),
        salt.alias("piece"),
    )
    window_spec = "PARTITION BY row_key, piece, side, family ORDER BY qualifier, ts"
    row_number_sql = f"row_number() OVER ({window_spec})"
    measures = aliased_columns(
        opens_row=f"{row_number_sql} = 1",
        opens_column=f"{row_number_sql} = 1 OR NOT qualifier <=> lag(qualifier) OVER ({window_spec})",
        opens_version=f"{row_number_sql} = rank() OVER ({window_spec})",
        shortest=f"min(bytes) OVER ({window_spec} RANGE CURRENT ROW)",
        longest=f"max(bytes) OVER ({window_spec} RANGE CURRENT ROW)",
    )
    return (
        value_lengths.repartition(shuffle_plan.tasks, *ROW_KEY_FIELDS, "piece")
        .select(
            "side", *VERSION_KEY_FIELDS, shuffle_plan.is_hot.alias("hot"), *measures
        )
        .where("opens_version")
    )


def _widths(cells: DataFrame, alias: str) -> DataFrame:
    return cells.groupBy(*ROW_KEY_FIELDS).agg(
        count_distinct(*COLUMN_NAME_FIELDS).alias(alias)
    )
