"""Group mismatched rows into a few patterns for root cause analysis.

Each row is described by its earliest mismatched column: the symptom, family, location (server and
range) and day. A pattern specifies the symptom and any of the other dimensions. It is significant
if it has enough support, has high lift relative to its share of the table, and passes a test
corrected for multiple comparisons. Each row is assigned to the highest-scoring significant pattern
that it matches, falling back to the catch-all pattern for its symptom.
"""

import math
from itertools import product

from pyspark.sql import DataFrame

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.stamps import floor_timestamp
from mirrorproof.model import COLUMN, DAY_MS, ROW_KEY_FIELDS
from mirrorproof.operators.diffs import COLUMN_STATES, cell_diff
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.ranking import rank_top_n
from mirrorproof.operators.sides import compare_key_presence
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.staging import stage

DIMENSIONS = ("family", "server", "range_id", "day_ms")
ROW_SYMPTOMS = ("MISSING_ROW", "EXTRA_ROW")
SYMPTOMS = (*ROW_SYMPTOMS, *COLUMN_STATES)

# Upper bound on the probability that purely random mismatches produce a pattern.
FALSE_POSITIVE_RATE = 0.001

# The combinations of dimensions that a pattern can specify; the first is empty.
GROUPING_SETS = [
    family + location + day
    for family, location, day in product(
        [(), ("family",)], [(), ("server",), ("server", "range_id")], [(), ("day_ms",)]
    )
]

# A pattern is encoded as a JSON object of its dimension values. The empty one matches every row.
CATCH_ALL_PATTERN = "'{}'"


def assign_patterns(
    source: DataFrame,
    peer: DataFrame,
    ranges: KeyRanges,
    min_share: float,
    min_lift: float = 3.0,
) -> DataFrame:
    """Return each mismatched row from either side with its dimensions, ``symptom`` and ``pattern``.

    Every pattern except the catch-all contains at least ``min_share`` of the mismatched rows and
    matches at least ``min_lift`` times as many rows as expected by chance.
    """
    mismatches = stage(
        _with_range_and_day(_find_earliest_differences(source, peer), ranges)
    )
    min_rows = max(mismatches.rows * min_share, 2)

    # Rows with the same dimension values share a profile. Patterns are selected per profile
    # because profile cardinality stays low regardless of table size.
    profile_expr = f"to_json(struct({', '.join(DIMENSIONS)}))"
    profiles = mismatches.frame.groupBy("symptom", *DIMENSIONS).agg(
        *aliased_columns(rows="count(*)")
    )
    candidates = stage(
        _explode_patterns(profiles, "symptom", "rows", f"{profile_expr} AS profile")
    ).frame

    scored = _score_patterns(candidates, source, ranges)
    significant = scored.where(
        f"fitting >= {min_rows} AND lift >= {min_lift} AND surprise > 0"
    )
    best_matches = stage(
        join_lookup(candidates, significant, ["symptom", "pattern"])
        .groupBy("symptom", "profile", "rows")
        .agg(*aliased_columns(pattern="max_by(pattern, struct(surprise, pattern))"))
    ).frame
    # A pattern can lose rows to higher-scoring ones. If too few remain, they go to the catch-all.
    pattern_sizes = best_matches.groupBy("symptom", "pattern").agg(
        *aliased_columns(size="sum(rows)")
    )
    assignments = join_lookup(
        best_matches, pattern_sizes.where(f"size >= {min_rows}"), ["symptom", "pattern"]
    )
    profiled = mismatches.frame.selectExpr("*", f"{profile_expr} AS profile")
    return join_lookup(
        profiled, assignments, ["symptom", "profile"], "left"
    ).selectExpr(
        *mismatches.frame.columns, f"coalesce(pattern, {CATCH_ALL_PATTERN}) AS pattern"
    )


def summarize_mismatch_patterns(
    source: DataFrame, peer: DataFrame, ranges: KeyRanges, min_share: float = 0.005
) -> DataFrame:
    """Return one row per pattern, largest first. Unspecified dimensions are null.

    Every mismatched row is counted in exactly one ``row_count``. ``top_column`` is the most
    frequent earliest mismatched column among the pattern's rows.
    """
    dimensions_expr = "from_json(pattern, 'family string, server string, range_id bigint, day_ms bigint')"
    patterns = (
        assign_patterns(source, peer, ranges, min_share)
        .groupBy("symptom", "pattern", "column")
        .agg(
            *aliased_columns(
                rows="count(*)",
                first_ts="min(ts)",
                last_ts="max(ts)",
                key="min(row_key)",
            )
        )
        .groupBy("symptom", "pattern")
        .agg(
            *aliased_columns(
                row_count="sum(rows)",
                top_column="max_by(column, struct(rows, column))",
                first_ts="min(first_ts)",
                last_ts="max(last_ts)",
                example_key="min(key)",
            )
        )
    )
    # This is an upper bound on the number of patterns, so the top-N ranking drops none.
    max_patterns = int(1 / min_share) + 1 + len(SYMPTOMS)
    ranked = rank_top_n(
        patterns, max_patterns, most=["row_count"], ties=["symptom", "pattern"]
    )
    return ranked.selectExpr("*", f"{dimensions_expr} AS fixed").select(
        "place", "symptom", "fixed.*", *patterns.columns[2:]
    )


def _find_earliest_differences(source: DataFrame, peer: DataFrame) -> DataFrame:
    """Return each row's earliest mismatched column. Missing and extra rows have a null family."""
    earliest_expr = (
        "min(struct(greatest(source_ts, peer_ts) AS ts, family, qualifier, state))"
    )
    symptom_expr = """CASE WHEN NOT on_peer THEN 'MISSING_ROW' WHEN NOT on_source THEN 'EXTRA_ROW'
                 ELSE first.state END"""
    return (
        cell_diff(source, peer)
        .groupBy(*ROW_KEY_FIELDS)
        .agg(*aliased_columns(first=earliest_expr))
        .join(compare_key_presence(source, peer), "row_key")
        .selectExpr(
            *ROW_KEY_FIELDS,
            f"{symptom_expr} AS symptom",
            "if(on_source AND on_peer, first.family, NULL) AS family",
            "first.family || ':' || string(first.qualifier) AS column",
            "first.ts",
        )
    )


def _with_range_and_day(df: DataFrame, ranges: KeyRanges) -> DataFrame:
    return ranges.assign(df).withColumn("day_ms", floor_timestamp("ts", DAY_MS))


def _explode_patterns(profiles: DataFrame, *columns: str) -> DataFrame:
    """Explode each profile into one row per matching ``pattern``, keeping ``columns``."""
    pattern_exprs = (
        f"to_json(struct({', '.join(dims)}))" if dims else CATCH_ALL_PATTERN
        for dims in GROUPING_SETS
    )
    explode_expr = (
        f"explode(array_distinct(array({', '.join(pattern_exprs)}))) AS pattern"
    )
    return profiles.selectExpr(*columns, explode_expr)


def _score_patterns(
    candidates: DataFrame, source: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Compute the matching row count (``fitting``), ``lift`` and ``surprise`` per symptom and pattern.

    Under the null hypothesis, a symptom's rows are distributed like ``_build_baseline_population``.
    ``surprise`` is the Poisson log-likelihood ratio against it, minus a multiple-testing penalty.
    """
    exposure = (
        _with_range_and_day(_build_baseline_population(source), ranges)
        .groupBy("whole_row", *DIMENSIONS)
        .count()
    )
    baseline = _explode_patterns(exposure, "whole_row", "count").groupBy(
        "whole_row", "pattern"
    )
    baseline = stage(baseline.agg(*aliased_columns(exposed="sum(count)")))
    baseline_totals = baseline.frame.where(f"pattern = {CATCH_ALL_PATTERN}")
    bonferroni_penalty = math.log(
        max(baseline.rows, 1) * len(SYMPTOMS) / FALSE_POSITIVE_RATE
    )

    counts = candidates.groupBy("symptom", "pattern").agg(
        *aliased_columns(fitting="sum(rows)")
    )
    symptom_rates = (
        counts.where(f"pattern = {CATCH_ALL_PATTERN}")
        .selectExpr(
            "symptom", "fitting AS total", f"symptom IN {ROW_SYMPTOMS} AS whole_row"
        )
        .join(baseline_totals, "whole_row", "left")
        .selectExpr("symptom", "whole_row", "total / coalesce(exposed, 1) AS rate")
    )
    expected_expr = "(rate * coalesce(exposed, 1))"
    counts = join_lookup(counts, symptom_rates, ["symptom"])
    return join_lookup(counts, baseline, ["whole_row", "pattern"], "left").select(
        "symptom",
        "pattern",
        "fitting",
        *aliased_columns(
            lift=f"fitting / {expected_expr}",
            surprise=f"fitting * ln(fitting / {expected_expr}) - fitting + {expected_expr} - {bonferroni_penalty}",
        ),
    )


def _build_baseline_population(source: DataFrame) -> DataFrame:
    """Build the population of potential mismatches, described in the same way as actual ones.

    For ``whole_row`` symptoms, each row is counted once, dated by its earliest column. Otherwise it
    is counted once per family and day that contains the latest cell of one of its columns.
    """
    latest_cells = source.groupBy(*COLUMN).agg(*aliased_columns(ts="max(ts)"))
    family_days = stage(
        latest_cells.select(
            *ROW_KEY_FIELDS, "family", floor_timestamp("ts", DAY_MS).alias("ts")
        ).distinct()
    ).frame
    whole_rows = family_days.groupBy(*ROW_KEY_FIELDS).agg(
        *aliased_columns(ts="min(ts)", whole_row="true")
    )
    return family_days.selectExpr("*", "false AS whole_row").unionByName(
        whole_rows, allowMissingColumns=True
    )
