"""Fast estimates from sketches and samples, for when an exact computation is too expensive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, explode, lit

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.functions.keys import hash_sample_predicate
from mirrorproof.model import ROW_KEY_FIELDS, VERDICTS
from mirrorproof.operators.sides import union_cells_with_side
from mirrorproof.operators.verdicts import classify_rows
from mirrorproof.plans.running import with_running_measures, cumulative_sum
from mirrorproof.plans.staging import stage

# A HyperLogLog sketch of the row keys, with a standard error of 0.8 percent. Keys are hashed
# first because the sketch would skip an empty key.
KEY_SKETCH_SQL = "hll_sketch_agg(xxhash64(row_key), 14)"


def estimate_row_count(cells: DataFrame) -> int:
    """Estimate a table's row count for sizing. The result is deterministic for a set of keys."""
    return cells.agg(approx_count_distinct("row_key")).first()[0]


def estimate_row_counts(replicas: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``estimated_rows`` per ``side``, at both 'table' and 'family' ``scope``."""
    family_sketches = (
        union_cells_with_side(replicas)
        .groupBy("side", "family")
        .agg(*aliased_columns(keys=KEY_SKETCH_SQL))
    )
    # Add a record with a null sketch per side so that an empty replica reports a total of 0.
    all_sides = family_sketches.sparkSession.range(1).select(
        explode(lit([*replicas])).alias("side")
    )
    return (
        family_sketches.unionByName(all_sides, allowMissingColumns=True)
        .groupingSets([["side"], ["side", "family"]], "side", "family")
        .agg(
            *aliased_columns(
                whole="grouping(family) = 1",
                rows="hll_sketch_estimate(hll_union_agg(keys))",
            )
        )
        .where("whole OR family IS NOT NULL")
        .selectExpr(
            "side",
            "if(whole, 'table', 'family') AS scope",
            "coalesce(family, '') AS family",
            "rows AS estimated_rows",
        )
    )


def compute_split_keys(cells: DataFrame, num_ranges: int) -> DataFrame:
    """Return the ``num_ranges - 1`` row keys that split a table into nearly equal row counts.

    All distinct keys are ranked, in chunks, so a wide row has the same weight as any other.
    """
    keys = stage(cells.select(*ROW_KEY_FIELDS).distinct())
    key_count = max(keys.rows, 1)
    # Split n is the first key whose rank reaches n / num_ranges of the key count.
    return (
        with_running_measures(keys, (), ROW_KEY_FIELDS, rank=cumulative_sum("1"))
        .selectExpr(
            "row_key",
            f"(rank - 1) * {num_ranges} DIV {key_count} + 1 AS first_split",
            f"least(rank * {num_ranges} DIV {key_count}, {num_ranges - 1}) AS last_split",
        )
        .where("first_split <= last_split")
        .selectExpr(
            "explode(sequence(int(first_split), int(last_split))) AS split_no",
            "row_key AS split_key",
        )
    )


def sample_verdicts(source: DataFrame, peer: DataFrame, sample_every: int) -> DataFrame:
    """Return ``row_key, verdict`` for a hash sample of one in ``sample_every`` rows.

    Both replicas are filtered at the scan.
    """
    is_sampled = hash_sample_predicate(sample_every, ROW_KEY_FIELDS, "spot check")
    return classify_rows(source.where(is_sampled), peer.where(is_sampled)).select(
        *ROW_KEY_FIELDS, "verdict"
    )


def extrapolate(verdicts: DataFrame, sample_every: int) -> DataFrame:
    """Count ``sampled_rows`` per verdict and scale to ``estimated_rows`` for the whole table."""
    counts = verdicts.agg(
        *aliased_columns(**{v: f"count_if(verdict = '{v}')" for v in VERDICTS})
    )
    counts_by_verdict = counts.unpivot([], list(VERDICTS), "verdict", "sampled_rows")
    return counts_by_verdict.selectExpr(
        "*", f"sampled_rows * {sample_every} AS estimated_rows"
    )
