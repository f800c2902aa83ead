"""Approximate queries based on sketches and samples. Tests verify the stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.jobs.exchange import save_cell_sketch, save_key_filter
from mirrorproof.jobs.verification import spot_check
from mirrorproof.operators.deliveries import lag_percentiles, get_shipped_edits
from mirrorproof.operators.estimates import estimate_row_counts, compute_split_keys
from mirrorproof.operators.summaries import (
    find_keys_not_in_filter,
    estimate_jaccard_similarities,
)
from mirrorproof.plans.staging import new_run_path
from mirrorproof.queries.migration import FIRST_WRITE_MS
from mirrorproof.sources.exports import Exports

SAMPLE_EVERY = 10
KEY_SLICES = 32


def approx_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate total and per-family row counts for all three replicas, to within 5 percent."""
    return estimate_row_counts(Exports(spark, folder).copies)


def approx_missing_rows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Find at least 97 percent of missing rows, with no false positives, via a peer key filter."""
    exports = Exports(spark, folder)
    key_filter = save_key_filter(exports.peer, out or new_run_path(spark, "peer-keys"))
    return find_keys_not_in_filter(exports.source, key_filter)


def approx_replica_overlap(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Estimate the pairwise Jaccard similarity of the replicas' latest cells, to within 0.03."""
    out = out or new_run_path(spark, "overlap")
    replicas = Exports(spark, folder).copies
    return estimate_jaccard_similarities(
        {
            side: save_cell_sketch(cells, f"{out}/{side}")
            for side, cells in replicas.items()
        }
    )


def verify_sample(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Estimate the three verification counters from a 10 percent sample of rows."""
    exports = Exports(spark, folder)
    out = out or new_run_path(spark, "sample")
    return spot_check(exports.source, exports.peer, out, SAMPLE_EVERY)


def approx_key_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that split the source into 32 equal ranges, to within 0.5 percent of its rows."""
    return compute_split_keys(Exports(spark, folder).source, KEY_SLICES)


def approx_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate replication lag percentiles per server, with at most 0.5 percent rank error."""
    return lag_percentiles(
        get_shipped_edits(Exports(spark, folder).edits, FIRST_WRITE_MS)
    )
