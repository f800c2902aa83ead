"""Machine learning queries. Tests validate them using held-out accuracy and injected faults."""

from pyspark.sql import DataFrame, SparkSession

from mirrorproof.learning.lag import backtest
from mirrorproof.learning.patterns import summarize_mismatch_patterns
from mirrorproof.learning.triage import score_rows
from mirrorproof.operators.deliveries import get_shipped_edits
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.queries.migration import (
    FIRST_WRITE_MS,
    LAST_FULL_RUN_MS,
    TEST_REVIEWS_FROM,
)
from mirrorproof.sources.exports import Exports


def learn_repair_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Train on operator reviews and predict each mismatched row's probability of needing repair."""
    exports = Exports(spark, folder)
    ranges = KeyRanges(exports.ranges)
    reviews_df = exports.read("row_reviews")
    return score_rows(
        exports.source, exports.peer, ranges, reviews_df, TEST_REVIEWS_FROM
    )


def learn_shipping_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier edits and compare predicted and actual replication lag for recent edits."""
    return backtest(
        get_shipped_edits(Exports(spark, folder).edits, FIRST_WRITE_MS),
        LAST_FULL_RUN_MS,
    )


def cluster_mismatch_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster mismatched rows by symptom, family, server and day."""
    exports = Exports(spark, folder)
    return summarize_mismatch_patterns(
        exports.source, exports.peer, KeyRanges(exports.ranges)
    )
