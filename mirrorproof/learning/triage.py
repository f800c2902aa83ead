"""Predict which mismatched rows need repair, using operator reviews as training labels."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import ROW_KEY_FIELDS
from mirrorproof.operators.diffs import COLUMN_STATES, cell_diff
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.sides import pivot_by_side
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.staging import Staged, stage

FAMILY_BUCKETS = 16
TRAINING_ROWS_PER_TASK = 100_000

IS_PENDING = "state IN ('SOURCE_ONLY', 'PEER_BEHIND')"

# Features aggregated over the mismatched columns of a row.
DIFFERENCE_FEATURES = {
    **{state.lower(): f"count_if(state = '{state}')" for state in COLUMN_STATES},
    "restamped": "count_if(same_value)",
    "first_owed_ts": f"min(source_ts) FILTER (WHERE {IS_PENDING})",
    "last_owed_ts": f"max(source_ts) FILTER (WHERE {IS_PENDING})",
    "widest_gap": "max(double(source_ts) - double(peer_ts))",
    "owed_family_coverage": f"max(family_coverage) FILTER (WHERE {IS_PENDING})",
    **{
        f"family_{bucket}": f"count_if(pmod(xxhash64(family), {FAMILY_BUCKETS}) = {bucket})"
        for bucket in range(FAMILY_BUCKETS)
    },
}

# Row-level features. If later writes have replicated, a pending write is lost rather than delayed.
ROW_FEATURES = {
    "on_peer": "peer_last_ts IS NOT NULL",
    "source_last_ts": "source_last_ts",
    "overtaken_by": "double(peer_last_ts) - double(first_owed_ts)",
    "peer_lead": "double(peer_last_ts) - double(source_last_ts)",
}

# Features aggregated over all source rows, per range and per server.
LOCATION_FEATURES = {
    "differing": "count(differs) / count(*)",
    "missing": "count_if(peer_last_ts IS NULL) / count(*)",
}


def score_rows(
    source: DataFrame,
    peer: DataFrame,
    ranges: KeyRanges,
    reviews: DataFrame,
    test_from: datetime,
) -> DataFrame:
    """Return ``row_key, split, score`` for every source row that differs on the peer.

    ``score`` is the probability that the row needs repair, predicted by a random forest trained on
    rows last reviewed before ``test_from`` (UTC). Rows reviewed later form the 'test' split and
    their labels do not affect any score. Unlabelled rows are in the 'none' split.
    """
    features = build_row_features(source, peer, ranges)
    labelled = features.join(labels(reviews, test_from), "row_key", "left")
    dataset = stage(labelled.fillna({"split": "none"})).frame
    scored = _fit_and_score(stage(dataset.where("split = 'train'")), dataset)
    return scored.select(*ROW_KEY_FIELDS, "split", "score")


def labels(reviews: DataFrame, test_from: datetime) -> DataFrame:
    """Derive a binary ``label`` and a ``split`` from each key's latest review with a decision."""
    split_expr = f"if(latest.reviewed_at < TIMESTAMP_NTZ '{test_from.isoformat()}', 'train', 'test')"
    return (
        reviews.where("needs_repair IS NOT NULL")
        .groupBy(*ROW_KEY_FIELDS)
        .agg(
            *aliased_columns(latest="max(struct(reviewed_at, review_id, needs_repair))")
        )
        .select(
            *ROW_KEY_FIELDS,
            *aliased_columns(label="double(latest.needs_repair)", split=split_expr),
        )
    )


def build_row_features(
    source: DataFrame, peer: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Build an array of diff, timing and location ``features`` for each mismatched source row."""
    coverage = pivot_by_side(
        ["family"], "count(*)", source=source, peer=peer
    ).selectExpr("family", "try_divide(peer, source) AS family_coverage")
    differences = (
        join_lookup(stage(cell_diff(source, peer)).frame, coverage, ["family"])
        .groupBy(*ROW_KEY_FIELDS)
        .agg(*aliased_columns(differs="true", **DIFFERENCE_FEATURES))
    )
    latest_timestamps = pivot_by_side(
        ROW_KEY_FIELDS, "max(ts)", source_last_ts=source, peer_last_ts=peer
    )
    with_ranges = ranges.assign(latest_timestamps.where("source_last_ts IS NOT NULL"))
    source_rows = stage(with_ranges.join(differences, "row_key", "left")).frame

    mismatches, features = source_rows.where("differs"), [
        *DIFFERENCE_FEATURES,
        *ROW_FEATURES.values(),
    ]
    for location_col in ("range_id", "server"):
        rate_exprs = {
            f"{location_col}_{name}": sql for name, sql in LOCATION_FEATURES.items()
        }
        mismatches = join_lookup(
            mismatches,
            source_rows.groupBy(location_col).agg(*aliased_columns(**rate_exprs)),
            [location_col],
            "left",
        )
        features += rate_exprs
    features_sql = ", ".join(f"coalesce(double({feature}), -1)" for feature in features)
    return mismatches.selectExpr(*ROW_KEY_FIELDS, f"array({features_sql}) AS features")


def _fit_and_score(training: Staged, dataset: DataFrame) -> DataFrame:
    num_positives = training.frame.where("label = 1").count()
    if num_positives in (0, training.rows):
        return dataset.withColumn(
            "score", lit((num_positives + 1) / (training.rows + 2))
        )

    # Bootstrap sampling depends on row position, so repartition and sort for reproducible training.
    examples = (
        training.frame.repartition(
            training.rows // TRAINING_ROWS_PER_TASK + 4, *ROW_KEY_FIELDS
        )
        .sortWithinPartitions(*ROW_KEY_FIELDS)
        .withColumn("features", array_to_vector("features"))
    )
    # Regression on 0/1 labels predicts the fraction of positives in a leaf, i.e. a probability.
    forest = RandomForestRegressor(
        predictionCol="score", numTrees=48, maxDepth=8, minInstancesPerNode=2, seed=1
    )
    return forest.fit(examples).transform(
        dataset.withColumn("features", array_to_vector("features"))
    )
