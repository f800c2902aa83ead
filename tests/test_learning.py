"""Tests for models on held-out data and for pattern detection on injected faults."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from mirrorproof import KeyRanges
from mirrorproof.learning.lag import LagModel, backtest
from mirrorproof.learning.patterns import summarize_mismatch_patterns
from mirrorproof.learning.triage import score_rows
from mirrorproof.model import DAY_MS, HOUR_MS
from mirrorproof.queries import learning, rows, verification
from mirrorproof.queries import sql_parts as sql
from mirrorproof.queries.migration import LAST_FULL_RUN_MS, TEST_REVIEWS_FROM
from mirrorproof.sources.exports import Exports
from tests.support import assert_records, cells, frame, records, run_sql

SHIPMENT_SCHEMA = "edit_id bigint, server string, ts bigint, lag_ms bigint"

LABELLED_ROWS_SQL = f"""
    SELECT row_key, CASE WHEN reviewed_at < '{TEST_REVIEWS_FROM}' THEN 'train'
        WHEN reviewed_at IS NOT NULL THEN 'test' ELSE 'none' END, needs_repair
    FROM ({rows.MISMATCH_REASONS_SQL}) LEFT JOIN (
        FROM row_reviews WHERE needs_repair IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY row_key ORDER BY reviewed_at DESC, review_id DESC) = 1) USING (row_key)"""


def test_triage_meets_auc_threshold_on_test_split(spark, samples):
    folder = str(samples / "sf0.01")
    scored_df = learning.learn_repair_triage(spark, folder)
    _, labelled_rows = run_sql(folder, LABELLED_ROWS_SQL)
    assert_records(scored_df.drop("score"), [row[:2] for row in labelled_rows])
    scores = dict(scored_df.drop("split").collect())
    assert 0 <= min(scores.values()) and max(scores.values()) <= 1
    negative_scores, positive_scores = (
        np.array(
            [
                scores[key]
                for key, *rest in labelled_rows
                if rest == ["test", needs_repair]
            ]
        )
        for needs_repair in (False, True)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, awkward):
    exports = Exports(spark, awkward)
    reviews_df = exports.read("row_reviews")
    ranges = KeyRanges(exports.ranges)
    held_out_keys = [
        key
        for key, split, _ in run_sql(awkward, LABELLED_ROWS_SQL)[1]
        if split == "test"
    ]
    flipped_label = reviews_df.needs_repair != reviews_df.row_key.isin(held_out_keys)
    flipped_df = reviews_df.withColumn("needs_repair", flipped_label)
    before, after = (
        records(score_rows(exports.source, exports.peer, ranges, df, TEST_REVIEWS_FROM))
        for df in (reviews_df, flipped_df.repartition(3))
    )
    assert held_out_keys and len({score for *_, score in before}) > 2
    assert before == after


@pytest.mark.parametrize("verdicts, score", [([], 1 / 2), ([True, None], 2 / 3)])
def test_triage_falls_back_to_prior_without_both_classes(spark, verdicts, score):
    reviews = [
        (n, "k", datetime(2025, 4, 1), verdict) for n, verdict in enumerate(verdicts)
    ]
    source = cells(spark, k="a:x@1=v")
    peer = frame(spark, [])
    ranges = KeyRanges(frame(spark, [], "key_ranges"))
    reviews = frame(spark, reviews, "row_reviews")
    scored_df = score_rows(source, peer, ranges, reviews, TEST_REVIEWS_FROM)
    assert_records(scored_df.drop("split"), [("k", score)])


def test_lag_model_outperforms_median_baseline(spark, samples):
    folder = str(samples / "sf0.01")
    base_sql = f"FROM {sql.SHIPMENTS} WHERE lag_ms > 0"
    predictions_df = learning.learn_shipping_lag(spark, folder)
    held_out_rows = run_sql(
        folder, f"SELECT edit_id, lag_ms {base_sql} AND ts >= {LAST_FULL_RUN_MS}"
    )[1]
    assert_records(predictions_df.drop("predicted_ms"), held_out_rows)
    [(median,)] = run_sql(
        folder, f"SELECT median(lag_ms) {base_sql} AND ts < {LAST_FULL_RUN_MS}"
    )[1]
    error_exprs = (
        expr(f"median(abs(ln({estimate} / lag_ms)))")
        for estimate in ("predicted_ms", median)
    )
    model_error, baseline_error = predictions_df.agg(*error_exprs).first()
    assert model_error <= 0.6 * baseline_error


def test_lag_model_ignores_outliers_and_handles_unseen_server(spark):
    typical_lags = {
        ("near", 0): 10,
        ("near", 12): 40,
        ("far", 0): 1000,
        ("far", 12): 4000,
    }
    training_rows = [
        (n, server, hour * HOUR_MS, DAY_MS if n % 10 == 0 else lag)
        for (server, hour), lag in typical_lags.items()
        for n in range(300)
    ]
    model = LagModel.fit(frame(spark, training_rows, SHIPMENT_SCHEMA))
    inputs = [
        (server, DAY_MS + hour * HOUR_MS)
        for server, hour in [*typical_lags, ("new", 5)]
    ]
    predictions = model.predict(
        frame(spark, inputs, "server string, ts bigint")
    ).collect()
    predicted_lags = {(row.server, row.ts): row.predicted_ms for row in predictions}
    assert [predicted_lags[key] for key in inputs[:4]] == pytest.approx(
        list(typical_lags.values()), rel=0.1
    )
    assert 10 < predicted_lags[inputs[4]] < 4000


def test_backtest_predicts_lag_without_training_data(spark):
    [prediction] = backtest(
        frame(spark, [(1, "north", 50, 7)], SHIPMENT_SCHEMA), split_ms=10
    ).collect()
    assert 0 < prediction.predicted_ms < float("inf")


def test_injected_faults_rank_as_top_patterns(spark):
    rng = random.Random(5)
    source, peer = [], []
    for n in range(8000):
        key, day = f"{n % 8}:{n}", rng.randrange(10)
        row_cells = [(key, family, "q", day * DAY_MS + n, b"v") for family in "abcde"]
        source += row_cells
        if n % 8 in (2, 3) and day == 4:
            continue
        if rng.random() < 0.05:
            row_cells = [
                (*cell[:4], b"damaged" if cell[1] == "c" else b"v")
                for cell in row_cells
            ]
        elif rng.random() < 0.005:
            row_cells = rng.sample(row_cells, 4)
        peer += row_cells
    ranges = KeyRanges(
        frame(spark, [(n, str(n), f"node{n // 2}") for n in range(8)], "key_ranges")
    )
    patterns_df = summarize_mismatch_patterns(
        frame(spark, source), frame(spark, peer), ranges, min_share=0.03
    )
    actual = sorted(patterns_df.collect())
    assert [pattern[:6] for pattern in actual] == [
        (1, "VALUE", "c", None, None, None),
        (2, "MISSING_ROW", None, "node1", None, 4 * DAY_MS),
        (3, "SOURCE_ONLY", None, None, None, None),
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_randomly_missing_rows_yield_only_catch_all_pattern(spark, samples, size):
    exports = Exports(spark, str(samples / size))
    peer = exports.source.where("pmod(xxhash64(row_key), 20) > 0")
    [catch_all] = summarize_mismatch_patterns(
        exports.source, peer, KeyRanges(exports.ranges)
    ).collect()
    assert catch_all[:6] == (1, "MISSING_ROW", None, None, None, None)


@pytest.mark.parametrize("exports", ["awkward", "empty"])
def test_patterns_count_each_mismatched_row_once(spark, request, exports):
    folder = request.getfixturevalue(exports)
    patterns = learning.cluster_mismatch_patterns(spark, folder).collect()
    mismatched_rows = run_sql(folder, verification.VERIFY_BOTH_DIRECTIONS_SQL)[1]
    assert sum(pattern.row_count for pattern in patterns) == len(mismatched_rows)
