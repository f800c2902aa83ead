"""Tests for the error bounds of approximate queries and for range checksum comparison."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from mirrorproof import KeyRanges
from mirrorproof.jobs.exchange import save_key_filter
from mirrorproof.jobs.verification import spot_check
from mirrorproof.operators import summaries
from mirrorproof.operators.estimates import compute_split_keys
from mirrorproof.queries import estimates, locating, rows
from mirrorproof.queries import sql_parts as sql
from mirrorproof.sources.exports import Exports
from tests.support import (
    assert_matches_sql,
    assert_records,
    cells,
    frame,
    records,
    run_sql,
)

SIDES = ("source", "peer", "standby")


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def folder(request, samples) -> str:
    name = request.param
    return (
        str(samples / name) if name.startswith("sf") else request.getfixturevalue(name)
    )


def query_exact_rows(folder: str, statement: str) -> list[tuple]:
    return run_sql(folder, statement)[1]


def make_sequential_cells(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "format_string('%07d', id) AS row_key",
        "'a' AS family",
        "'' AS qualifier",
        "id AS ts",
        "X'' AS value",
    )


def test_approx_row_counts(spark, folder):
    expected = {}
    for side in SIDES:
        count_sql = f"SELECT family, count(DISTINCT row_key) FROM {side}_cells GROUP BY ROLLUP (1)"
        for family, count in query_exact_rows(folder, count_sql):
            expected[side, "table" if family is None else "family", family or ""] = (
                count
            )
    actual = estimates.approx_row_counts(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        assert row.estimated_rows == pytest.approx(expected[row[:3]], rel=0.05)


def test_approx_missing_rows(spark, folder):
    expected = Counter(query_exact_rows(folder, rows.MISSING_ROWS_SQL))
    actual = records(estimates.approx_missing_rows(spark, folder))
    assert actual <= expected
    assert actual.total() >= 0.97 * expected.total()


def test_key_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    key_filter = save_key_filter(
        make_sequential_cells(spark, 0, 100_000), str(tmp_path)
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 4 * 100_000
    )
    missing_df = summaries.find_keys_not_in_filter(
        make_sequential_cells(spark, 0, 200_000), key_filter
    )
    assert missing_df.where("row_key < '0100000'").count() == 0
    assert missing_df.count() > 99_800


def test_key_filter_ignores_order_and_duplicates(spark):
    df = make_sequential_cells(spark, 0, 30_000).coalesce(1)
    reordered_df = df.union(df).orderBy(df.ts.desc())
    assert records(summaries.key_filter(df)) == records(
        summaries.key_filter(reordered_df)
    )


def test_approx_replica_overlap(spark, folder):
    cell_sets = {
        side: set(query_exact_rows(folder, f"FROM {sql.newest(f'{side}_cells')}"))
        for side in SIDES
    }
    actual = estimates.approx_replica_overlap(spark, folder).collect()
    expected_pairs = [("peer", "standby"), ("source", "peer"), ("source", "standby")]
    assert sorted(row[:2] for row in actual) == expected_pairs
    for left, right, similarity in actual:
        intersection = cell_sets[left] & cell_sets[right]
        union = cell_sets[left] | cell_sets[right]
        assert similarity == pytest.approx(
            len(intersection) / len(union) if union else 1, abs=0.03
        )


def test_jaccard_similarity_is_exact_for_equal_and_disjoint_sets(spark):
    df = make_sequential_cells(spark, 0, 150_000)
    tables = {
        "a": df,
        "b": df.union(df).repartition(3),
        "c": make_sequential_cells(spark, -9, 0),
    }
    result_df = summaries.estimate_jaccard_similarities(
        {n: summaries.cell_sketch(t) for n, t in tables.items()}
    )
    assert_records(result_df, [("a", "b", 1.0), ("a", "c", 0.0), ("b", "c", 0.0)])


def test_sampled_verdict_counts_are_within_tolerance(spark, folder):
    exact_counts = Counter(
        verdict for _, verdict in query_exact_rows(folder, rows.CLASSIFY_ROWS_SQL)
    )
    actual = estimates.verify_sample(spark, folder).collect()
    assert sorted(row.verdict for row in actual) == ["BAD", "GOOD", "UPDATED"]
    for verdict, sampled, estimated in actual:
        assert estimated == 10 * sampled
        assert abs(estimated - exact_counts[verdict]) <= 30 + 15 * math.sqrt(
            exact_counts[verdict]
        )


def test_spot_check_samples_by_row_key_and_saves_correct_verdicts(
    spark, awkward, tmp_path
):
    exports = Exports(spark, awkward)
    sample_path = str(tmp_path / "sample")
    spot_check(exports.source, exports.peer, str(tmp_path), every=3)
    first_sample = records(spark.read.parquet(sample_path))
    assert first_sample and first_sample <= Counter(
        query_exact_rows(awkward, rows.CLASSIFY_ROWS_SQL)
    )
    spot_check(
        exports.source.union(exports.source), exports.standby, str(tmp_path), every=3
    )
    assert_records(
        spark.read.parquet(sample_path).select("row_key"),
        [(key,) for key, _ in first_sample],
    )


def test_approx_key_splits(spark, folder):
    keys = sorted(
        key
        for (key,) in query_exact_rows(
            folder, "SELECT DISTINCT row_key FROM source_cells"
        )
    )
    splits = sorted(estimates.approx_key_splits(spark, folder).collect())
    assert [split.split_no for split in splits] == (list(range(1, 32)) if keys else [])
    for split_no, key in splits:
        assert (
            abs(keys.index(key) + 1 - split_no * len(keys) / 32) <= 1 + len(keys) / 200
        )


def test_split_keys_handle_large_input_and_fewer_keys_than_ranges(spark):
    splits = dict(
        compute_split_keys(make_sequential_cells(spark, 0, 1_300_000), 4).collect()
    )
    assert [int(splits[n]) for n in (1, 2, 3)] == pytest.approx(
        [325e3, 650e3, 975e3], abs=6500
    )
    small_splits_df = compute_split_keys(make_sequential_cells(spark, 0, 2), 4)
    assert_records(small_splits_df, [(1, "0000000"), (2, "0000000"), (3, "0000001")])


def test_approx_lag_percentiles(spark, folder):
    lags_sql = (
        f"SELECT server, list_sort(list(lag_ms)) FROM {sql.SHIPMENTS} GROUP BY server"
    )
    lags = dict(query_exact_rows(folder, lags_sql))
    actual = estimates.approx_lag_percentiles(spark, folder).collect()
    assert sorted(row.server for row in actual) == sorted(lags)
    for server, count, *percentiles in actual:
        assert count == len(lags[server]) and percentiles == sorted(percentiles)
        for quantile, lag in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(lags[server], lag) + 1
            max_rank = bisect_right(lags[server], lag)
            tolerance = 1 + count / 200
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_range_checksums(spark, folder):
    result_df = locating.range_checksums(spark, folder)
    assert (
        result_df.where(
            "(source_digest = peer_digest) IS DISTINCT FROM in_sync"
        ).count()
        == 0
    )
    sync_status_df = result_df.drop("source_digest", "peer_digest")
    assert_matches_sql(sync_status_df, folder, locating.RANGES_IN_SYNC_SQL)


def test_checksum_detects_swapped_values_and_shifted_field_boundaries_but_ignores_history(
    spark,
):
    ranges = KeyRanges(
        frame(spark, [(n, key, None) for n, key in enumerate("abcd")], "key_ranges")
    )
    source = cells(
        spark, a="f:x@1=u f:y@1=v", b="f:gx@1=v", c="f:x@1=u f:x@2=v f:x@2=v"
    )
    peer = cells(spark, a="f:x@1=v f:y@1=u", b="fg:x@1=v", c="f:x@2=v")
    checksums = (summaries.compute_range_checksums(df, ranges) for df in (source, peer))
    result_df = summaries.compare_checksums(*checksums)
    assert_records(
        result_df.select("range_id", "in_sync"), enumerate([False, False, True, True])
    )
