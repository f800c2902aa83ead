"""Tests for column family profiling: edge cases and shuffle behavior."""

import pytest

from mirrorproof.operators.profiles import profile_families
from tests.support import assert_records, frame, collect_task_metrics


def collect_profile_metrics(
    spark, row_key_expr: str, qualifier_expr: str, rows: int, columns: int
) -> list[dict]:
    """Return task metrics from profiling 60,000 cell versions keyed by SQL expressions over ``id``."""
    cells_df = spark.sql(
        f"""SELECT string({row_key_expr}) AS row_key, 'a' AS family, string({qualifier_expr}) AS qualifier,
                59999 - id AS ts, X'00' AS value FROM range(60000)"""
    )
    expected = [("source", "a", rows, columns, 60_000, 60_000, 0, 59_999)]
    return collect_task_metrics(
        spark, lambda: assert_records(profile_families({"source": cells_df}), expected)
    )


def test_unskewed_rows_are_shuffled_once(spark):
    metrics = collect_profile_metrics(
        spark, "id DIV 6", "id % 3", rows=10_000, columns=30_000
    )
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in metrics
        )
        < 62_000
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_row_versions_are_distributed_across_tasks(spark, hot_key):
    metrics = collect_profile_metrics(
        spark, f"if(id < 30000, {hot_key}, id)", "0", rows=30_001, columns=30_001
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in metrics)
        < 15_000
    )


def test_profile_counts_null_keys_and_duplicates_once_and_ignores_null_values(
    spark, any_limits
):
    wide_row_cells = [
        ("wide", "a", qualifier, ts, b"vv")
        for qualifier in ("x", None)
        for ts in range(30)
    ]
    edge_cases = [
        ("wide", "a", None, 0, b"w"),
        (None, "a", None, None, b"aaa"),
        (None, "a", None, None, b"b"),
        (None, "a", None, None, None),
        (None, "a", None, 1, b"cc"),
        (None, "a", "", 1, b""),
        ("", "a", "x", -1, None),
        ("k", "b", "x", None, None),
        ("k", None, "x", 2, b"dd"),
    ]
    replicas = {
        "source": frame(spark, 2 * (wide_row_cells + edge_cases)),
        "peer": frame(spark, wide_row_cells),
    }
    assert_records(
        profile_families({**replicas, "standby": frame(spark, [])}),
        [
            ("source", "a", 2, 4, 63, 120, 0, 29),
            ("source", None, 1, 1, 1, 2, 2, 2),
            ("peer", "a", 1, 2, 60, 120, 0, 29),
        ],
    )
