"""Tests for verifying multiple scopes in a single pass: edge cases and shuffle behavior."""

import pytest

from mirrorproof import Scope
from mirrorproof.operators.breakdowns import verify_scopes
from mirrorproof.plans.limits import TASK_ROWS
from tests.support import (
    assert_records,
    frame,
    parse_cells,
    settings,
    collect_task_metrics,
)

RUNS = [("p", Scope()), ("p", Scope(families=("a",)))]


def table(spark, row_key_expr: str, qualifier_expr: str):
    """Generate 30,000 cell versions keyed by SQL expressions over ``id``."""
    return spark.sql(
        f"""SELECT string({row_key_expr}) AS row_key, 'a' AS family, string({qualifier_expr}) AS qualifier,
                id AS ts, X'00' AS value FROM range(30000)"""
    )


def measure_verify_shuffle_reads(spark, cells_df, rows: int) -> list[int]:
    """Verify a table against itself and return the number of shuffle records read per task."""

    def verify():
        assert_records(
            verify_scopes(cells_df, {"p": cells_df}, RUNS),
            [(0, rows, 0, 0), (1, rows, 0, 0)],
        )

    with settings(spark, {TASK_ROWS.setting: 5000}):
        metrics = collect_task_metrics(spark, verify)
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in metrics]


def test_unskewed_rows_are_shuffled_once(spark):
    assert (
        sum(
            measure_verify_shuffle_reads(
                spark, table(spark, "id DIV 6", "id"), rows=5000
            )
        )
        < 66_000
    )


def test_long_version_histories_are_aggregated_before_shuffle(spark):
    assert (
        sum(
            measure_verify_shuffle_reads(
                spark, table(spark, "id DIV 30", "id % 3"), rows=1000
            )
        )
        < 15_000
    )


@pytest.mark.parametrize("hot_key", ["'hot'", "string(X'FFFE')"])
def test_hot_row_versions_are_not_shuffled_to_single_task(spark, tmp_path, hot_key):
    table(spark, f"if(id < 15000, {hot_key}, string(id))", "0").write.parquet(
        f"{tmp_path}/cells"
    )
    assert (
        max(
            measure_verify_shuffle_reads(
                spark, spark.read.parquet(f"{tmp_path}/cells"), rows=15_001
            )
        )
        < 5000
    )


def test_verify_scopes_handles_null_fields_and_duplicates(spark):
    matching_cells = [(None, "a", None, 1, b"v"), ("stampless", "a", "x", None, None)]
    source = [
        *matching_cells,
        ("k", "a", None, 2, b"v"),
        ("j", "a", "x", 1, None),
        ("i", None, "x", 1, b""),
    ]
    peer = [
        *matching_cells,
        ("k", "a", None, 1, b"v"),
        *parse_cells(j="a:x@1=", extra="a:x@1=v"),
    ]
    counters_df = verify_scopes(
        frame(spark, 2 * source), {"p": frame(spark, peer)}, RUNS
    )
    assert_records(counters_df, [(0, 2, 1, 2), (1, 2, 1, 1)])
