"""Tests that every query with reference SQL exactly matches the DuckDB result."""

import pytest

from mirrorproof.queries.catalog import QUERIES
from tests.support import assert_matches_sql

EXACT_QUERY_NAMES = [name for name, query in QUERIES.items() if query.sql]


def assert_query_matches_sql(spark, name: str, folder: str) -> None:
    assert_matches_sql(QUERIES[name].run(spark, folder), folder, QUERIES[name].sql)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_sample_exports(spark, samples, name):
    assert_query_matches_sql(spark, name, str(samples / "sf0.001"))


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward, tight_limits, name
):
    assert_query_matches_sql(spark, name, awkward)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_query_matches_sql(spark, name, empty)


@pytest.mark.parametrize(
    "name", ["count_rows_by_range", "cutover_readiness", "scan_retained"]
)
def test_matches_sql_with_lookup_tables_too_large_to_inline(
    spark, awkward, nothing_inlined, name
):
    assert_query_matches_sql(spark, name, awkward)
