"""Shared fixtures: the Spark session, sample exports and synthetic exports."""

import os
from pathlib import Path

import pytest

from mirrorproof.plans.limits import BROADCAST_BYTES, INLINE_ROWS, TASK_ROWS
from mirrorproof.session import session_builder
from tests.made_up import make_edge_case_tables, write_exports
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("mirrorproof tests")
        # Allow two attempts per task so that failed tasks are retried, as on a cluster.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the time zone, so run the tests in one far from UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Create a small export directory with edge-case keys, timestamps, values and edits."""
    return write_exports(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Create an export directory with ranges, families and requests, but no cells or edits."""
    metadata_tables = ("key_ranges", "column_families", "verify_requests")
    tables = {
        name: rows if name in metadata_tables else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_exports(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds so that small tables use the query plans for large, skewed tables."""
    with settings(spark, {TASK_ROWS.setting: 16, BROADCAST_BYTES.setting: 0}):
        yield


@pytest.fixture
def nothing_inlined(spark, tight_limits):
    """Apply ``tight_limits`` and disable inlining of lookup tables."""
    with settings(spark, {INLINE_ROWS.setting: 0}):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    """Run a test under both default and tight limits to cover both kinds of query plan."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")
