"""Tests for the verdict rules against hand-computed cases and the brute-force reference."""

import random
from itertools import combinations, product

import pytest

from mirrorproof import Scope, classify_rows, count_verdicts, explain_rows, scan
from mirrorproof.operators import breakdowns, images, listings
from mirrorproof.operators.families import Families
from mirrorproof.operators.requests import RUNS_PER_PASS, verify_requests
from mirrorproof.operators.verdicts import DIGEST_CONF_KEY
from tests import brute_force
from tests.made_up import COLUMN_FAMILIES, TIMESTAMPS, damaged, random_cells
from tests.support import (
    assert_records,
    cells,
    frame,
    records,
    settings,
    collect_task_metrics,
)

# Source row, peer row, verdict, reason.
CASES = {
    "record_order": ("a:x@10=1 b:y@10=2", "b:y@10=2 a:x@10=1", "GOOD", "NONE"),
    "history_is_not_compared": ("a:x@10=1 a:x@20=2", "a:x@20=2", "GOOD", "NONE"),
    "greater_value_wins_a_tie": (
        "a:x@10=1 a:x@10=2 a:x@10=2",
        "a:x@10=2",
        "GOOD",
        "NONE",
    ),
    "empty_qualifier_and_value": ("a:@10=", "a:@10=", "GOOD", "NONE"),
    "behind": ("a:x@20=2", "a:x@10=1", "BAD", "TIMESTAMP"),
    "behind_with_equal_values": ("a:x@20=1", "a:x@10=1", "BAD", "TIMESTAMP"),
    "shorter_and_stale": ("a:x@20=2 b:y@10=2", "a:x@10=1", "BAD", "CELL_COUNT"),
    "one_stale_cell_is_enough": (
        "a:x@10=1 b:y@20=2",
        "a:x@20=9 b:y@10=1",
        "BAD",
        "TIMESTAMP",
    ),
    "shifts_that_cancel": ("a:v@10=0 a:x@20=2", "a:w@10=0 a:x@10=1", "BAD", "COLUMN"),
    "ahead": ("a:x@10=1", "a:x@20=2", "UPDATED", "TIMESTAMP"),
    "missing": ("a:x@10=1", "", "UPDATED", "MISSING_ROW"),
    "damaged": ("a:x@10=1", "a:x@10=9", "UPDATED", "VALUE"),
    "lost_column": ("a:x@10=1 b:y@10=2", "a:x@10=1", "UPDATED", "CELL_COUNT"),
    "extra_column": ("a:x@10=1", "a:x@10=1 b:y@10=2", "UPDATED", "CELL_COUNT"),
    "extra_column_hides_lag": (
        "a:x@20=2",
        "a:w@10=0 a:x@10=1",
        "UPDATED",
        "CELL_COUNT",
    ),
    "lost_column_hides_lag": ("a:w@10=0 a:x@20=2", "a:x@10=1", "UPDATED", "CELL_COUNT"),
}

# Scope, source row, peer row, verdict; None if the row is out of scope.
SCOPED_CASES = [
    (Scope(families=("a",)), "a:x@10=1 b:y@10=2", "a:x@10=1 b:y@10=2", "UPDATED"),
    (Scope(families=("b",)), "a:x@10=1 b:y@20=2", "a:x@10=1 b:y@10=1", "UPDATED"),
    (Scope(families=("b",)), "a:x@10=1", "a:x@10=1", None),
    (Scope(10, 20), "a:x@10=1", "a:x@10=1", "GOOD"),
    (Scope(10, 20), "a:x@20=1", "a:x@20=1", None),
    (Scope(5, 15), "a:x@10=1 a:x@20=2", "a:x@10=1 a:x@20=2", "UPDATED"),
    (Scope(5, 15), "a:x@10=1 a:x@20=2", "a:x@10=1", "GOOD"),
    (Scope(15), "a:x@10=1 b:y@20=2", "a:x@10=1 b:y@20=2", "UPDATED"),
]


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(7)
    source = random_cells(rng)
    return source, damaged(rng, source)


def test_verdicts_match_hand_computed_cases(spark):
    source = cells(spark, **{name: case[0] for name, case in CASES.items()})
    peer = cells(
        spark, peer_only="a:x@10=1", **{name: case[1] for name, case in CASES.items()}
    )
    expected = [(name, *case[2:], bool(case[1])) for name, case in CASES.items()]
    assert_records(explain_rows(source, peer), expected)


@pytest.mark.parametrize("scope, source, peer, verdict", SCOPED_CASES)
def test_scope_filters_only_source(spark, scope, source, peer, verdict):
    rows = classify_rows(cells(spark, k=source), cells(spark, k=peer), scope)
    assert [row.verdict for row in rows.collect()] == ([verdict] if verdict else [])


def test_all_four_column_differences_match_brute_force(spark):
    old = (1, b"v")
    new = (2, b"v")
    conflicting = (1, b"w")
    states = [
        (old, old),
        (old, None),
        (None, old),
        (new, old),
        (old, new),
        (old, conflicting),
    ]
    source, peer = [], []
    for n, row in enumerate(product(states, repeat=4)):
        for column, pair in zip([("a", "x"), ("a", "xx"), ("aa", ""), ("b", "a")], row):
            for table, cell in zip((source, peer), pair):
                table += [(str(n), *column, *cell)] if cell else []

    peer_images = brute_force.build_row_images(peer)
    pairs = [
        (key, image, peer_images.get(key, []))
        for key, image in brute_force.build_row_images(source).items()
    ]
    assert_records(
        explain_rows(frame(spark, source), frame(spark, peer)).drop("on_peer"),
        [
            (key, brute_force.verdict(*rows), brute_force.reason(*rows))
            for key, *rows in pairs
        ],
    )


def test_value_hashing_preserves_verdicts_with_tied_timestamps(spark, any_limits):
    versions = [(2, b"x" * 40 + bytes([n])) for n in range(3)]
    versions += [(2, b"x"), (2, b"y"), (-(2**40), b"z" * 40)]
    histories = [subset for size in range(4) for subset in combinations(versions, size)]
    source, peer = [], []
    for n, pair in enumerate(product(histories, repeat=2)):
        for table, history in zip((source, peer), pair):
            table += [(str(n), "a", "x", *version) for version in history * 2]

    peer_images = brute_force.build_row_images(peer)
    pairs = [
        (key, image, peer_images.get(key, []))
        for key, image in brute_force.build_row_images(source).items()
    ]
    with settings(spark, {DIGEST_CONF_KEY: True}):
        result = explain_rows(frame(spark, source), frame(spark, peer))
    assert_records(
        result.drop("on_peer"),
        [
            (key, brute_force.verdict(*rows), brute_force.reason(*rows))
            for key, *rows in pairs
        ],
    )


@pytest.mark.parametrize("scope", [Scope(), Scope(1), Scope(families=("a",))])
def test_value_hashing_avoids_shuffling_raw_values(spark, scope):
    rng, value_size = random.Random(8), 20_000
    source = [(str(n), "a", "x", 5, rng.randbytes(value_size)) for n in range(200)]
    peer = [*source[2:], ("0", "a", "x", 5, b"damaged"), ("1", "a", "x", 4, b"stale")]

    def verify():
        rows = classify_rows(frame(spark, source), frame(spark, peer), scope)
        assert_records(count_verdicts(rows), [(198, 1, 1)])

    with settings(spark, {DIGEST_CONF_KEY: True}):
        writes = [
            task["Shuffle Write Metrics"]
            for task in collect_task_metrics(spark, verify)
        ]
    assert sum(write["Shuffle Bytes Written"] for write in writes) < 10 * value_size


@pytest.mark.parametrize("added, verdict", [("q0700+", "BAD"), ("q0950+", "UPDATED")])
def test_position_offset_propagates_across_wide_row_chunks(
    spark, tight_limits, added, verdict
):
    # The peer lacks column 3 and is stale at 900; an extra column in between realigns positions.
    source = [("wide", "f", f"q{n:04}", 5, b"source") for n in range(1000)]
    peer = [
        ("wide", "f", f"q{n:04}", 4 if n == 900 else 5, b"peer")
        for n in range(1000)
        if n != 3
    ]
    source = frame(spark, source)
    peer = frame(spark, [*peer, ("wide", "f", added, 5, b"")])
    assert_records(classify_rows(source, peer), [("wide", verdict, 5)])
    expected_bad_rows = [("wide", 900, "f", "q0900", 5, 4)] if verdict == "BAD" else []
    assert_records(listings.bad_rows(source, peer), expected_bad_rows)


def test_binary_keys_compare_as_unsigned_bytes(spark, any_limits):
    schema = "row_key binary, family string, qualifier binary, ts bigint, value string"
    source = frame(
        spark, [(b"\xff", "a", bytes([n]), 20, "") for n in range(256)], schema
    )
    peer = frame(
        spark,
        [(b"\xff", "a", bytes([n]), 20 - n // 127, "") for n in range(128)],
        schema,
    )
    assert_records(
        listings.bad_rows(source, peer), [(b"\xff", 127, "a", b"\x7f", 20, 19)]
    )
    positions = images.assemble_rows(source).select("qualifier", "pos")
    assert_records(positions, [(bytes([n]), n) for n in range(256)])


def test_all_rows_are_good_for_identical_peer_and_updated_for_empty_peer(spark, copies):
    source = frame(spark, copies[0])
    row_count = len(brute_force.build_row_images(copies[0]))
    assert_records(
        count_verdicts(classify_rows(source, scan(source))), [(row_count, 0, 0)]
    )
    assert_records(
        count_verdicts(classify_rows(source, frame(spark, []))), [(0, 0, row_count)]
    )


def test_verdict_listings_cover_each_source_key_exactly_once(spark, copies):
    source, peer = (frame(spark, table).repartition(5) for table in copies)
    expected = brute_force.compute_verdicts(*copies)
    listing_fns = {
        "GOOD": listings.good_rows,
        "BAD": listings.bad_rows,
        "UPDATED": listings.updated_rows,
    }
    for verdict, list_rows in listing_fns.items():
        keys = [(key,) for key in expected if expected[key] == verdict]
        assert keys
        assert_records(list_rows(source, peer).select("row_key"), keys)


def test_verify_as_of_returns_zero_counters_before_first_write(spark):
    source = cells(spark, k="a:x@10=1 a:x@20=2")
    peer = cells(spark, k="a:x@10=1")
    counters = breakdowns.verify_as_of(source, peer, [21, 10, 20, 20])
    assert_records(counters, [(10, 0, 0, 0), (20, 1, 0, 0), (21, 0, 1, 0)])


def test_verifies_requests_across_multiple_passes(spark, copies):
    start_times = [ts for ts in TIMESTAMPS if ts][: RUNS_PER_PASS + 2]
    request_rows = [(n, "p", start, None, None) for n, start in enumerate(start_times)]
    requests = frame(spark, request_rows, "verify_requests")
    families = Families(frame(spark, COLUMN_FAMILIES, "column_families"))
    source, peer = (frame(spark, table) for table in copies)
    result = verify_requests(requests, source, {"p": peer}, families)
    scoped = ([cell for cell in copies[0] if cell[3] >= start] for start in start_times)
    expected = [
        (n, "OK", *brute_force.counters(rows, copies[1]))
        for n, rows in enumerate(scoped)
    ]
    assert_records(result, expected)


def test_scope_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the start"):
        Scope.of(20, 10)


@pytest.mark.parametrize("start", [None, 0])
def test_scope_warns_and_ignores_end_without_start(spark, start):
    with pytest.warns(UserWarning, match="ignoring the end"):
        scope = Scope.of(start, 15)
    assert records(scan(cells(spark, k="a:x@20=2"), scope))


def test_scope_options_are_normalised():
    assert Scope.of(5, 0, "b,a,b,,") == Scope(5, None, ("a", "b"))
    assert Scope.of(0, 0, ",") == Scope.of(families=[]) == Scope()
    assert Scope.of(families="a, b").families == (" b", "a")
