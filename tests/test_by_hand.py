"""Boundary-case tests for each rule, with hand-computed expected results."""

import pytest

from mirrorproof import Families, KeyRanges, Scope, classify_rows, explain_rows
from mirrorproof.jobs.reports import compare_reports
from mirrorproof.model import HOUR_MS
from mirrorproof.operators import (
    audits,
    breakdowns,
    cutover,
    deliveries,
    diffs,
    edits,
    images,
    listings,
    locating,
    profiles,
    scans,
)
from mirrorproof.operators.verdicts import find_differences
from mirrorproof.queries.verification import verify_symmetric_scope
from tests.made_up import write_exports
from tests.support import assert_records, cells, frame, parse_cells


@pytest.fixture(scope="module")
def families(spark):
    family_rows = [
        ("a", 2, None, True),
        ("brief", 9, 10, True),
        ("local", 1, None, False),
    ]
    return Families(frame(spark, family_rows, "column_families"))


@pytest.fixture(scope="module")
def ranges(spark):
    range_rows = [(1, "", "north"), (2, "m", "south"), (3, "x", None)]
    return KeyRanges(frame(spark, range_rows, "key_ranges"))


def log(spark, *entries):
    """Create an edit log DataFrame for row ``k`` and family ``a``.

    Each entry is ``(edit_id, kind, qualifier, ts, value, server, arrived_ms)``.
    """
    return frame(
        spark, [(*entry[:2], "k", "a", *entry[2:]) for entry in entries], "peer_edits"
    )


def test_lookup_returns_full_peer_row_image_for_source_keys_only(spark):
    source = cells(spark, k="a:x@1=v", K="a:x@1=v")
    peer = cells(spark, k="b:@1= a:y@2=u a:y@2=w a:y@1=z a:Z@3=v", own="a:x@1=v")
    assert_records(
        images.lookup_rows(source, peer),
        [
            ("k", 0, "a", "Z", 3, b"v"),
            ("k", 1, "a", "y", 2, b"w"),
            ("k", 2, "b", "", 1, b""),
            ("K", -1, None, None, None, None),
        ],
    )


def test_finds_peer_only_rows(spark):
    peer = cells(spark, k="b:y@1=v", own="a:x@3=v a:x@7=v a:x@7=v b:x@5=v")
    assert_records(
        listings.find_peer_only_rows(cells(spark, k="a:x@1=v"), peer),
        [("own", 2, 3, 7)],
    )


def test_finds_stale_cell_masked_by_column_misalignment(spark):
    source = cells(
        spark, hidden="a:w@1=v a:x@9=v a:y@5=v", bad="a:x@9=v a:y@1=v", lost="a:x@1=v"
    )
    peer = cells(spark, hidden="a:x@2=v a:y@4=v", bad="a:x@2=v")
    stale_df = listings.find_hidden_stale_rows(source, peer)
    assert_records(stale_df.select("row_key", "max_lag_ms"), [("hidden", 7)])


def test_version_at_ttl_boundary_is_retained(spark, families):
    cells_df = cells(
        spark, k="brief:x@89=v brief:x@90=v a:x@1=v a:x@2=v a:x@3=u a:x@3=w odd:x@99=v"
    )
    assert_records(
        scans.filter_retained_versions(cells_df, families, 100).drop(
            "row_key", "qualifier"
        ),
        [("brief", 90, b"v", 1), ("a", 3, b"w", 1), ("a", 2, b"v", 2)],
    )


def test_range_start_key_is_inclusive(spark, ranges):
    source = cells(spark, l="a:x@1=v a:y@1=v", m="a:x@1=v")
    peer = cells(spark, m="a:@1=", n="a:@1=")
    assert_records(
        profiles.count_rows_by_range(source, peer, ranges),
        [(1, "north", 1, 0, 1), (2, "south", 1, 2, -1), (3, None, 0, 0, 0)],
    )


def test_cell_diff_classifies_each_column_state(spark):
    source = cells(spark, k="a:same@1=v a:lost@1=v a:behind@2=v a:ahead@1=v a:hurt@1=v")
    peer = cells(
        spark, k="a:same@1=v a:same@0=u a:own@1=v a:behind@1=v a:ahead@2=w a:hurt@1="
    )
    assert_records(
        diffs.cell_diff(source, peer).drop("row_key", "family"),
        [
            ("lost", "SOURCE_ONLY", 1, None, None),
            ("own", "PEER_ONLY", None, 1, None),
            ("behind", "PEER_BEHIND", 2, 1, True),
            ("ahead", "PEER_AHEAD", 1, 2, False),
            ("hurt", "VALUE", 1, 1, False),
        ],
    )


def test_version_is_superseded_only_when_both_sides_have_newer_versions(spark):
    source = cells(spark, k="a:x@1=v a:x@2=v a:x@4=v")
    peer = cells(spark, k="a:x@2=w a:x@3=v")
    assert_records(
        diffs.version_history_diff(source, peer).select("ts", "state", "superseded"),
        [
            (1, "SOURCE_ONLY", True),
            (2, "VALUE", True),
            (3, "PEER_ONLY", False),
            (4, "SOURCE_ONLY", False),
        ],
    )


def test_conflicting_writes_are_bad_in_both_directions(spark):
    source = cells(
        spark, both="a:x@2=v a:y@1=v", late="a:x@2=v", lost="a:x@1=v", same="a:x@1=v"
    )
    peer = cells(
        spark, both="a:x@1=v a:y@2=v", late="a:x@1=v", own="a:x@1=v", same="a:x@1=v"
    )
    assert_records(
        breakdowns.verify_both_directions(source, peer),
        [
            ("both", "BAD", "BAD"),
            ("late", "BAD", "UPDATED"),
            ("lost", "UPDATED", "NONE"),
            ("own", "NONE", "UPDATED"),
        ],
    )


def test_symmetric_scope_includes_start_and_excludes_end(spark, tmp_path):
    start, end = 1_741_996_800_000, 1_742_601_600_000  # 15 and 22 March 2025
    shared = parse_cells(
        first=f"info:x@{start}=v stat:x@{start}=v", before=f"info:x@{start - 1}=v"
    )
    source = shared + parse_cells(last=f"money:x@{end - 1}=v", after=f"info:x@{end}=v")
    peer = shared + parse_cells(last=f"money:x@{end - 2}=v money:x@{end}=v")
    export_dir = write_exports(tmp_path, {"source_cells": source, "peer_cells": peer})
    assert_records(verify_symmetric_scope(spark, export_dir), [(1, 1, 0)])


def test_out_of_scope_family_shifts_positions_by_column_count_but_emits_one_record(
    spark,
):
    source = cells(
        spark, k="b:p@1=v b:q@1=v b:x@2=v", j="b:p@1=v b:x@2=v", other="a:x@1=v"
    )
    peer = cells(
        spark, **dict.fromkeys(["k", "j", "other"], "a:x@1=v a:x@2=v a:y@1=v b:x@1=v")
    )
    scope = Scope.of(families="b")
    assert find_differences(source, peer, scope).count() == 7
    assert_records(
        explain_rows(source, peer, scope).drop("on_peer"),
        [("k", "BAD", "COLUMN"), ("j", "UPDATED", "CELL_COUNT")],
    )


def test_verify_by_family_aligns_each_family_independently(spark):
    source = cells(spark, k="a:x@1=v b:x@2=v c:x@1=v")
    peer = cells(spark, k="b:x@1=v c:x@1=v d:@1=")
    assert_records(classify_rows(source, peer).select("verdict"), [("UPDATED",)])
    assert_records(
        breakdowns.verify_by_family(source, peer),
        [("a", 0, 0, 1), ("b", 0, 1, 0), ("c", 1, 0, 0)],
    )


def test_each_window_is_compared_with_full_peer_row(spark):
    source = cells(spark, k="a:x@-1=t a:x@9=u a:x@10=v", late="a:x@19=v")
    assert_records(
        breakdowns.verify_windows(
            source, cells(spark, k="a:x@10=v", late="a:x@3=v"), 10
        ),
        [(-10, 0, 0, 1), (0, 0, 0, 1), (10, 1, 1, 0)],
    )


def test_unreplicated_and_expired_cells_are_not_mismatches(spark, families):
    source = cells(
        spark, k="a:x@1=v local:x@1=v brief:x@89=v", edge="brief:x@90=v", no="odd:x@1=v"
    )
    counters_df = cutover.verify_replicated_data(
        source, cells(spark, k="a:x@1=v"), families, 100
    )
    assert_records(counters_df, [(1, 0, 1, 1)])


def test_replicas_are_verified_independently(spark):
    source = cells(spark, k="a:x@2=v", j="a:x@2=v")
    verdicts_df = breakdowns.verify_replicas(
        source, peer=source, standby=cells(spark, k="a:x@1=v")
    )
    assert_records(verdicts_df, [("k", "GOOD", "BAD"), ("j", "GOOD", "UPDATED")])


def test_replica_majority_counts_missing_column_as_vote(spark):
    source = cells(spark, k="a:s@1=v a:p@2=v a:t@3=v a:all@1=v a:ok@1=v")
    peer = cells(spark, k="a:p@2=w a:t@3=v a:all@2=v a:ok@1=v")
    majority_df = diffs.replica_majority(
        source, peer, cells(spark, k="a:p@2=v a:ok@1=v")
    )
    assert_records(
        majority_df.drop("row_key", "family"),
        [
            ("s", "source", None),
            ("p", "peer", 2),
            ("t", "standby", 3),
            ("all", "all", None),
        ],
    )


def test_cutover_readiness_uses_worst_column_and_treats_newer_data_as_safe(
    spark, families
):
    row_keys = ["missing", "incomplete", "stale", "corrupt", "safe"]
    source = cells(
        spark, **dict.fromkeys(row_keys, "a:x@2=v a:y@2=v"), unshipped="local:x@1=v"
    )
    peer = cells(
        spark,
        missing="local:x@2=v",
        incomplete="a:x@1=v",
        stale="a:x@1=v a:y@2=w",
        corrupt="a:x@3=v a:y@2=w",
        safe="a:x@3=w a:y@2=v a:z@1=v",
    )
    assert_records(
        cutover.cutover_readiness(source, peer, families), [(5, 1, 1, 1, 1, 1, False)]
    )
    readiness_df = cutover.cutover_readiness(
        source.where("row_key = 'safe'"), peer, families
    )
    assert_records(readiness_df, [(1, 0, 0, 0, 0, 1, True)])


def test_top_mismatched_columns_breaks_ties_by_name(spark):
    source = cells(spark, k="a:x@1=v a:y@1=v a:z@1=v", j="a:x@1=v a:z@1=v")
    top_df = diffs.top_mismatched_columns(
        source, cells(spark, j="a:x@1=v a:own@1=v"), 2
    )
    assert_records(
        top_df["place", "qualifier", "differing_share"], [(1, "z", 1.0), (2, "x", 0.5)]
    )


def test_staleness_percentiles_use_nearest_rank(spark):
    source = cells(spark, k=" ".join(f"a:{lag}@20=v" for lag in range(11)))
    peer = cells(spark, k=" ".join(f"a:{lag}@{20 - lag}=v" for lag in range(11)))
    assert_records(diffs.staleness_percentiles(source, peer), [("a", 10, 5, 9, 10, 10)])


def test_version_lag_locates_stale_cell_in_source_history(spark):
    source = cells(
        spark, k="a:x@1=v a:x@3=v a:x@5=v a:x@5=w a:x@7=v a:y@4=v a:lost@1=v"
    )
    lag_df = diffs.compute_version_lag(source, cells(spark, k="a:x@3=v a:y@2=v"))
    assert_records(
        lag_df.drop("row_key", "family"), [("x", 3, 3, 5, 2), ("y", 2, None, 4, 1)]
    )


def test_peer_only_keys_do_not_extend_or_split_mismatched_ranges(spark):
    source = cells(spark, **dict.fromkeys("acdf", "a:x@1=v"))
    peer = cells(spark, a="a:x@2=v", b="a:x@1=v", d="a:x@1=v", e="a:x@1=v")
    assert_records(
        locating.find_mismatched_key_ranges(source, peer),
        [("a", "c", 2, 1), ("f", "f", 1, 1)],
    )


@pytest.mark.parametrize("keys, bucket", [(16, ("", 16, 1)), (17, ("k0", 10, 1))])
def test_prefix_bucket_splits_when_key_limit_is_exceeded(spark, keys, bucket):
    source = cells(spark, **{f"k{n:02d}": "a:x@1=v" for n in range(keys)})
    peer = source.where("row_key > 'k00'")
    assert_records(locating.find_divergent_prefixes(source, peer, 16), [bucket])


def test_hour_with_exactly_half_of_cells_missing_is_not_an_outage(
    spark, ranges, families
):
    missing = " ".join(f"a:x@{hour * HOUR_MS}=v" for hour in (0, 1, 2, 3, 5))
    replicated = f"a:y@{3 * HOUR_MS - 1}=v"
    source = cells(
        spark, k=f"{missing} {replicated} local:x@{4 * HOUR_MS}=v", x=missing
    )
    outages_df = locating.find_outage_windows(
        source, cells(spark, k=replicated), ranges, families
    )
    hours = [(0, 2), (3, 4), (5, 6)]
    assert_records(
        outages_df,
        [("north", a * HOUR_MS, b * HOUR_MS, b - a, b - a) for a, b in hours],
    )


def test_range_watermark_is_strictly_before_first_replication_gap(
    spark, ranges, families
):
    source = cells(
        spark, k="a:old@9=v a:x@10=v a:x@12=v a:y@12=v a:z@15=v", m="a:x@11=v"
    )
    peer = cells(spark, k="a:x@12=v a:z@15=v", m="a:x@20=v")
    watermarks_df = cutover.compute_replication_watermarks(
        source, peer, ranges, families, 10
    )
    assert_records(watermarks_df, [(1, 12, 10), (2, None, 11), (3, None, None)])


def test_absent_cell_is_explained_only_by_edit_at_or_after_its_timestamp(
    spark, families
):
    source = cells(
        spark, k="local:l@5=v a:gone@5=v a:due@5=v a:lost@5=v a:wiped@3=v a:ok@5=v"
    )
    edits_df = log(
        spark,
        (1, "DELETE_COLUMN", "gone", 5, None, None, 0),
        (2, "PUT", "gone", 6, b"v", "north", 0),
        (3, "PUT", "due", 5, b"v", "north", 0),
        (4, "PUT", "lost", 4, b"v", "north", 0),
        (5, "DELETE_FAMILY", None, 4, None, None, 0),
    )
    causes_df = edits.explain_absent_cells(
        source, cells(spark, k="a:ok@5=w"), edits_df, families
    )
    assert dict(causes_df["qualifier", "cause"].collect()) == {
        "l": "NOT_REPLICATED",
        "gone": "DELETED",
        "wiped": "DELETED",
        "due": "IN_LOG",
        "lost": "LOST",
    }


def test_overwritten_column_is_not_a_torn_write(spark, families):
    source = cells(
        spark, torn="a:x@5=v a:y@5=v a:z@5=v local:x@5=v", whole="a:x@5=v a:y@5=v"
    )
    peer = cells(spark, torn="a:x@5=w a:y@6=v a:z@4=v", whole="a:x@5=v a:y@6=v")
    assert_records(
        diffs.find_torn_writes(source, peer, families), [("torn", 5, 3, 1, 1)]
    )


def test_widest_rows_breaks_ties_by_version_count(spark):
    source = cells(
        spark, a="a:x@1=v a:y@1=v", b="a:x@1=v a:x@2=vv a:x@2=w a:y@1=", c="a:x@1=v"
    )
    widest_df = profiles.find_widest_rows(source, cells(spark, a="a:z@1=v"), 2)
    assert_records(
        widest_df["place", "row_key", "version_count", "value_bytes", "peer_columns"],
        [(1, "b", 3, 2, 0), (2, "a", 2, 2, 1)],
    )


def test_profile_counts_bytes_of_greatest_value_not_longest(spark):
    cells_df = cells(
        spark, k="a:x@1=vv a:x@1=vv a:x@4=aaa a:x@4=b a:y@2= b:x@7=v", j="a:x@3=vvvv"
    )
    assert_records(
        profiles.profile_families({"source": cells_df}),
        [("source", "a", 2, 3, 4, 7, 1, 4), ("source", "b", 1, 1, 1, 1, 7, 7)],
    )


def test_backlog_includes_edit_from_its_timestamp_until_just_before_arrival(spark):
    intervals = [
        (HOUR_MS, 2 * HOUR_MS),
        (5, 2 * HOUR_MS + 1),
        (HOUR_MS + 1, HOUR_MS + 9),
    ]
    edits_df = frame(spark, intervals, "ts bigint, arrived_ms bigint").selectExpr(
        "*", "'n' AS server"
    )
    backlog_df = deliveries.backlog_by_hour(edits_df, 0, 9 * HOUR_MS)
    assert_records(backlog_df, [("n", HOUR_MS, 2, 5), ("n", 2 * HOUR_MS, 1, 5)])


def test_classifies_each_value_corruption_type(spark):
    source = cells(spark, **dict.fromkeys("abcdef", "a:x@1=abc"))
    values = {"a": "ab", "b": "", "c": "abcd", "d": "abd", "e": "z"}
    peer = cells(
        spark, f="a:x@2=z", **{key: f"a:x@1={value}" for key, value in values.items()}
    )
    assert_records(
        diffs.classify_value_corruption(source, peer).drop("family"),
        [
            ("TRUNCATED", 2, "a"),
            ("PADDED", 1, "c"),
            ("ALTERED", 1, "d"),
            ("REPLACED", 1, "e"),
        ],
    )


def test_timestamp_offset_is_reported_only_within_limit_and_with_matching_value(
    spark, ranges
):
    source = cells(
        spark, k="a:v@20=v a:w@20=v a:x@20=v a:y@20=v a:z@20=v", x="a:x@20=v"
    )
    peer = cells(spark, k="a:v@20=v a:w@15=v a:x@15=v a:y@14=v a:z@21=w", x="a:x@25=v")
    offsets_df = diffs.find_timestamp_offsets(source, peer, ranges, 5)
    assert_records(offsets_df, [("north", -5, 2, 1), (None, 5, 1, 1)])


def test_finds_delivered_but_unapplied_edits(spark):
    peer = cells(
        spark, k="a:old@4=v a:hurt@5=w a:newer@6=w a:kept@5=v a:kept@9=v a:first@2=v"
    )
    edits_df = log(
        spark,
        (1, "PUT", "old", 5, b"v", "north", 99),
        (1, "PUT", "old", 5, b"v", "north", 150),
        (2, "PUT", "late", 5, b"v", "north", 100),
        (3, "PUT", "hurt", 5, b"v", "north", 0),
        (4, "PUT", "newer", 5, b"v", "north", 0),
        (5, "DELETE_COLUMN", "kept", 5, None, None, 0),
        (6, "DELETE_FAMILY", None, 2, None, None, 0),
        (7, "PUT", "covered", 2, b"v", "north", 0),
        (8, "DELETE_FAMILY", None, 1, None, None, 0),
    )
    assert_records(
        audits.find_unapplied_edits(peer, edits_df, 100)["edit_id", "finding"],
        [(1, "NOT_STORED"), (3, "ALTERED"), (5, "NOT_DELETED"), (6, "NOT_DELETED")],
    )


def test_conflicting_edit_must_arrive_strictly_earlier_and_wins_ties_by_value_or_delete(
    spark,
):
    edits_df = log(
        spark,
        (1, "PUT", "x", 5, b"m", None, 10),
        (2, "PUT", "x", 1, b"v", "north", 10),
        (2, "PUT", "x", 1, b"v", "north", 50),
        (3, "PUT", "x", 5, b"a", "north", 11),
        (4, "PUT", "x", 5, b"m", "north", 11),
        (5, "DELETE_FAMILY", None, 5, None, None, 20),
        (6, "PUT", "x", 5, b"z", "north", 21),
        (7, "PUT", "", 6, b"v", "north", 21),
    )
    assert_records(
        audits.find_write_conflicts(edits_df)[
            "edit_id", "rival_edits", "rival_ts", "loser"
        ],
        [
            (3, 1, 5, "source"),
            (4, 1, 5, "peer"),
            (6, 2, 5, "source"),
            (7, 1, 5, "peer"),
        ],
    )


@pytest.mark.parametrize(
    "at_most, spans",
    [
        (1, [("b", "j", 9, 5, 18)]),
        (2, [("b", "h", 7, 4, 12), ("j", "j", 1, 1, 1)]),
        (3, [("b", "e", 4, 3, 7), ("h", "h", 1, 1, 1), ("j", "j", 1, 1, 1)]),
        (9, [("b", "c", 2, 2, 2), *((key, key, 1, 1, 1) for key in "ehj")]),
    ],
)
def test_recopy_spans_skip_largest_gaps_by_bytes_then_row_count(spark, at_most, spans):
    matching = {"a": 9, "d": 4, "f": 2, "g": 2, "i": 5, "k": 9}
    matching = {
        key: f"a:x@2={'v' * size} a:x@1=superseded" for key, size in matching.items()
    }
    source = cells(spark, **matching, **dict.fromkeys("bcehj", "a:x@1=v"))
    peer = cells(spark, **matching, c="a:x@1=damaged", own="a:x@1=v")
    assert_records(locating.plan_recopy_spans(source, peer, at_most), spans)


def test_compare_reports_classifies_each_change_type(spark):
    good = ("GOOD", "NONE")
    missing = ("UPDATED", "MISSING_ROW")
    stale = ("BAD", "TIMESTAMP")
    corrupt = ("UPDATED", "VALUE")
    unlisted = (None, None)
    changes = {
        "HEALED": (missing, good),
        "BROKE": (good, stale),
        "SAME": (stale, stale),
        "CHANGED": (missing, corrupt),
        "NEW": (unlisted, missing),
        "GONE": (stale, unlisted),
    }
    cases = changes | {
        "good": (good, good),
        "added": (unlisted, good),
        "expired": (good, unlisted),
    }

    def build_report(index: int):
        rows = [
            (key, *states[index])
            for key, states in cases.items()
            if states[index] != unlisted
        ]
        return frame(spark, rows, "row_key string, verdict string, reason string")

    assert_records(
        compare_reports(build_report(0), build_report(1)),
        [(change, *old, *new, change) for change, (old, new) in changes.items()],
    )
