"""Tests for batch job output, resumption and idempotency."""

from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial

import pytest

from mirrorproof import (
    Families,
    KeyRanges,
    Replicas,
    Scope,
    TableAddress,
    TableError,
    read_report,
    verify_table,
    write_report,
)
from mirrorproof.jobs.live import verify_live
from mirrorproof.jobs.loading import convert_table, load_snapshots
from mirrorproof.jobs.reports import IncrementalReport
from mirrorproof.jobs.resumable import verify_ranges, verify_window
from mirrorproof.jobs.runs import RunMismatchError
from mirrorproof.jobs.upkeep import merge_edits, recheck_rows, repair_copy, roll_back
from mirrorproof.jobs.verification import verify_spans
from mirrorproof.operators.conversion import CellMapping
from mirrorproof.operators.scope import KeySpan
from mirrorproof.sources.cells import select_cell_columns
from tests.support import assert_records, cells, frame, parse_cells, count_records_read

SOURCE = {
    "good": "a:x@1=v",
    "late": "a:x@1=v a:x@2=w",
    "lost": "a:x@1=v",
    "newer": "a:x@1=v",
}
PEER = {"good": "a:x@1=v", "late": "a:x@1=v", "newer": "a:x@3=z", "own": "a:x@1=v"}


@pytest.fixture
def source(spark):
    return cells(spark, **SOURCE)


@pytest.fixture
def peer(spark):
    return cells(spark, **PEER)


@pytest.fixture
def families(spark):
    family_rows = [("a", 1, None, True), ("local", 1, None, False)]
    return Families(frame(spark, family_rows, "column_families"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def saved(spark, out):
    return lambda name: spark.read.parquet(f"{out}/{name}")


@pytest.fixture
def replicas(tmp_path, source, peer):
    source.write.parquet(str(tmp_path / "source"))
    peer.write.parquet(str(tmp_path / "peer"))
    peers = {"5": TableAddress(str(tmp_path / "peer"))}
    return Replicas(TableAddress(str(tmp_path / "source")), peers)


def log(spark, *edits):
    """Build an edit log from ``(kind, row_key, family, qualifier, ts, value, arrived_ms)`` tuples."""
    rows = [
        (edit_id, *edit[:-1], "north", edit[-1]) for edit_id, edit in enumerate(edits)
    ]
    return frame(spark, rows, "peer_edits")


def test_verify_table_saves_bad_and_missing_rows(spark, tmp_path, replicas, out, saved):
    input_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    assert_records(verify_table(spark, replicas, "5", out), [(1, 1, 2)])
    expected_problems = [
        ("late", "BAD", "TIMESTAMP"),
        ("lost", "UPDATED", "MISSING_ROW"),
    ]
    assert_records(saved("problems"), expected_problems)
    assert_records(verify_table(spark, replicas, "5", out, Scope.of(2)), [(0, 1, 0)])
    assert_records(saved("problems"), [("late", "BAD", "TIMESTAMP")])
    assert all(path.read_bytes() == content for path, content in input_files.items())


def test_verify_table_writes_nothing_on_invalid_arguments(
    spark, tmp_path, replicas, families, out
):
    with pytest.raises(TableError, match="unknown peer"):
        verify_table(spark, replicas, "6", out)
    with pytest.raises(ValueError, match="undeclared families"):
        verify_table(spark, replicas, "5", out, Scope.of(families="a,A"), families)
    assert not (tmp_path / "out").exists()


def test_write_report_overwrites_previous_report(spark, source, peer, out):
    write_report(source, peer, out)
    partition_dirs = {
        path.split("/")[-2] for path in read_report(spark, out).inputFiles()
    }
    assert partition_dirs == {"verdict=GOOD", "verdict=BAD", "verdict=UPDATED"}
    assert_records(write_report(source, source, out), [("GOOD", "NONE", 4)])
    assert_records(
        read_report(spark, out).drop("reason"), [(key, "GOOD") for key in SOURCE]
    )


def test_incremental_report_reverifies_only_edited_rows(spark, source, peer, out):
    edits_df = log(
        spark,
        ("PUT", "late", "a", "x", 2, b"w", 9),
        ("PUT", "own", "a", "x", 2, b"", 9),
    )
    expected = [
        ("good", "GOOD", "GOOD", False),
        ("late", "BAD", "GOOD", True),
        ("lost", "UPDATED", "UPDATED", False),
        ("newer", "UPDATED", "UPDATED", False),
    ]
    assert_records(IncrementalReport(source, peer, out).refresh(edits_df), expected)
    # The peer is now empty, so reverifying any unedited row would report it as missing.
    assert_records(
        IncrementalReport(source, frame(spark, []), out).refresh(edits_df), expected
    )


def key_ranges(spark, *start_keys: str) -> KeyRanges:
    return KeyRanges(
        frame(
            spark, [(-n, key, None) for n, key in enumerate(start_keys)], "key_ranges"
        )
    )


def test_resume_does_not_reverify_or_double_count_completed_ranges(
    spark, source, replicas, out
):
    run = partial(
        verify_ranges, spark, replicas, "5", key_ranges(spark, "", "h", "lo", "z"), out
    )
    first_step_counts = [(0, 1, 0, 0), (-1, 0, 1, 0)]
    assert_records(run(ranges_per_step=2, max_steps=1), first_step_counts)
    # Sync the peer with the source before resuming. Only pending ranges should reflect this.
    source.write.mode("overwrite").parquet(replicas.peers["5"].location)
    for _ in range(2):
        assert_records(
            run(ranges_per_step=1), [*first_step_counts, (-2, 2, 0, 0), (-3, 0, 0, 0)]
        )


def test_resume_rejects_changed_parameters(spark, replicas, out):
    ranges = key_ranges(spark, "", "h")
    assert_records(verify_ranges(spark, replicas, "5", ranges, out, max_steps=0), [])
    for changed_param, args in {
        "peer": (replace(replicas, peers={"5": replicas.source}), "5", ranges, out),
        "ranges": (replicas, "5", key_ranges(spark, "", "i"), out),
        "scope": (replicas, "5", ranges, out, Scope(2)),
    }.items():
        with pytest.raises(RunMismatchError, match=f"differs in: {changed_param}$"):
            verify_ranges(spark, *args)


def test_records_read_from_unsorted_table_do_not_grow_with_step_count(spark, tmp_path):
    columns = (
        "string(id % 1000) AS row_key, 'a' AS family, string(id) AS qualifier, id AS ts"
    )
    table = TableAddress(str(tmp_path / "table"))
    spark.sql(f"SELECT {columns}, X'' AS value FROM range(8000)").write.parquet(
        table.location
    )
    ranges = key_ranges(spark, *"02345678")
    run = partial(verify_ranges, spark, Replicas(table, {"1": table}), "1", ranges)
    two_step_reads, eight_step_reads = (
        count_records_read(
            spark, partial(run, str(tmp_path / str(size)), ranges_per_step=size)
        )
        for size in (4, 1)
    )
    assert 16_000 <= two_step_reads == pytest.approx(eight_step_reads, rel=0.02)


def test_verify_window_resumes_and_flags_in_flight_writes(
    spark, replicas, families, out, saved
):
    edits_df = log(
        spark,
        ("PUT", "late", "a", "x", 2, b"w", 9),
        ("PUT", "lost", "a", "x", 0, b"v", 9),
    )
    run = partial(verify_window, spark, replicas, "5", families, edits_df, out, steps=3)
    assert run(max_steps=2) is None
    with pytest.raises(RunMismatchError, match="scope"):
        run(Scope(2))
    with pytest.raises(ValueError, match="undeclared families"):
        run(Scope.of(families="b"))
    for _ in range(2):
        run()
    assert_records(
        saved("differences"),
        [
            ("late", "BAD", "TIMESTAMP", True),
            ("lost", "UPDATED", "MISSING_ROW", False),
            ("newer", "UPDATED", "TIMESTAMP", False),
        ],
    )


def test_key_span_includes_start_and_excludes_stop(spark, replicas, out, saved):
    spans = [
        KeySpan("lost", "newer"),
        KeySpan("lo"),
        KeySpan("", "good"),
        KeySpan("late", "late"),
    ]
    assert_records(
        verify_spans(spark, replicas, "5", spans, out),
        [
            ("lost", "newer", 0, 0, 1, 1),
            ("lo", "", 0, 0, 2, 1),
            ("", "good", 0, 0, 0, 0),
            ("late", "late", 0, 0, 0, 0),
        ],
    )
    assert_records(saved("problems"), [("lost", "UPDATED", "MISSING_ROW")])


def test_verify_live_resolves_in_flight_writes_on_recheck(spark, replicas):
    def append_cells(address, **rows):
        cells(spark, **rows).write.mode("append").parquet(address.location)

    def fake_sleep(_):
        append_cells(
            replicas.source, busy="a:x@3=c a:x@4=d", raced="a:y@2=b", fresh="a:x@9=v"
        )
        append_cells(
            replicas.peers["5"], late="a:x@2=w", busy="a:x@3=c", slow="a:x@2=b"
        )

    append_cells(
        replicas.source, busy="a:x@2=b", raced="a:x@1=a", slow="a:x@2=b a:x@3=c"
    )
    append_cells(
        replicas.peers["5"], busy="a:x@1=a", raced="a:x@1=a a:y@2=b", slow="a:x@1=a"
    )
    assert_records(
        verify_live(spark, replicas, "5", rechecks=1, sleep=fake_sleep),
        [
            ("good", "GOOD", "NONE", False),
            ("late", "GOOD", "NONE", True),
            ("busy", "GOOD", "NONE", True),
            ("raced", "GOOD", "NONE", True),
            ("slow", "BAD", "TIMESTAMP", False),
            ("lost", "UPDATED", "MISSING_ROW", False),
            ("newer", "UPDATED", "TIMESTAMP", False),
        ],
    )


def test_verify_live_resolves_hot_column_when_source_exposes_only_latest_version(spark):
    def register_view(view, **rows):
        cells(spark, **rows).createOrReplaceTempView(view)

    def fake_sleep(_):
        register_view(
            "live_source",
            busy="a:x@9=i",
            stuck="a:x@9=i",
            half="a:x@5=e a:y@5=e",
            old="a:x@1=a",
        )
        register_view("live_peer", busy="a:x@8=h", stuck="a:x@4=d", half="a:x@5=e")

    register_view(
        "live_source",
        busy="a:x@5=e",
        stuck="a:x@5=e",
        half="a:x@5=e a:y@5=e",
        old="a:x@1=a",
    )
    register_view("live_peer", busy="a:x@4=d", stuck="a:x@4=d")
    source, peer = (
        TableAddress(view, "catalog") for view in ("live_source", "live_peer")
    )
    assert_records(
        verify_live(
            spark, Replicas(source, {"1": peer}), "1", Scope(2), 1, sleep=fake_sleep
        ),
        [
            ("busy", "GOOD", "NONE", True),
            ("stuck", "BAD", "TIMESTAMP", False),
            ("half", "UPDATED", "CELL_COUNT", False),
        ],
    )


def test_load_snapshots_deduplicates_and_quarantines_invalid_cells(
    spark, families, out, saved
):
    incomplete_cell = ("k", "a", None, 1, b"v")
    raw_cells = parse_cells(k="a:x@1=v a:x@1=v a:x@1=u a:x@1=u a:@0= b:x@1=v")
    for _ in range(2):
        summary_df = load_snapshots(
            {"source": frame(spark, [*raw_cells, incomplete_cell])}, families, out
        )
    counts = {
        "ACCEPTED": 2,
        "REPEAT": 1,
        "CONFLICT": 2,
        "UNDECLARED_FAMILY": 1,
        "INCOMPLETE": 1,
    }
    assert_records(
        summary_df, [("source", status, count, 1) for status, count in counts.items()]
    )
    assert_records(
        select_cell_columns(saved("source/cells")), parse_cells(k="a:x@1=v a:@0=")
    )
    assert_records(
        saved("quarantine").select("value", "status"),
        [
            (b"u", "CONFLICT"),
            (b"u", "CONFLICT"),
            (b"v", "UNDECLARED_FAMILY"),
            (b"v", "INCOMPLETE"),
        ],
    )
    reload_summary_df = load_snapshots({"source": saved("source/cells")}, families, out)
    assert_records(reload_summary_df, [("source", "ACCEPTED", 2, 1)])


def test_load_snapshots_rejects_schema_mismatch(source, peer, families, out):
    binary_key_df = peer.withColumn("row_key", peer.row_key.cast("binary"))
    with pytest.raises(TableError, match="has columns"):
        load_snapshots({"source": source, "peer": binary_key_df}, families, out)


@pytest.mark.parametrize(
    "kind, moment",
    [
        ("bigint", 86_400_000),
        ("date", date(1970, 1, 2)),
        ("timestamp_ntz", datetime(1970, 1, 2, 0, 0, 0, 999)),
        ("timestamp", datetime(1970, 1, 2, tzinfo=timezone.utc)),
    ],
)
def test_convert_table_unpivots_rows_to_cells(spark, out, saved, kind, moment):
    rows = [(1, moment, "", None), (2, None, "undated", 5)]
    df = spark.createDataFrame(rows, f"id int, at {kind}, note string, size int")
    mapping = CellMapping("id", "at", {("a", "note"): "note", ("a", "size"): "size"})
    cells_df = select_cell_columns(convert_table(df, mapping, out))
    assert_records(cells_df, [("1", "a", "note", 86_400_000, b"")])
    assert_records(saved("quarantine"), rows[1:])


def test_merge_edits_is_idempotent(spark, out, saved):
    edits_df = log(
        spark,
        ("DELETE_COLUMN", "k", "a", "x", 2, None, 1),
        ("PUT", "k", "a", "x", 2, b"arrives after its delete", 2),
        ("DELETE_FAMILY", "k", "b", None, 5, None, 3),
        ("PUT", "k", "b", "y", 6, b"w", 4),
        ("PUT", "k", "b", "y", 7, None, 5),
        ("DELETE_COLUMN", "k", "a", None, 9, None, 6),
        ("TRUNCATE", "k", "a", "x", 9, b"", 7),
    )
    cells_df = cells(spark, k="a:x@1=v a:x@3=v a:x@3=v a:x@4=v b:y@5=v")
    for _ in range(2):
        cells_df = merge_edits(cells_df, edits_df, out)
        assert_records(saved("cells"), parse_cells(k="a:x@3=v a:x@4=v b:y@6=w"))
    expected_problems = [
        (4, "INCOMPLETE_PUT"),
        (5, "INCOMPLETE_DELETE"),
        (6, "UNKNOWN_KIND"),
    ]
    assert_records(saved("rejected").select("edit_id", "problem"), expected_problems)


def test_repair_preserves_peer_only_data(spark, families, out, saved):
    source = cells(spark, k="a:lost@1=v a:late@2=w a:hurt@1=v a:ahead@1=v local:x@1=v")
    peer = cells(
        spark, k="a:late@1=v a:hurt@1=y a:hurt@1=z a:hurt@0=o a:ahead@2=w a:own@1=v"
    )
    repairs_df = repair_copy(source, peer, families, out).select("qualifier", "action")
    assert_records(
        repairs_df, [("lost", "INSERT"), ("late", "ADVANCE"), ("hurt", "OVERWRITE")]
    )
    expected_cells = (
        "a:lost@1=v a:late@1=v a:late@2=w a:hurt@1=v a:hurt@0=o a:ahead@2=w a:own@1=v"
    )
    assert_records(saved("cells"), parse_cells(k=expected_cells))


def test_rollback_applies_peer_changes_without_propagating_data_loss(
    spark, families, out, saved
):
    source = cells(
        spark, k="a:old@1=v a:lost@9=v a:hurt@9=v a:gone@1=v a:gone@3=v a:back@2=v"
    )
    peer = cells(spark, k="a:old@7=w a:hurt@9=z a:gone@3=v local:x@9=v")
    edits_df = log(
        spark,
        ("DELETE_FAMILY", "k", "a", None, 3, None, 0),
        ("DELETE_COLUMN", "k", "a", "gone", 5, None, 0),
        ("PUT", "k", "a", "back", 4, b"w", 0),
        ("PUT", "k", "a", "new", 4, b"w", 0),
        ("PUT", "k", "a", "covered", 3, b"w", 0),
    )
    assert_records(
        roll_back(source, peer, edits_df, families, out).drop("row_key", "family"),
        [
            ("old", "ADVANCE", 7, b"w"),
            ("back", "ADVANCE", 4, b"w"),
            ("new", "INSERT", 4, b"w"),
            ("gone", "DELETE", 5, None),
        ],
    )
    expected_cells = (
        "a:old@1=v a:old@7=w a:lost@9=v a:hurt@9=v a:back@2=v a:back@4=w a:new@4=w"
    )
    assert_records(saved("cells"), parse_cells(k=expected_cells))


def test_recheck_does_not_reopen_resolved_rows_and_saves_unresolved(
    spark, source, peer, out, saved
):
    edits_df = log(
        spark,
        ("PUT", "late", "a", "x", 2, b"w", 10),
        ("DELETE_FAMILY", "late", "a", None, 2, None, 25),
        ("PUT", "lost", "a", "x", 1, b"v", 0),
        ("PUT", "lost", "a", "y", 0, b"v", 0),
        ("DELETE_FAMILY", "lost", "a", None, 0, None, 29),
    )
    result_df = recheck_rows(source, peer, edits_df, [10, 20, 30], out)
    assert_records(result_df, [("late", 2), ("lost", 3), ("newer", None)])
    assert_records(saved("unsettled"), [("newer",)])
