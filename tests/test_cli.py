"""Tests for the command-line interface."""

import json

import pytest

from mirrorproof.cli import main
from mirrorproof.queries.catalog import QUERIES
from mirrorproof.queries.migration import AUDIT_SCOPE, RECHECKED_SPANS
from tests.made_up import write_exports
from tests.support import assert_matches_sql, run_sql


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> list[tuple]:
        assert main([str(arg) for arg in args]) == 0
        lines = capsys.readouterr().out.splitlines()
        return sorted(tuple(json.loads(line).values()) for line in lines)

    return run_cli


@pytest.fixture
def tables(awkward, tmp_path):
    return (
        f"{awkward}/source_cells.parquet",
        f"{awkward}/peer_cells.parquet",
        f"--out={tmp_path}",
    )


def expected(export_dir: str, query_name: str) -> list[tuple]:
    return sorted(run_sql(export_dir, QUERIES[query_name].sql)[1])


def test_count(run, awkward, tables):
    assert run("count", tables[0]) == expected(awkward, "count_rows")


def test_verify_with_scope_and_peer_id(run, awkward, tables):
    source, peer, out_arg = tables
    time_args = f"--start={AUDIT_SCOPE.start_ms}", f"--end={AUDIT_SCOPE.end_ms}"
    family_args = (
        "--families=money,info",
        f"--declared={awkward}/column_families.parquet",
    )
    counters = run(
        "verify",
        source,
        "5",
        f"--known-peer=5={peer}",
        out_arg,
        *time_args,
        *family_args,
    )
    assert counters == expected(awkward, "verify_scoped")


def test_report(run, awkward, tables):
    assert run("report", *tables) == expected(awkward, "write_report")


def test_compare_two_saved_reports(run, awkward, tables, tmp_path):
    source, peer, out_arg = tables
    run("report", source, peer, f"--out={tmp_path}/monday")
    run("report", source, source, f"--out={tmp_path}/tuesday")
    [(_, bad, updated)] = expected(awkward, "verify_summary")
    changes = run("compare", tmp_path / "monday", tmp_path / "tuesday", out_arg)
    assert changes == [("HEALED", bad + updated)]


def test_resume(run, awkward, tables):
    options = (*tables, f"--ranges={awkward}/key_ranges.parquet", "--step=5")
    assert len(run("resume", *options, "--max-steps=1")) == 5
    assert run("resume", *options) == expected(awkward, "verify_resumable")


def test_live(run, awkward, tables):
    assert run("live", *tables, "--pause=0") == expected(awkward, "verify_summary")


def test_live_and_resume_accept_scope_options(run, awkward, tables, tmp_path):
    time_args = f"--start={AUDIT_SCOPE.start_ms}", f"--end={AUDIT_SCOPE.end_ms}"
    scope_args = *time_args, "--families=info,money"
    assert run("live", *tables, *scope_args, "--pause=0") == expected(
        awkward, "verify_scoped"
    )
    ranges_dir = write_exports(
        tmp_path, {"key_ranges": [(1, "", None), (2, "k", None)]}
    )
    range_counts = run(
        "resume", *tables, *scope_args, f"--ranges={ranges_dir}/key_ranges.parquet"
    )
    assert [tuple(map(sum, zip(*range_counts)))[1:]] == expected(
        awkward, "verify_scoped"
    )


def test_span(run, awkward, tables):
    key_args = [
        arg
        for span in RECHECKED_SPANS
        for arg in ("--keys", span.start_key, span.stop_key)
    ]
    assert run("span", *tables, *key_args) == expected(awkward, "verify_key_span")
    assert main(["span", *tables, "--keys", "b", "a"]) == 2


def test_window(run, awkward, tables):
    options = (
        f"--log={awkward}/peer_edits.parquet",
        f"--declared={awkward}/column_families.parquet",
    )
    assert run("window", *tables, *options, "--steps=1", "--max-steps=0") == [(False,)]
    [(_, bad, updated)] = expected(awkward, "verify_summary")
    assert (
        sum(row[-1] for row in run("window", *tables, *options, "--steps=1"))
        == bad + updated
    )


def test_verify_accepts_loaded_and_converted_table_paths(run, samples, tmp_path):
    for _ in range(2):
        for query_name in ("load_snapshots", "table_to_cells"):
            run(
                "query", query_name, samples / "sf0.001", "--out", tmp_path / query_name
            )
    snapshot_paths = (
        tmp_path / f"load_snapshots/{side}/cells" for side in ("source", "peer")
    )
    [counters] = run("verify", *snapshot_paths, "--out", tmp_path)
    assert min(counters) > 0
    orders_path = tmp_path / "table_to_cells/cells"
    [(order_count,)] = run_sql(samples / "sf0.001", "SELECT count(*) FROM orders")[1]
    assert run("verify", orders_path, orders_path, "--out", tmp_path) == [
        (order_count, 0, 0)
    ]


def test_query_prints_or_saves_results(run, spark, awkward, tmp_path):
    assert run("query", "missing_rows", awkward) == expected(awkward, "missing_rows")
    run("query", "missing_rows", awkward, "--out", tmp_path)
    saved_df = spark.read.parquet(str(tmp_path / "missing_rows"))
    assert_matches_sql(saved_df, awkward, QUERIES["missing_rows"].sql)


def test_list_shows_every_query_with_its_purpose(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert all(query.purpose for query in QUERIES.values())


@pytest.mark.parametrize(
    "options, complaint",
    [
        (["--known-peer=5=elsewhere"], "unknown peer"),
        (["--start=9", "--end=3"], "before the start"),
        (["--families=info,inof"], "unknown families: ['inof']"),
    ],
)
@pytest.mark.parametrize("command", ["verify", "report", "live"])
def test_invalid_options_exit_with_status_2(
    spark, tables, capsys, command, options, complaint
):
    assert main([command, *tables, *options]) == 2
    assert complaint in capsys.readouterr().err
