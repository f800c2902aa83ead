"""Verify a versioned wide-column table against its replicas.

Results are printed as one JSON object per record. The exit status is 0 if the job completed,
even if it found bad rows, and 2 if its options or tables were invalid.
"""

import argparse
import sys
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mirrorproof.jobs.live import verify_live
from mirrorproof.jobs.reports import compare_reports, read_report, write_report
from mirrorproof.jobs.resumable import NUM_STEPS, verify_ranges, verify_window
from mirrorproof.jobs.verification import verify_spans, verify_table
from mirrorproof.operators.families import Families, require_families_present
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.scans import count_rows
from mirrorproof.operators.scope import KeySpan, Scope
from mirrorproof.operators.verdicts import count_verdicts
from mirrorproof.queries.catalog import QUERIES
from mirrorproof.session import session_builder
from mirrorproof.sources.cells import Replicas, TableAddress
from mirrorproof.sources.tables import save_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.purpose}")
        return 0
    spark = session_builder(f"mirrorproof {options.command}").getOrCreate()
    try:
        result = options.run(spark, options)
    except (ValueError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    json_lines = result.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    )
    with suppress(BrokenPipeError):
        for row in json_lines.toLocalIterator():
            print(row[0])
    return 0


def _count(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows of a cell table."""
    return count_rows(_build_table_address(options, options.source).read_cells(spark))


def _verify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count good, bad and updated rows, and save the bad and missing ones."""
    scope = _build_scope(spark, options)
    return verify_table(
        spark, _build_replicas(options), options.peer, options.out, scope
    )


def _span(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Verify only the rows in the given key spans."""
    spans = [KeySpan(*bounds) for bounds in options.keys]
    return verify_spans(
        spark, _build_replicas(options), options.peer, spans, options.out
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save the verdict and reason of every row, and print the totals."""
    scope = _build_scope(spark, options)
    return write_report(
        *_build_replicas(options).open(spark, options.peer), options.out, scope
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare two saved reports, and save the resolved, new and persistent mismatches."""
    changes = compare_reports(
        read_report(spark, options.earlier), read_report(spark, options.later)
    )
    return save_table(changes, f"{options.out}/changes").groupBy("change").count()


def _resume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Verify by key range, resuming from the progress saved in the output folder."""
    replicas = _build_replicas(options)
    scope = _build_scope(spark, options)
    ranges = KeyRanges(_build_table_address(options, options.ranges).read(spark))
    step_args = options.step, options.max_steps
    return verify_ranges(
        spark, replicas, options.peer, ranges, options.out, scope, *step_args
    )


def _window(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Verify in steps, using the peer's edit log to flag mismatches caused by in-flight writes."""
    replicas = _build_replicas(options)
    scope = _build_scope(spark, options)
    tables = _read_declared_families(spark, options), _build_table_address(
        options, options.log
    ).read(spark)
    step_args = options.steps, options.max_steps
    mismatches = verify_window(
        spark, replicas, options.peer, *tables, options.out, scope, *step_args
    )
    if mismatches is None:
        return spark.sql("SELECT false AS finished")
    return mismatches.groupBy("verdict", "reason", "in_flight").count()


def _live(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Verify tables under concurrent writes, and save every row's verdict and reason."""
    replicas = _build_replicas(options)
    scope = _build_scope(spark, options)
    verdicts = verify_live(
        spark, replicas, options.peer, scope, options.rechecks, options.pause
    )
    return count_verdicts(save_table(verdicts, f"{options.out}/live"))


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a folder of exported tables."""
    query = QUERIES[options.name]
    output_kwargs = {"out": options.out} if query.saves_tables else {}
    result = query.run(spark, options.folder, **output_kwargs)
    if options.out is None:
        return result
    saved = save_table(result, f"{options.out}/{options.name}")
    return saved.selectExpr("count(*) AS saved_records")


def _build_table_address(options: argparse.Namespace, location: str) -> TableAddress:
    return TableAddress(location, options.format, dict(options.option))


def _build_replicas(options: argparse.Namespace) -> Replicas:
    peer_locations = dict(options.known_peer) or {options.peer: options.peer}
    peers = {
        peer_id: _build_table_address(options, location)
        for peer_id, location in peer_locations.items()
    }
    return Replicas(_build_table_address(options, options.source), peers)


def _read_declared_families(
    spark: SparkSession, options: argparse.Namespace
) -> Families:
    if not options.declared:
        raise ValueError("name the table of declared families with --declared")
    return Families(_build_table_address(options, options.declared).read(spark))


def _build_scope(spark: SparkSession, options: argparse.Namespace) -> Scope:
    """Build the scope, rejecting unknown column families so a typo cannot pass as a clean audit."""
    scope = Scope.of(options.start, options.end, options.families)
    if scope.families and options.declared:
        _read_declared_families(spark, options).require_declared(scope.families)
    elif scope.families:
        require_families_present(
            scope.families,
            _build_table_address(options, options.source).read_cells(spark),
        )
    return scope


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument("source", help="location of the source table")
    table_parser.add_argument(
        "--format", default="parquet", help="a Spark data source, or 'catalog'"
    )
    table_parser.add_argument(
        "--option",
        metavar="NAME=VALUE",
        help="an option of that source",
        **key_value_kwargs,
    )

    peer_parser = argparse.ArgumentParser(add_help=False, parents=[table_parser])
    peer_parser.add_argument(
        "peer", help="location of the replica, or its id if peers are listed"
    )
    peer_parser.add_argument(
        "--known-peer", metavar="ID=LOCATION", help="lists a peer", **key_value_kwargs
    )
    peer_parser.add_argument("--out", required=True, help="folder for the saved tables")

    scope_parser = argparse.ArgumentParser(add_help=False, parents=[peer_parser])
    scope_parser.add_argument(
        "--start", type=int, help="first stamp of the source cells to verify"
    )
    scope_parser.add_argument(
        "--end", type=int, help="stamp at which to stop; needs --start"
    )
    scope_parser.add_argument("--families", help="comma-separated families to verify")
    scope_parser.add_argument(
        "--declared", help="table of declared families; else the source's count"
    )

    parser = argparse.ArgumentParser(prog="mirrorproof", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("count", _count, table_parser)
    add_command("verify", _verify, scope_parser)
    add_command("report", _report, scope_parser)

    compare_parser = add_command("compare", _compare)
    compare_parser.add_argument("earlier", help="output folder of a report")
    compare_parser.add_argument("later", help="output folder of a later report")
    compare_parser.add_argument(
        "--out", required=True, help="folder for the saved table"
    )

    span_parser = add_command("span", _span, peer_parser)
    span_kwargs = {
        "nargs": 2,
        "metavar": ("START", "STOP"),
        "action": "append",
        "required": True,
    }
    span_parser.add_argument(
        "--keys", help="a span; an empty bound leaves that end open", **span_kwargs
    )

    resume_parser = add_command("resume", _resume, scope_parser)
    resume_parser.add_argument("--ranges", required=True, help="table of key ranges")
    resume_parser.add_argument("--step", type=int, help="ranges per step")
    resume_parser.add_argument(
        "--max-steps", type=int, help="stop after this many steps"
    )

    window_parser = add_command("window", _window, scope_parser)
    window_parser.add_argument(
        "--log", required=True, help="table of the edits since the peer's snapshot"
    )
    window_parser.add_argument(
        "--steps", type=int, default=NUM_STEPS, help="steps of the whole run"
    )
    window_parser.add_argument(
        "--max-steps", type=int, help="stop after this many steps"
    )

    live_parser = add_command("live", _live, scope_parser)
    live_parser.add_argument(
        "--rechecks", type=int, default=2, help="readings after the first"
    )
    live_parser.add_argument(
        "--pause", type=float, default=60, help="seconds between two readings"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("folder", help="folder of exported tables")
    query_parser.add_argument(
        "--out", help="folder for the result and the tables that the query saves"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
