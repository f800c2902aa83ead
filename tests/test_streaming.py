"""Tests that streaming jobs update incrementally and produce exact results after a crash."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from mirrorproof import Families, Scope
from mirrorproof.operators.scans import with_hex_values
from mirrorproof.plans import joins
from mirrorproof.queries import streams
from mirrorproof.queries.migration import (
    EXPORT_MS,
    FIRST_WRITE_MS,
    LOG_START_MS,
    SLOW_DELIVERY_MS,
)
from mirrorproof.sources import saved
from mirrorproof.sources.exports import Exports
from mirrorproof.streaming.cells import LatestCells, RowCounts
from mirrorproof.streaming.deliveries import DeliveryCheck, LagWindows
from mirrorproof.streaming.verification import CatchUpVerifier, LiveVerdicts
from tests.support import (
    assert_matches_sql,
    assert_records,
    cells,
    frame,
    parse_cells,
    count_records_read,
)

# Job name -> (job factory, input table names, reference SQL for the expected result).
JOBS = {
    "latest_cells": (
        lambda exports, output_dir: LatestCells(exports.spark, output_dir),
        ["source_cells"],
        streams.STREAM_LATEST_CELLS_SQL,
    ),
    "row_counts": (
        lambda exports, output_dir: RowCounts(exports.spark, output_dir),
        ["source_cells"],
        streams.STREAM_ROW_COUNTS_SQL,
    ),
    "live_verdicts": (
        lambda exports, output_dir: LiveVerdicts(exports.spark, output_dir),
        ["source_cells", "peer_cells"],
        streams.STREAM_VERIFY_SQL,
    ),
    "catch_up": (
        lambda exports, output_dir: CatchUpVerifier(
            exports.source, exports.peer, output_dir
        ),
        ["peer_edits"],
        streams.STREAM_CATCH_UP_SQL,
    ),
    "delivery_check": (
        lambda exports, output_dir: DeliveryCheck(
            exports.spark,
            output_dir,
            Families(exports.families),
            Scope(LOG_START_MS, EXPORT_MS),
            SLOW_DELIVERY_MS,
        ),
        ["source_cells", "peer_edits"],
        streams.STREAM_DELIVERY_CHECK_SQL,
    ),
    "lag_windows": (
        lambda exports, output_dir: LagWindows(
            exports.spark, output_dir, FIRST_WRITE_MS, SLOW_DELIVERY_MS
        ),
        ["peer_edits"],
        streams.STREAM_LAG_WINDOWS_SQL,
    ),
}


def feed_and_run(job, *batches) -> None:
    """Append one batch to each input stream and run the job until all are processed."""
    inputs = []
    for n, batch in enumerate(batches):
        batch.write.mode("append").parquet(f"{job.folder}/input-{n}")
        inputs.append(
            job.spark.readStream.schema(batch.schema).parquet(f"{job.folder}/input-{n}")
        )
    job.start(*inputs).awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(saved, "FOLD_EVERY", 3)
    create_job, table_names, reference_sql = JOBS[name]
    exports = Exports(spark, awkward)
    input_dfs = [exports.read(table_name) for table_name in table_names]
    feed_and_run(
        create_job(exports, str(tmp_path)),
        *(df.where("hash(*) > 0") for df in input_dfs),
    )

    failing_job = create_job(exports, str(tmp_path))
    original_apply = failing_job.apply

    def apply_and_crash(batch, batch_id):
        original_apply(batch, batch_id)
        raise OSError("a crash made up for the test")

    failing_job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        feed_and_run(failing_job, *(df.where("hash(*) <= 0") for df in input_dfs))

    restarted_job = create_job(exports, str(tmp_path))
    feed_and_run(restarted_job, *(df.limit(0) for df in input_dfs))
    assert_matches_sql(with_hex_values(restarted_job.result()), awkward, reference_sql)

    # Duplicate records in a later batch must not change the result either.
    feed_and_run(restarted_job, *(df.where("hash(*) % 3 = 0") for df in input_dfs))
    assert_matches_sql(with_hex_values(restarted_job.result()), awkward, reference_sql)


def test_single_record_batch_reads_small_fraction_of_state(spark, tmp_path):
    key_exprs = "if(id % 3 = 0, '5th', string(xxhash64(id))) AS row_key, 'a' AS family"
    cell_exprs = "string(id) AS qualifier, 2L AS ts, X'' AS value"
    source = spark.sql(f"SELECT {key_exprs}, {cell_exprs} FROM range(150000)")
    stale_peer = source.withColumn("ts", expr("if(row_key = '5th', ts, 1L)"))
    cell = frame(spark, [("5th", "a", "9", 3, b"v")])
    edit = frame(spark, [(1, "PUT", "5th", "a", "9", 3, b"v", None, 3)], "peer_edits")

    counts = RowCounts(spark, f"{tmp_path}/a")
    verdicts = LiveVerdicts(spark, f"{tmp_path}/b")
    catch_up = CatchUpVerifier(source, stale_peer, f"{tmp_path}/c")
    counts.apply(counts.combine(source), 1)
    verdicts.apply(verdicts.combine(source, stale_peer), 1)
    feed_and_run(catch_up, edit.limit(0))
    for job, inputs in ((counts, [cell]), (verdicts, [cell, cell]), (catch_up, [edit])):
        assert (
            0
            < count_records_read(spark, partial(job.apply, job.combine(*inputs), 2))
            < 15_000
        )
    assert_records(catch_up.result(), [(0, 100_000, 1)])


def test_large_batch_scans_column_state_once_and_writes_only_changes(spark, tmp_path):
    key_exprs = "string(id DIV 100) AS row_key, 'a' AS family, string(id) AS qualifier"
    source = spark.sql(f"SELECT {key_exprs}, 2L AS ts, X'' AS value FROM range(200000)")
    changes = [
        *(("PUT", str(n // 100), "a", str(n), 2, b"") for n in range(0, 200_000, 100)),
        *(("DELETE_FAMILY", str(n), "a", None, 1, None) for n in range(1500)),
        ("PUT", "7", "a", "701", 3, b"v"),
        ("DELETE_FAMILY", "8", "a", None, 2, None),
    ]
    edits = frame(
        spark, [(n, *change, None, 3) for n, change in enumerate(changes)], "peer_edits"
    )

    job = CatchUpVerifier(source, source, str(tmp_path))
    feed_and_run(job, edits.limit(0))
    assert (
        count_records_read(spark, partial(job.apply, job.combine(edits), 2)) < 250_000
    )
    assert job.columns.read(merged=False).count() == 200_001
    assert_records(job.result(), [(1998, 0, 2)])


def test_column_and_difference_tables_are_each_scanned_once(spark, tmp_path):
    key_exprs = "string(id DIV 20) AS row_key, 'a' AS family, string(id) AS qualifier"
    source = spark.sql(f"SELECT {key_exprs}, 2L AS ts, X'' AS value FROM range(30000)")
    puts = [
        (n, "PUT", str(n // 20), "a", str(n), 2, b"", None, 3) for n in range(30_000)
    ]
    edits = frame(spark, puts[:20] + puts[20::20], "peer_edits")

    job = CatchUpVerifier(source, source.withColumn("ts", expr("1L")), str(tmp_path))
    # Every column differs. Initialization reads both snapshots as well as columns and differences.
    assert count_records_read(spark, job._verify_snapshots) < 4 * 30_000 + 5000
    assert (
        count_records_read(spark, partial(job.apply, job.combine(edits), 1))
        < 2 * 30_000 + 5000
    )
    assert_records(job.result(), [(1, 1499, 0)])


def test_retracts_differences_despite_nulls_duplicates_and_earlier_deletes(
    spark, tmp_path
):
    null_cells = [
        (None, "a", "x", 1, b"v"),
        ("n", "a", None, 1, b"v"),
        ("t", "a", "x", None, None),
    ]
    source = frame(spark, 2 * (null_cells + parse_cells(k="a:x@5=v", j="a:x@5=v")))
    peer = frame(
        spark, parse_cells(k="a:x@1=u a:y@1=u", j="a:x@5=v", t="a:x@1=v", p="a:x@1=v")
    )
    job = CatchUpVerifier(source, peer, str(tmp_path))
    first = [
        ("DELETE_FAMILY", "k", None, 3),
        ("DELETE_COLUMN", "j", "x", 5),
        ("PUT", "t", "x", 2),
    ]
    second = [("PUT", key, "x", 5) for key in ("k", "j", None)] + [("PUT", "k", "y", 3)]
    for changes, counters in ((first, (1, 0, 3)), (second + first, (2, 0, 2))):
        edits = [
            (1, op, key, "a", qualifier, ts, b"v", None, 9)
            for op, key, qualifier, ts in changes
        ]
        feed_and_run(job, frame(spark, 2 * edits, "peer_edits"))
        assert_records(job.result(), [counters])
    assert_records(
        job.differences.read().drop("family"),
        [
            (None, "x", 1, None, 1),
            ("n", None, 1, None, 1),
            ("t", "x", None, 2, 1),
            ("j", "x", 5, None, 1),
            ("p", "x", None, 1, 1),
        ],
    )


def test_false_positive_candidates_in_large_batch_do_not_affect_counters(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved, "MAX_NAMED_KEYS", 0)
    monkeypatch.setattr(joins, "SIEVE_KEYS_PER_BLOCK", 80)
    result = streams.stream_catch_up(spark, awkward, str(tmp_path))
    assert_matches_sql(result, awkward, streams.STREAM_CATCH_UP_SQL)


def test_late_record_moves_row_to_earlier_day(spark, tmp_path):
    job = RowCounts(spark, str(tmp_path))
    feed_and_run(
        job, cells(spark, a="f:x@86400000=v", b="f:x@86400000=v", c="f:x@172800000=v")
    )
    feed_and_run(job, cells(spark, a="f:x@86400000=v", c="f:x@86399999=v"))
    assert_records(job.result(), [(0, 1, 1), (86_400_000, 2, 3)])


def test_out_of_order_delivery_moves_change_to_earlier_hourly_window(spark, tmp_path):
    job = LagWindows(spark, str(tmp_path), not_before_ms=5, slow_ms=10)
    for batch in ([(1, 5, 3_600_000), (2, 5, 15), (3, 4, 9)], [(1, 5, 16), (2, 5, 15)]):
        edits = [
            (n, "PUT", "k", "a", "x", ts, b"", "north", arrival)
            for n, ts, arrival in batch
        ]
        feed_and_run(job, frame(spark, edits, "peer_edits"))
    assert_records(job.result(), [("north", 0, 2, 1, 11)])


def test_delivery_status_is_corrected_when_edit_arrives(spark, tmp_path):
    families = Families(frame(spark, [("a", 1, None, True)], "column_families"))
    job = DeliveryCheck(spark, str(tmp_path), families, Scope(0, 100), slow_ms=10)
    for arrivals, expected in (
        ([], [("UNDELIVERED", None)]),
        ([16], [("LATE", 11)]),
        ([15], []),
    ):
        edits = [
            (1, "PUT", "k", "a", "x", 5, None, "north", arrival) for arrival in arrivals
        ]
        feed_and_run(job, cells(spark, k="a:x@5=v"), frame(spark, edits, "peer_edits"))
        assert_records(job.result().select("status", "lag_ms"), expected)


def test_verdict_reflects_updates_to_either_side_and_earlier_batches(spark, tmp_path):
    job = LiveVerdicts(spark, str(tmp_path))
    steps = [
        ("", "a:x@1=v", None),
        ("a:x@2=w", "", "BAD"),
        ("", "a:w@1=v", "UPDATED"),
        ("a:w@1=v", "", "BAD"),
        ("a:x@0=u", "a:x@2=w", "GOOD"),
    ]
    for source, peer, verdict in steps:
        feed_and_run(job, cells(spark, k=source), cells(spark, k=peer))
        assert_records(job.result(), [("k", verdict)] if verdict else [])
    assert job.differences.read().count() == 0
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_counters_update_per_batch_and_tombstones_persist(spark, tmp_path):
    job = CatchUpVerifier(
        cells(spark, k="a:x@5=v"), cells(spark, k="a:x@1=u"), str(tmp_path)
    )
    put = ("PUT", "k", "a", "x", 5, b"v")
    delete = ("DELETE_FAMILY", "k", "a", None, 5, None)
    for change, counters in ((put, (1, 0, 0)), (delete, (0, 0, 1)), (put, (0, 0, 1))):
        feed_and_run(job, frame(spark, [(1, *change, "north", 9)], "peer_edits"))
        assert_records(job.result(), [counters])
    assert_records(job.counters.read(before=1), [(0, 1, 0)])


def test_keeps_latest_cell_across_batches_and_breaks_ties_by_greater_value(
    spark, tmp_path
):
    job = LatestCells(spark, str(tmp_path))
    feed_and_run(job, cells(spark, k="a:kept@5=m a:tied@5=m a:moved@5=m a:again@5=m"))
    feed_and_run(
        job, cells(spark, k="a:kept@4=z a:kept@5=a a:tied@5=z a:moved@6=a a:again@5=m")
    )
    assert_records(
        job.result(), parse_cells(k="a:kept@5=m a:tied@5=z a:moved@6=a a:again@5=m")
    )
