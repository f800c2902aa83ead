"""Tests for reading cell tables and for the write and lookup guarantees of saved tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from mirrorproof import Replicas, SavedTable, TableAddress, TableError
from mirrorproof.model import COLUMN
from mirrorproof.plans.limits import BROADCAST_BYTES
from mirrorproof.plans.staging import stage
from mirrorproof.sources import saved
from mirrorproof.sources.cells import select_cell_columns
from mirrorproof.sources.saved import KeyedTable
from mirrorproof.sources.tables import save_table
from tests.support import (
    assert_records,
    cells,
    frame,
    parse_cells,
    records,
    count_records_read,
    settings,
)

PAIRS_SCHEMA = "key bigint, note string"


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ("* EXCEPT (ts)", "no column 'ts'"),
        ("* EXCEPT (ts), int(ts) AS ts", "must be bigint"),
        (
            "* EXCEPT (row_key), row_key COLLATE UTF8_LCASE AS row_key",
            "must be string or binary",
        ),
    ],
)
def test_rejects_invalid_cell_schema(spark, columns, complaint):
    df = spark.sql(f"SELECT {columns} FROM {{table}}", table=cells(spark, k="a:x@1=v"))
    with pytest.raises(TableError, match=complaint):
        select_cell_columns(df)


def test_rejects_unknown_unreadable_or_incompatible_peer(spark, tmp_path):
    df = cells(spark, k="a:x@1=v")
    df.write.parquet(str(tmp_path / "source"))
    df.withColumn("value", df.value.cast("string")).write.parquet(
        str(tmp_path / "text")
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "garbled").write_bytes(b"this is no Parquet file")
    peers = {
        name: TableAddress(str(tmp_path / name))
        for name in ("text", "garbled", "absent")
    }
    replicas = Replicas(TableAddress(str(tmp_path / "source")), peers)
    expected_errors = {
        "text ": "unknown peer",
        "absent": "cannot read",
        "garbled": "cannot read",
    }
    for peer_id, message in {**expected_errors, "text": "has columns"}.items():
        with pytest.raises(TableError, match=message):
            replicas.open(spark, peer_id)


def test_reads_cells_from_data_source_or_catalog(spark, tmp_path):
    cells(spark, k="a:x@1=v").selectExpr("1 AS extra", "*").write.orc(
        str(tmp_path / "orc")
    )
    spark.read.orc(str(tmp_path / "orc")).createOrReplaceTempView("parcels")
    for address in (
        TableAddress(str(tmp_path / "orc"), "orc"),
        TableAddress("parcels", "catalog"),
    ):
        assert_records(address.read_cells(spark), parse_cells(k="a:x@1=v"))


def test_replace_and_append_preserve_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = SavedTable(spark, tmp_path)
    original_df = table.replace(frame(spark, [(1, "old")], PAIRS_SCHEMA))
    table.replace(frame(spark, [(2, "new")], PAIRS_SCHEMA))
    table.append(frame(spark, [(3, "more")], PAIRS_SCHEMA))
    assert_records(SavedTable(spark, tmp_path).read(), [(2, "new"), (3, "more")])
    assert_records(spark.read.parquet(*table.paths()), [(2, "new"), (3, "more")])
    assert_records(original_df, [(1, "old")])
    assert (tmp_path / "notes.txt").exists()


def test_read_ignores_failed_and_incomplete_writes(spark, tmp_path):
    table = SavedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(spark, [(1, "good")], PAIRS_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(1).selectExpr(
                "id AS key", "string(raise_error('lost')) AS note"
            )
        )
    table.replace(frame(spark, [(2, "cut short")], PAIRS_SCHEMA))
    (Path(table.paths()[0]) / "_SUCCESS").unlink()
    assert_records(table.read(), [(1, "good")])


def test_empty_partitioned_table_is_readable(spark, tmp_path):
    save_table(
        frame(spark, [], PAIRS_SCHEMA), tmp_path / "table", partition_by=["note"]
    )
    reloaded_df = spark.read.parquet(str(tmp_path / "table"))
    assert (reloaded_df.columns, reloaded_df.count()) == (["key", "note"], 0)


def test_save_table_replaces_only_on_success_and_archives_previous_version(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    original_df = save_table(frame(spark, [(1, "old")], PAIRS_SCHEMA), path)
    with pytest.raises(PySparkException):
        save_table(
            original_df.selectExpr("key", "string(raise_error('lost')) AS note"), path
        )
    save_table(original_df.selectExpr("key + 1 AS key", "note"), path)
    assert_records(spark.read.parquet(path), [(2, "old")])
    assert_records(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), [(2, "old")]
    )
    assert_records(
        spark.read.parquet(f"{tmp_path}/_history/table-before-*"), [(1, "old")]
    )


def test_streaming_keyed_table_is_readable_by_path(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COLUMN)
    for cell_spec in ("a:x@1=v", "a:y@2=w"):
        table.upsert(cells(spark, k=cell_spec))
    assert_records(
        TableAddress(str(tmp_path)).read(spark), parse_cells(k="a:x@1=v a:y@2=w")
    )


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_key_lookup_handles_arbitrary_bytes(spark, tmp_path, kind):
    raw = [
        b"",
        b"it's",
        b"\\",
        b"\xff\xfe",
        "é".encode() * 90,
        *(b"%d" % n for n in range(30)),
    ]
    df = frame(spark, zip(raw, range(99)), "key binary, n int")
    df = df.withColumn("key", col("key").cast(kind))
    table = KeyedTable(spark, tmp_path, ["key"])
    table.replace(df)
    for row_ids in ([3], [0, 1, 2, *range(4, 28)], []):
        keys = stage(df.where(col("n").isin(row_ids)).select("key"))
        assert_records(table.read(keys=keys).select("n"), zip(row_ids))


def test_upserts_are_compacted_idempotent_and_support_time_travel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved, "FOLD_EVERY", 2)
    table = KeyedTable(spark, tmp_path, ["key"])
    snapshots = [{}]
    for version in range(7):
        changes = {version % 3: f"write {version}", 10 + version: "new"}
        for _ in range(1 + version % 2):
            table.upsert(frame(spark, changes.items(), PAIRS_SCHEMA), version)
        snapshots.append(snapshots[-1] | changes)
    assert len(table.paths()) == 3
    for version in (1, 3, 4, 7):
        assert_records(table.read(before=version), snapshots[version].items())
    lookup_keys = stage(frame(spark, [(0,), (99,)], "key bigint"))
    assert_records(table.read(keys=lookup_keys), [(0, "write 6")])


def test_bulk_lookup_by_full_key_uses_single_scan(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.replace(spark.range(50_000).selectExpr("string(id) AS key"))
    keys = stage(spark.range(2000).selectExpr("string(id) AS key"))

    def look_up():
        assert_records(table.read(keys=keys), zip(map(str, range(2000))))

    with settings(spark, {BROADCAST_BYTES.setting: 10_000}):
        assert count_records_read(spark, look_up) < 60_000


@pytest.mark.parametrize(
    ("limit", "most"), [(1 << 20, 2200), (5000, 3000), (0, 20_000)]
)
def test_candidates_include_all_records_matching_any_key_set(
    spark, tmp_path, limit, most
):
    df = spark.range(20_000).selectExpr(
        "string(id DIV 100) AS part", "string(id) AS key"
    )
    table = KeyedTable(spark, tmp_path, ["part", "key"])
    for version in range(3):
        table.upsert(df, version)
    full_keys = stage(df.where("int(key) < 2000"))
    key_prefixes = stage(frame(spark, [("3",), ("50",)], "part string"))
    with settings(spark, {BROADCAST_BYTES.setting: limit}):
        candidates = records(
            table.candidates(2, full_keys, key_prefixes, stage(df.limit(0)))
        )
    assert {int(key) for _, key in candidates} >= {*range(2000), *range(5000, 5100)}
    assert set(candidates.values()) == {2} and len(candidates) <= most
