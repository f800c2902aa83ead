"""Tests for the correctness and load distribution of the skew-resistant plan helpers."""

import random
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, expr, spark_partition_id

from mirrorproof import KeyRanges, scan
from mirrorproof.model import COLUMN
from mirrorproof.operators import diffs, listings
from mirrorproof.plans import running as running_module
from mirrorproof.plans.components import find_connected_components
from mirrorproof.plans.inline import inline_sorted_array
from mirrorproof.plans.joins import JOIN_TYPES, join_lookup
from mirrorproof.plans.limits import BROADCAST_BYTES, TASK_ROWS
from mirrorproof.plans.running import (
    group_sum,
    cumulative_max,
    with_running_measures,
    cumulative_sum,
)
from mirrorproof.plans.staging import Scratch, get_checkpoint_dir, stage
from mirrorproof.queries.catalog import QUERIES
from mirrorproof.sources.exports import Exports
from tests.support import (
    assert_matches_sql,
    assert_records,
    frame,
    records,
    count_records_read,
    settings,
)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that shuffle partition sizes can be measured."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def capture_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df) -> float:
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("group", [["name"], []])
def test_running_measures_match_python_reference(spark, any_limits, group):
    rng = random.Random(3)
    names = ["hot"] * 20 + ["warm"] * 3 + [str(n) for n in range(15)]
    rows = [(rng.choice(names), n, rng.randint(-99, n)) for n in range(1500)]
    expected = []
    for group_rows in (
        ([r for r in rows if r[0] == n] for n in set(names)) if group else [rows]
    ):
        amounts = [row[2] for row in group_rows]
        running_values = zip(group_rows, accumulate(amounts), accumulate(amounts, max))
        expected += [
            (*row, cumsum, cummax, sum(amounts))
            for row, cumsum, cummax in running_values
        ]

    df = frame(spark, rng.sample(rows, len(rows)), "name string, n bigint, x bigint")
    measures = {
        "so_far": cumulative_sum("x"),
        "peak": cumulative_max("x"),
        "total": group_sum("x"),
    }
    assert_records(with_running_measures(df, group, ["n"], **measures), expected)


def test_running_measures_reuse_shuffle_for_chunk_totals(spark, tmp_path):
    num_rows, path = 100_000, str(tmp_path / "table")
    spark.range(num_rows).selectExpr(
        "string(id % 2) AS name", "id", "-id AS other"
    ).write.parquet(path)

    def check_row_numbers():
        numbered_df = with_running_measures(
            spark.read.parquet(path), ["name"], ["id"], nth=cumulative_sum("1")
        )
        assert not numbered_df.where("nth <> id DIV 2 + 1").collect()

    with settings(spark, {TASK_ROWS.setting: 5000}):
        assert (
            2 * num_rows
            <= count_records_read(spark, check_row_numbers)
            < 2.1 * num_rows
        )


def test_running_measures_split_skewed_group_when_sample_is_capped(
    spark, tight_limits, uncoalesced, monkeypatch
):
    monkeypatch.setattr(running_module, "MAX_PIECES", 50)
    df = spark.range(20_000).selectExpr("string(id DIV 20000) AS name", "id")
    numbered_df = with_running_measures(df, ["name"], ["id"], nth=cumulative_sum("1"))
    assert numbered_df.where("nth <> id + 1").count() == 0
    assert largest_task_share(numbered_df) < 0.35


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    "limit", [10**6, 1000, 0], ids=["broadcast", "filtered", "shuffled"]
)
def test_join_lookup_matches_native_join(spark, tight_limits, limit, how):
    df = spark.range(3000).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 1000), 7) AS key", "id"
    )
    lookup_df = spark.range(0, 1200, 4).selectExpr("id AS key", "-id AS fact")
    with settings(spark, {BROADCAST_BYTES.setting: limit}):
        joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert records(joined_df) == records(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("key, filtered", [("id", True), ("int(id)", False)])
def test_join_lookup_uses_bloom_filter_only_when_key_types_match(
    spark, capsys, key, filtered
):
    lookup_df = spark.range(300).selectExpr(f"{key} AS id")
    with settings(spark, {BROADCAST_BYTES.setting: 1000}):
        joined_df = join_lookup(spark.range(3000), lookup_df, ["id"])
    assert ("bloom_block" in capture_query_plan(joined_df, capsys)) == filtered
    assert joined_df.count() == 300


def test_shuffle_join_distributes_duplicate_rows_of_hot_key(
    spark, tight_limits, uncoalesced
):
    df = spark.range(0, 6400, numPartitions=64).selectExpr("id DIV 6400 AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS fact")
    assert largest_task_share(join_lookup(df, lookup_df, ["key"])) < 0.35


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, capsys):
    df = spark.range(10).selectExpr("id AS key")
    with settings(spark, {BROADCAST_BYTES.setting: 5000}):
        for length, expect_broadcast in ((10, True), (1000, False)):
            lookup_df = df.selectExpr(
                "key", f"struct(repeat('x', {length}) AS text) AS fact"
            )
            plan = capture_query_plan(join_lookup(df, lookup_df, ["key"]), capsys)
            assert ("SortMergeJoin" not in plan) == expect_broadcast


def test_join_lookup_rejects_join_type_that_duplicates_salted_rows(spark):
    with pytest.raises(ValueError, match="join type"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_connected_components_of_chain_hubs_and_isolated_nodes(spark):
    edges = [(f"chain{n}", n + step) for n in range(400) for step in (0, 1)]
    edges += [(f"batch{n}", 1000) for n in range(200)] * 2
    edges += [(f"star{suffix}", 2000 + n) for n in range(200) for suffix in ("", n)]
    edges += [("alone", 5000), ("alone", 5001), ("single", 6000)]
    labels_df = find_connected_components(
        frame(spark, edges, "k string, t bigint"), "k", "t"
    )
    components_df = labels_df.groupBy("component").agg(
        expr("array_join(collect_set(rtrim('0123456789', k)), '+')"), count("*")
    )
    expected_sizes = {"chain": 400, "batch": 200, "star": 201, "alone": 1, "single": 1}
    assert_records(components_df.drop("component"), expected_sizes.items())


def test_connected_components_converge_on_chain_requiring_many_iterations(spark):
    edges_df = spark.range(200_000).selectExpr(
        "id AS k", "explode(array(id, id + 1)) AS t"
    )
    sizes_df = (
        find_connected_components(edges_df, "k", "t").groupBy("component").count()
    )
    assert_records(sizes_df.drop("component"), [(200_000,)])


def test_table_over_row_limit_is_not_inlined(spark):
    assert inline_sorted_array(spark.range(4), 3) is None
    assert inline_sorted_array(spark.range(3), 3).length == 3


@pytest.mark.parametrize("key_type", ["binary", "string"])
def test_range_assignment_handles_non_utf8_keys(spark, key_type):
    range_rows = [(1, b"\x10", "a"), (2, b"\x80", None), (3, b"\xfe\x00", "c")]
    ranges_df = frame(
        spark, range_rows, "range_id bigint, start_key binary, server string"
    )
    row_keys = [b"", b"\x10", b"\x7f", b"\xfe", b"\xff"]
    keys_df = frame(spark, enumerate(row_keys), "n int, row_key binary")
    assigned_df = KeyRanges(
        ranges_df.withColumn("start_key", col("start_key").cast(key_type))
    ).assign(keys_df.withColumn("row_key", col("row_key").cast(key_type)))
    assert_records(assigned_df.select("n", "range_id"), enumerate([None, 1, 1, 2, 3]))


def test_stage_uses_reliable_checkpoint_in_checkpoint_dir(spark):
    staged = stage(spark.range(5))
    assert staged.rows == staged.frame.count() == 5
    assert "ReliableCheckpointRDD" in staged.frame.rdd.toDebugString().decode()
    assert (
        get_checkpoint_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_stage_writes_and_counts_rows_once_after_task_retry(spark, as_table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    flaky_df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    staged = stage(flaky_df, as_table)
    assert staged.rows == staged.frame.count() == 50_000


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_mock_session(master: str, **conf):
        context = Mock(master=master, getCheckpointDir=lambda: None)
        return Mock(sparkContext=context, conf=conf)

    assert Path(get_checkpoint_dir(make_mock_session("local[2]"))).is_dir()
    assert (
        get_checkpoint_dir(
            make_mock_session("yarn", **{"spark.checkpoint.dir": "hdfs:///c/"})
        )
        == "hdfs:///c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn"))


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("scan_time_range", "LessThan(ts,"),
        ("scan_families", "In(family, [info,money])"),
    ],
)
def test_scope_predicates_are_pushed_down(spark, awkward, capsys, name, pushed):
    plan = capture_query_plan(QUERIES[name].run(spark, awkward), capsys)
    assert pushed in re.search("PushedFilters: .*", plan)[0]


@pytest.mark.parametrize("name", ["count_rows", "missing_rows", "classify_rows"])
def test_row_key_scans_prune_other_columns(spark, awkward, capsys, name):
    plan = capture_query_plan(QUERIES[name].run(spark, awkward), capsys)
    assert set(re.findall("ReadSchema: (.*)", plan)) == {"struct<row_key:string>"}


@pytest.mark.parametrize("name", ["scan_latest", "cell_diff", "replica_majority"])
def test_replica_comparison_uses_one_shuffle_with_partial_aggregation(
    spark, awkward, capsys, name
):
    plan = capture_query_plan(QUERIES[name].run(spark, awkward), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_max" in plan
    assert not re.search("Python|Join|collect_list", plan)


def test_replicas_bucketed_by_column_are_compared_without_shuffle(
    spark, awkward, capsys
):
    exports = Exports(spark, awkward)
    for side, cells_df in exports.copies.items():
        cells_df.write.bucketBy(5 if side == "standby" else 4, *COLUMN).saveAsTable(
            f"bucketed_{side}"
        )
    source, peer, standby = (spark.table(f"bucketed_{side}") for side in exports.copies)
    assert "Exchange" not in capture_query_plan(diffs.cell_diff(source, peer), capsys)
    results = {
        "cell_diff": diffs.cell_diff(source, peer),
        "mismatch_reasons": listings.mismatch_reasons(source, peer),
        "version_history_diff": diffs.version_history_diff(source, peer),
        "replica_majority": diffs.replica_majority(source, peer, standby),
        "good_rows": listings.good_rows(scan(exports.source), scan(exports.peer)),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, awkward, QUERIES[name].sql)


def test_small_groups_do_not_consume_split_points(spark, tight_limits, monkeypatch):
    monkeypatch.setattr(running_module, "MAX_PIECES", 10)
    df = spark.range(20_000).selectExpr("if(id < 128, -1, id) AS name", "id AS n")
    split_points = running_module._find_split_points(df, ["name"], ["n"])
    assert_records(split_points.frame.select("name"), [(-1,)] * 8)


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.stage(spark.range(5)).frame
        retained = stage(temp_df, as_table=True)
        temp_files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert temp_files and all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert retained.frame.count() == retained.rows == 5
