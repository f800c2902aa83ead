"""Test that shards are balanced, ordered and contiguous, using one shuffle and no Python UDFs."""

import random
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from mirrorproof.llm.sharding import assign_shards, text_bytes, write_shards
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, count_shuffles
from tests.support import assert_records, frame

ROWS = "doc_id bigint, key bigint, size bigint"

KEY_GENERATORS = {
    "uniform": lambda rng: rng.getrandbits(64) - 2**63,
    "clustered": lambda rng: rng.choice([-(2**63), 0, 2**63 - 1000])
    + rng.randrange(1000),
    "one hot key": lambda rng: 7 if rng.random() < 0.4 else int(rng.expovariate(1e-6)),
    "a single key": lambda rng: 7,
}


def shard_rows(spark, rows, num_shards: int, tolerance: float = 0.01):
    return assign_shards(
        frame(spark, rows, ROWS), num_shards, col("key"), col("size"), tolerance
    )


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("keys", KEY_GENERATORS)
def test_boundaries_are_within_tolerance_for_each_key_distribution(
    spark, any_limits, keys
):
    rng = random.Random(14)
    rows = [
        (n, KEY_GENERATORS[keys](rng), int(rng.lognormvariate(4, 0.7)))
        for n in range(3000)
    ]
    shards = group_by_shard(shard_rows(spark, rows, 5, tolerance=0.001))
    ordered_rows = [tuple(row[:3]) for shard_id in range(5) for row in shards[shard_id]]
    assert sorted(ordered_rows) == rows
    assert [key for _, key, _ in ordered_rows] == sorted(key for _, key, _ in rows)
    *cumulative_sizes, total = accumulate(
        sum(row.size for row in shards[shard_id]) for shard_id in range(5)
    )
    max_error = max(0.001 * total / 5, max(size for *_, size in rows) / 2)
    assert cumulative_sizes == pytest.approx(
        [total * n / 5 for n in range(1, 5)], abs=max_error
    )


def test_rows_with_same_key_share_a_shard_when_tolerance_allows(spark):
    sharded_df = shard_rows(
        spark, [(n, n // 7, 1) for n in range(1000)], 4, tolerance=0.02
    )
    assert sharded_df.select("key", "shard").distinct().count() == 143


def test_handles_nulls_duplicates_and_fewer_rows_than_shards(spark):
    rows = [(None, None, None), (1, 5, 10), (1, 5, 10), (2, 6, -3), (3, 9, 20)]
    sharded_df = shard_rows(spark, rows, 8)
    assert_records(sharded_df.drop("shard", "slot"), rows)
    assert set(group_by_shard(sharded_df)) <= set(range(8))
    assert (
        sum(
            map(
                len,
                group_by_shard(shard_rows(spark, [(1, 1, 0), (2, 2, 0)], 3)).values(),
            )
        )
        == 2
    )


def test_shards_use_one_shuffle_no_python_udfs_and_are_written_in_order(
    spark, tight_limits, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *map(str, range(200))]
    df = documents(spark, texts).withColumn("size", text_bytes())
    assert collect_by_id(df, "size") == [
        len((text or "").encode()) + 1 for text in texts
    ]
    sharded_df = assign_shards(df, 2, xxhash64("text"), col("size"))
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert (
        count_shuffles(sharded_df) == 1 and "Python" not in plan and "Arrow" not in plan
    )

    write_shards(sharded_df, str(tmp_path / "out"))
    for shard_id, rows in group_by_shard(sharded_df).items():
        files = sorted(tmp_path.glob(f"out/shard={shard_id}/*.parquet"))
        written_ids = [
            n
            for file in files
            for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert len(files) > 1 and written_ids == [row.doc_id for row in rows]
