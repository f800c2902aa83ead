"""Helpers for building small test tables and comparing results."""

import json
import re
import tempfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from mirrorproof.sources.exports import CELL_SCHEMA, SCHEMAS

CELL_PATTERN = re.compile(r"(\w+):([^@]*)@(-?\d+)=(\S*)")

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema such as ``"a string, b bigint"``."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    columns = [[row[i] for row in rows] for i in range(len(fields))]
    return pa.table(columns, schema=pa.schema(fields))


def frame(spark, rows, schema: str = CELL_SCHEMA):
    """Create a DataFrame from tuples; ``schema`` is a DDL string or an export table name."""
    return spark.createDataFrame(arrow_table(list(rows), SCHEMAS.get(schema, schema)))


def parse_cells(**rows: str) -> list[tuple]:
    """Parse ``key="family:qualifier@ts=value ..."`` arguments into cell tuples."""
    return [
        (key, family, qualifier, int(ts), value.encode())
        for key, text in rows.items()
        for family, qualifier, ts, value in CELL_PATTERN.findall(text)
    ]


def cells(spark, **rows: str):
    """Create a cell DataFrame from ``key="family:qualifier@ts=value ..."`` arguments."""
    return frame(spark, parse_cells(**rows))


def records(df) -> Counter:
    """Collect a DataFrame's rows into a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def assert_records(df, expected) -> None:
    """Assert that a DataFrame contains exactly the expected tuples, in any order."""
    actual, expected = records(df), Counter(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:5]}, absent: {missing[:5]}"


def run_sql(export_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over an export directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, export_dir, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, expected = run_sql(export_dir, sql)
    assert df.columns == columns, f"{df.columns} is not {columns}"
    assert_records(df, expected)


def collect_task_metrics(spark, action) -> list[dict]:
    """Run ``action()`` and return its Spark task metrics, captured in a temporary event log."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_conf = sc.conf().clone().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (Path(log_dir) / "work").read_bytes().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_records_read(spark, action) -> int:
    """Run ``action()`` and count the records its tasks read from files and checkpoints."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


@contextmanager
def settings(spark, values: dict):
    """Set Spark config values for a ``with`` block and unset them on exit."""
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
