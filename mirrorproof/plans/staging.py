"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.session import overridden
from mirrorproof.sources.folders import HadoopFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
RECORD_OVERHEAD_BYTES = 32
FIELD_BYTES = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor reaches"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="mirrorproof-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for one run's output tables."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Staged:
    """A DataFrame materialized on shared storage, with its row count and estimated size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def select(self, *columns: str) -> "Staged":
        """Select columns, keeping the original size as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: str) -> "Staged":
        """Filter rows, keeping the original row count and size as upper bounds."""
        return replace(self, frame=self.frame.where(condition))


def stage(df: DataFrame, as_table: bool = False) -> Staged:
    """Write ``df`` to a reliable checkpoint and collect size metrics in the same pass.

    A checkpoint inherits Spark's size estimate, which joins multiply. In a loop, the estimate soon
    has so many digits that query planning stalls, so iterative jobs must periodically reset it by
    staging with ``as_table=True``.
    """
    spark = df.sparkSession
    if as_table:
        return _stage_table(df, new_run_path(spark, "staged"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return _save_with_metrics(df, lambda observed_df: observed_df.checkpoint())


class Scratch:
    """Context manager that stages tables in a new temporary directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = HadoopFolder(spark, new_run_path(spark, "scratch"))
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.files.delete(self._folder.path(), True)

    def stage(self, df: DataFrame) -> Staged:
        """Materialize ``df`` as a table that stays readable until the context exits."""
        return _stage_table(df, f"{self._folder.location}/{next(self._numbers)}")


def _stage_table(df: DataFrame, path: str) -> Staged:
    spark = df.sparkSession

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        # The shuffle files are not read again after the write, so clean them up immediately.
        with overridden(spark, {SHUFFLE_CLEANUP_CONF_KEY: "true"}):
            observed_df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return _save_with_metrics(df, write_and_reload)


def _save_with_metrics(df: DataFrame, save: Callable[[DataFrame], DataFrame]) -> Staged:
    field_sizes_sql = " + ".join(
        _field_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    observation = Observation()
    metric_cols = aliased_columns(
        rows="count(*)", size_bytes=f"sum({RECORD_OVERHEAD_BYTES}L + {field_sizes_sql})"
    )
    saved_df = save(df.observe(observation, *metric_cols))
    metrics = observation.get
    return Staged(saved_df, metrics["rows"], metrics["size_bytes"] or 0)


def _field_size_sql(column: str, data_type: DataType) -> str:
    """Return SQL that estimates a field's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _field_size_sql(f"{column}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _field_size_sql(f"string({column})", StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{FIELD_BYTES} + coalesce(octet_length({column}), 0)"
    return str(FIELD_BYTES)
