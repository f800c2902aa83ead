"""Shared support for streaming jobs: checkpointing, idempotent batches and backfill from exports."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mirrorproof.session import overridden

BACKFILL_BATCHES = 3

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and result tables in ``folder``.

    No watermark is set because a replica can lag by days and no record may be dropped. State
    therefore grows with the table and is stored on disk, in saved tables or RocksDB.

    Spark retries interrupted batches. Retries are idempotent because each batch starts from the
    table snapshots that precede it and writes under its own batch number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into one stream whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Apply a micro-batch to the saved tables. Batch numbers start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last applied batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query or resume from its checkpoint. The default trigger is ``availableNow``."""
        writer = (
            self.combine(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1))
            .trigger(**(trigger or {"availableNow": True}))
        )
        with overridden(self.spark, _default_state_conf(self.spark)):
            return writer.start()


def backfill_stream(
    job: StreamJob, *tables: DataFrame, num_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Backfill a new streaming job from full tables and return its result.

    Each batch takes one hash bucket from every table, so records arrive out of event-time order.
    The job stops after each batch and resumes from its checkpoint, as it would under a scheduler.
    """
    inputs = {f"{job.folder}/inbox-{i}": df for i, df in enumerate(tables)}
    for bucket in range(num_batches):
        for path, df in inputs.items():
            batch_df = df.where(f"pmod(xxhash64(*), {num_batches}) = {bucket}")
            batch_df.write.mode("append").parquet(path)
        streams = (
            job.spark.readStream.schema(t.schema).parquet(p) for p, t in inputs.items()
        )
        job.start(*streams).awaitTermination()
    return job.result()


def _default_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state settings that the session has not configured.

    These are fixed when a query first starts. Spark's own defaults would keep state on the heap,
    in 200 partitions regardless of cluster size.
    """
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {**ROCKSDB_STATE_CONF, "spark.sql.shuffle.partitions": str(parallelism)}
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
