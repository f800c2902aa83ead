"""Helpers for running vectorised text processing in Spark tasks with bounded memory."""

import os
import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from mirrorproof.llm.arrays import find_run_offsets

# Vectorised code uses dozens of bytes per character, so process text in slices of about this size.
SLICE_BYTES = 1 << 19
ROW_BYTES = 64

# Each batch is copied several times off-heap, so Spark's 64 MB default would strain small executors.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

MAX_MODEL_BYTES = 256 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(text, lit(""))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, streamed: bool = False
) -> Callable[..., Column]:
    """Wrap ``func(texts, *extra_arrays)`` as an Arrow UDF over a text column and extra columns.

    ``func`` receives whole texts, with nulls as empty strings and invalid UTF-8 replaced, and
    returns one value per text. Set ``streamed`` to yield results slice by slice when the output is
    larger than the input.
    """
    prepare_workers()

    def process_slices(texts: pa.Array, *extra_arrays: pa.Array) -> Iterator[pa.Array]:
        for row_slice, decoded in iter_text_slices(texts):
            yield func(decoded, *(column[row_slice] for column in extra_arrays))

    def batch_udf(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(process_slices(*columns)))

    def iterator_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield from (
                process_slices(*columns)
                if isinstance(columns, tuple)
                else process_slices(columns)
            )

    # The UDF is deterministic. The flag only stops Catalyst from duplicating it into filters.
    udf = arrow_udf(
        iterator_udf if streamed else batch_udf, return_type
    ).asNondeterministic()
    return lambda text, *extra_columns: udf(text_or_empty(text), *extra_columns)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[str]]]:
    """Decode a column in slices of about ``SLICE_BYTES``, without splitting any text."""
    encoded = texts.cast(pa.large_binary())
    sizes = pc.binary_length(encoded).to_numpy() + ROW_BYTES
    for start, end in pairwise(
        find_run_offsets(np.cumsum(sizes) // SLICE_BYTES).tolist()
    ):
        raw = encoded[start:end].to_pylist()
        yield slice(start, end), [text.decode(errors="replace") for text in raw]


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model after checking its size."""
    if (size := len(pickle.dumps(model))) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {size} bytes is too large to send to every executor"
        )
    return spark.sparkContext.broadcast(model)


def prepare_workers() -> None:
    """Configure the active session to run this package's Python UDFs.

    Lowers the Arrow batch size unless it is already set. In local mode, also adds the package to
    the workers' ``PYTHONPATH``; on a cluster, ship it with ``--py-files``.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.master.split("[")[0] == "local":
        paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, paths), str(Path(__file__).resolve().parents[2])]
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
