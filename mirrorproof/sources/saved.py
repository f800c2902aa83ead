"""Versioned Parquet tables that store state for streams, upserts and resumable runs.

Each write goes to a new subdirectory and is committed by Spark's ``_SUCCESS`` marker. Readers never
see a partial write, a failed run leaves the last committed table intact, and retrying a write
creates no duplicates. Concurrent writers to the same table are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from mirrorproof.plans.joins import filter_by_keys, prefilter_by_keys
from mirrorproof.plans.staging import Staged
from mirrorproof.sources.folders import HadoopFolder

WRITE_NAME = re.compile(r"v(?P<first>\d+)-(?P<last>\d+)-[0-9a-f]+")

# Files are sorted by key and use small pages so Parquet's page index can serve point lookups.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.page.row.count.limit": "256",
}

# Limits for key pushdown. Spark only pushes down individual values for IN lists of at most ten.
MAX_NAMED_KEYS = 1000
KEYS_PER_LIST = 10

# Metadata column in which a keyed table stores each record's write number.
WRITE_NUMBER = "_write"

# Tiered compaction factor: merge every N upserts, then every N merged segments, and so on.
FOLD_EVERY = 8


@dataclass(frozen=True, order=True)
class WriteSegment:
    """A subdirectory containing the result of writes ``first`` through ``last``."""

    last: int
    first: int
    path: str


class SavedTable:
    """A versioned table in ``folder`` that supports overwrite and append."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._schema: StructType | None = None

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed write exists, numbered below ``before`` if given."""
        return bool(self._current(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding write number ``before``."""
        return self._load(self._current(before))

    def replace(self, frame: DataFrame, write_number: int | None = None) -> DataFrame:
        """Overwrite the table with ``frame`` and return a DataFrame over the written files.

        Streams pass their batch number as ``write_number`` so that retries are idempotent.
        """
        return self._load([self._write(frame, 0, self._numbered(write_number))])

    def append(self, frame: DataFrame) -> None:
        """Atomically append ``frame`` to the table."""
        write_number = self._numbered(None)
        self._write(frame, write_number, write_number)

    def paths(self) -> list[str]:
        """Return the segment paths of the current snapshot, excluding superseded segments."""
        return [segment.path for segment in self._current()]

    def _numbered(self, write_number: int | None) -> int:
        if write_number is not None:
            return write_number
        return max((segment.last + 1 for segment in self._current()), default=0)

    def _current(self, before: int | None = None) -> list[WriteSegment]:
        """Return the latest committed segments covering each write number once, newest first."""
        root = HadoopFolder(self.spark, self.folder)
        matches = filter(None, map(WRITE_NAME.fullmatch, root.names()))
        segments = (
            WriteSegment(int(m["last"]), int(m["first"]), f"{self.folder}/{m[0]}")
            for m in matches
        )
        active_segments = []
        for segment in sorted(segments, reverse=True):
            in_range = before is None or segment.last < before
            if in_range and root.holds(segment.path.rpartition("/")[2], "_SUCCESS"):
                active_segments.append(segment)
                before = segment.first
        return active_segments

    def _write(self, frame: DataFrame, first: int, last: int) -> WriteSegment:
        path = f"{self.folder}/v{first:06d}-{last:06d}-{uuid.uuid4().hex[:8]}"
        frame.write.options(**WRITE_OPTIONS).parquet(path)
        self._schema = frame.schema
        return WriteSegment(last, first, path)

    def _load(self, segments: Sequence[WriteSegment]) -> DataFrame:
        if not segments:
            raise FileNotFoundError(f"no table has been saved in {self.folder}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(segment.path for segment in segments))
        self._schema = df.schema
        return df


class KeyedTable(SavedTable):
    """A merge-on-read table with one record per ``key``, where upserts write only the changes.

    ``merge`` reduces the records for each key to one. The default is last-write-wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, folder)
        self.key = key
        self.merge = merge or self._last_written

    def read(
        self, before: int | None = None, keys: Staged | None = None, merged: bool = True
    ) -> DataFrame:
        """Read the table, optionally filtered by ``keys``, which has some or all key columns.

        Pages with no matching key are skipped, and remaining non-matches are dropped before the
        merge. Callers that tolerate superseded records can skip the merge with ``merged=False``.
        """
        segments = self._current(before)
        df = self._load(segments)
        if keys is not None:
            # Keys are unique within a segment, so only partial-key lookups can be skewed.
            is_partial_key = not set(self.key) <= set(keys.frame.columns)
            df = filter_by_keys(
                _apply_key_pushdown(df, keys), keys, hot_keys=is_partial_key
            )
        return (self.merge(df) if merged and len(segments) > 1 else df).drop(
            WRITE_NUMBER
        )

    def candidates(self, before: int | None, *key_sets: Staged) -> DataFrame:
        """Return unmerged records matching any of ``key_sets``, possibly with duplicates.

        The result may include false-positive keys, each with all of its records. In exchange, the
        table is scanned at most once and is not shuffled.
        """
        if all(keys.rows <= MAX_NAMED_KEYS for keys in key_sets):
            matched_dfs = (self.read(before, keys, merged=False) for keys in key_sets)
            return reduce(DataFrame.union, matched_dfs)
        return prefilter_by_keys(self.read(before, merged=False), *key_sets)

    def upsert(self, changes_df: DataFrame, write_number: int | None = None) -> None:
        """Upsert ``changes_df``, which must have at most one record per key."""
        write_number = self._numbered(write_number)
        span = 1
        while (write_number + 1) % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        to_compact = [
            segment
            for segment in self._current(write_number)
            if segment.last > write_number - span
        ]
        if to_compact:
            latest_df = changes_df.withColumn(WRITE_NUMBER, lit(write_number))
            changes_df = self.merge(self._load(to_compact).unionByName(latest_df))
        self._write(
            changes_df,
            min((segment.first for segment in to_compact), default=write_number),
            write_number,
        )

    def _write(self, frame: DataFrame, first: int, last: int) -> WriteSegment:
        versioned_df = frame.withColumn(WRITE_NUMBER, lit(last))
        return super()._write(versioned_df.sortWithinPartitions(*self.key), first, last)

    def _last_written(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.key))
        latest_df = df.groupBy(*self.key).agg(
            max_by(values, WRITE_NUMBER).alias("latest")
        )
        return latest_df.select(*self.key, "latest.*")


def _apply_key_pushdown(df: DataFrame, keys: Staged) -> DataFrame:
    """Add pushdown filters that enable data skipping without excluding any of ``keys``.

    Small key sets use IN lists. Large ones use min/max bounds on bigint columns, which still skips
    old files because IDs and hours increase over time.
    """
    if keys.rows > MAX_NAMED_KEYS:
        for name in (name for name, dtype in keys.frame.dtypes if dtype == "bigint"):
            min_value, max_value = keys.frame.agg(F.min(name), F.max(name)).first()
            df = df.where(col(name).between(min_value, max_value))
        return df
    literals_df = keys.frame.selectExpr(
        *(_literal_sql(*column) for column in keys.frame.dtypes)
    )
    for name, literals in zip(keys.frame.columns, zip(*literals_df.collect())):
        if None not in literals:
            chunks = batched(sorted(set(literals)), KEYS_PER_LIST)
            df = df.where(
                " OR ".join(f"{name} IN ({', '.join(chunk)})" for chunk in chunks)
            )
    return df if keys.rows else df.limit(0)


def _literal_sql(name: str, kind: str) -> str:
    """Return an expression that formats a column value as a SQL literal.

    Invalid UTF-8 strings yield NULL because filter pushdown would corrupt them.
    """
    if kind not in ("string", "binary"):
        return f"string({name})"
    literal_expr = f"""concat("{kind}(X'", hex({name}), "')")"""
    return (
        f"if(is_valid_utf8({name}), {literal_expr}, NULL)"
        if kind == "string"
        else literal_expr
    )
