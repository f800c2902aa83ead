"""Deduplicated web archives: each payload is stored once, and other captures are revisit records.

All functions take and return records in ``RECORD_SCHEMA``. To deduplicate existing archives, write
``deduplicate(read_archives(...))`` to a new folder.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    expr,
    format_string,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_replace,
    replace,
    struct,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.llm import warc_format
from mirrorproof.llm.frames import drop_rows_by_key
from mirrorproof.llm.tasks import prepare_workers
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.staging import stage
from mirrorproof.sources.folders import HadoopFolder

RECORD_SCHEMA = """capture_id bigint, record_id string, record_type string, date string,
    target_uri string, http_head binary, payload binary, payload_digest string,
    refers_to_id string, refers_to_uri string, refers_to_date string"""
RECORD_COLUMNS = tuple(field.split()[0] for field in RECORD_SCHEMA.split(","))

# Spark's base32 alphabet, and the RFC 4648 alphabet that WARC digests use.
SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Percent-encodings for URI characters that would break a header line.
URI_ESCAPES = {"\0": "%00", "\t": "%09", "\n": "%0A", "\r": "%0D", " ": "%20"}

RECORDS_PER_BATCH = 256


def response_records(
    pages: DataFrame,
    captured_at: datetime,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    content_type: str = "text/html; charset=utf-8",
) -> DataFrame:
    """Build one response record per page, using the page's integer id as the ``capture_id``.

    A null payload becomes empty, a null or empty URI becomes ``about:blank``, and a null id stays
    null. Other columns are dropped. Record ids are derived from the content, so they are stable
    across retries.
    """
    body = coalesce(col(payload_col).cast("binary"), lit(b""))
    target_uri = coalesce(nullif(col(uri_col), lit("")), lit("about:blank"))
    for character, escape in URI_ESCAPES.items():
        target_uri = replace(target_uri, lit(character), lit(escape))
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n",
        lit(content_type),
        length(body),
    )
    records = pages.select(
        col(id_col).cast("long").alias("capture_id"),
        lit("response").alias("record_type"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        target_uri.alias("target_uri"),
        http_head.cast("binary").alias("http_head"),
        body.alias("payload"),
        F.sha1(body).alias("sha1"),
        *(
            lit(None).cast("string").alias(name)
            for name in RECORD_COLUMNS
            if "refers_to" in name
        ),
    )
    derived_columns = {
        "payload_digest": _hex_to_base32(col("sha1")),
        "record_id": _name_based_uuid("capture_id", "date", "target_uri", "sha1"),
    }
    return records.withColumns(derived_columns).select(*RECORD_COLUMNS)


def deduplicate(records: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Keep one response per payload digest and convert the others to revisit records.

    The original is the response with the greatest capture id (nulls rank lowest), with ties broken
    by date and record id. Responses under ``min_payload_bytes`` are not converted. New revisits get
    a new record id, and existing ones are updated to refer to the original, if any. Exact duplicate
    records are removed. Only headers are grouped by digest, after a partial aggregation.
    """
    record_key = struct("record_id", "capture_id", "payload_digest")
    headers = stage(
        _select_headers(records).withColumn("key", record_key), as_table=True
    ).frame
    sort_key = "struct(capture_id, date, record_id, target_uri, key)"
    is_eligible = f"record_type = 'response' AND payload_bytes >= {min_payload_bytes}"
    originals = (
        headers.groupBy("payload_digest")
        .agg(
            *aliased_columns(
                original=f"max(if({is_eligible}, {sort_key}, NULL))",
                captures="count(*)",
            )
        )
        .where("captures > 1 AND original IS NOT NULL")
    )
    header_counts = headers.groupBy(*headers.columns).count()
    is_duplicate = "record_type = 'response' AND (key != original.key) IS TRUE"
    changed_headers = stage(
        join_lookup(
            header_counts, originals, ["payload_digest"], "left", drawn_from=headers
        )
        .withColumn("duplicate", expr(is_duplicate))
        .where("duplicate OR count > 1 OR record_type = 'revisit'"),
        as_table=True,
    ).frame

    duplicates_by_key = changed_headers.where("record_type = 'response'").groupBy("key")
    responses = drop_rows_by_key(
        records.select(*RECORD_COLUMNS).where("record_type = 'response'"),
        record_key,
        duplicates_by_key.agg(*aliased_columns(keep_one="NOT bool_or(duplicate)")),
    )
    revisit_columns = {
        "record_id": when(col("duplicate"), _name_based_uuid("key")).otherwise(
            col("record_id")
        ),
        "record_type": lit("revisit"),
        "payload": lit(None).cast("binary"),
        "refers_to_id": coalesce("original.record_id", "refers_to_id"),
        "refers_to_uri": coalesce("original.target_uri", "refers_to_uri"),
        "refers_to_date": coalesce("original.date", "refers_to_date"),
    }
    revisits = changed_headers.where(
        "duplicate OR record_type = 'revisit'"
    ).withColumns(revisit_columns)
    return responses.union(revisits.select(*RECORD_COLUMNS))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the records without payloads, adding ``payload_bytes`` and ``original_capture_id``.

    Each revisit is joined on payload digest to the original response, chosen as in ``deduplicate``,
    and gets its size and capture id. Both are null if no response matches. For responses,
    ``original_capture_id`` is always null.
    """
    headers = stage(_select_headers(records), as_table=True).frame
    responses = headers.where("record_type = 'response'")
    revisits = headers.where("record_type = 'revisit'")
    revisit_digests = revisits.select("payload_digest").distinct()
    originals = (
        join_lookup(responses, revisit_digests, ["payload_digest"], "left_semi")
        .groupBy("payload_digest")
        .agg(
            *aliased_columns(
                payload_bytes="max(payload_bytes)",
                original_capture_id="max(capture_id)",
            )
        )
    )
    resolved = join_lookup(
        revisits.drop("payload_bytes"), originals, ["payload_digest"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def write_archives(
    records: DataFrame, folder: str, records_per_file: int = 20_000, gzip_level: int = 3
) -> None:
    """Write ``*.warc.gz`` files, with one gzip member per record, to a new ``folder``.

    Spark's built-in writer commits the files, so any storage backend works and a failed task
    leaves no partial file.
    """
    prepare_workers()

    @arrow_udf("binary")
    def encode_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), RECORDS_PER_BATCH):
                chunk = batch.slice(offset, RECORDS_PER_BATCH).to_pylist()
                yield pa.array(
                    [_encode_gzip_line(record, gzip_level) for record in chunk],
                    pa.binary(),
                )

    lines = records.select(encode_records(struct(*RECORD_COLUMNS)).cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    output_folder = HadoopFolder(records.sparkSession, folder)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read response and revisit records from ``*.warc`` and ``*.warc.gz`` files at ``location``.

    A task holds one file in memory, which must be under 2 GB as stored, and parses it record by
    record. Response digests are recomputed from the payload. A corrupt archive fails the job.
    """
    prepare_workers()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                try:
                    for chunk in batched(
                        warc_format.parse(content.as_py()), RECORDS_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_pylist(chunk, schema)
                except Exception as error:
                    raise warc_format.ArchiveError(
                        f"cannot read {path}: {error}"
                    ) from error

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(location)
        .select("path", "content")
        .mapInArrow(parse_archives, RECORD_SCHEMA)
    )


def _encode_gzip_line(record: dict, level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the writer's line separator restores.

    That byte is the most significant byte of the uncompressed size. From 16 MB it is nonzero, so
    an empty gzip member is appended to supply the zero.
    """
    compressed = gzip.compress(warc_format.serialize(record), level, mtime=0)
    return (
        compressed
        if compressed.endswith(b"\0")
        else compressed + gzip.compress(b"", mtime=0)
    )[:-1]


def _select_headers(records: DataFrame) -> DataFrame:
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return records.select(*RECORD_COLUMNS, payload_bytes).drop("payload")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32, ten digits at a time."""
    parts = (
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    return translate(concat(*parts), SPARK_BASE32_DIGITS, BASE32_DIGITS)


def _name_based_uuid(*columns: str) -> Column:
    """Build a deterministic record id as a version 3 UUID of the column values."""
    return regexp_replace(
        md5(to_json(struct(*columns))),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
