"""Tests that archives are valid WARC, round-trip losslessly, and deduplicate payloads."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from mirrorproof.llm import queries, warc, warc_format
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import assert_matches_sql, assert_records, frame, records

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# A synthetic payload that mimics a record terminator followed by a new record header.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def captures(spark, rows):
    return warc.response_records(frame(spark, rows, PAGES_SCHEMA), CAPTURE_TIME)


def resolve_archived_captures(archive_df):
    resolved_df = warc.resolve_revisits(archive_df)
    return resolved_df.select(
        "capture_id", "record_type", "original_capture_id", "payload_bytes"
    )


def test_records_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, FAKE_WARC_HEADER, "x" * (17 << 20)]
    uris = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "http://example.com/é",
    ]
    input_df = captures(
        spark, [(n - 1, uris[n % 4], body) for n, body in enumerate(bodies)]
    )
    warc.write_archives(input_df, str(tmp_path / "out"), records_per_file=3)
    loaded_df = warc.read_archives(spark, str(tmp_path / "out"))
    assert records(loaded_df) == records(input_df)
    payloads = [(body or "").encode() for body in bodies]
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    assert_records(
        loaded_df.select("payload", "payload_digest"), zip(payloads, digests)
    )

    members = []
    for remaining in (path.read_bytes() for path in tmp_path.glob("out/*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    records_per_member = [
        len(list(warc_format.parse(member))) for member in members if member
    ]
    assert records_per_member == [1] * len(bodies)


def test_latest_capture_is_original_with_skewed_payloads(spark, tmp_path, any_limits):
    rows = [
        (n, f"http://example.com/{n}", "hot" if n % 3 else f"p{n % 20}")
        for n in range(150)
    ]
    rows += [(200, None, None), (201, None, ""), (202, None, "é")]
    frame(spark, rows, PAGES_SCHEMA).toPandas().to_parquet(tmp_path / "pages.parquet")
    result_df = queries.archive_revisits(spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(result_df, tmp_path, queries.ARCHIVE_REVISITS_SQL)

    archived_records = warc.read_archives(spark, str(tmp_path / "out")).collect()
    records_by_id = {record.record_id: record for record in archived_records}
    assert len(records_by_id) == len(rows)
    for revisit in (
        record for record in archived_records if record.record_type == "revisit"
    ):
        original = records_by_id[revisit.refers_to_id]
        assert (original.record_type, revisit.payload) == ("response", None)
        assert original.payload_digest == revisit.payload_digest
        assert (original.target_uri, original.date) == revisit[-2:]


def test_deduplicate_handles_small_payloads_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (2, "u", "ab"),
        (None, "u", "abc"),
        (5, "u", "other"),
    ]
    rows += [(4, "u", "abc"), (4, "u", "abc"), (5, "u", "abc"), (5, "u", "abc")]
    assert_records(
        resolve_archived_captures(
            warc.deduplicate(captures(spark, rows), min_payload_bytes=3)
        ),
        [
            (1, "response", None, 2),
            (2, "response", None, 2),
            (None, "revisit", 5, 3),
            (4, "revisit", 5, 3),
            (5, "response", None, 3),
            (5, "response", None, 5),
        ],
    )


def test_merging_later_crawl_points_existing_revisits_to_new_original(spark):
    first_df = warc.deduplicate(captures(spark, [(1, "u", "same"), (2, "u", "same")]))
    assert records(warc.deduplicate(first_df)) == records(first_df)
    merged_df = warc.deduplicate(first_df.union(captures(spark, [(3, "new", "same")])))
    assert_records(
        merged_df["capture_id", "refers_to_uri"], [(1, "new"), (2, "new"), (3, None)]
    )
    assert_records(
        resolve_archived_captures(first_df.where("capture_id = 1")),
        [(1, "revisit", None, None)],
    )


def test_parses_third_party_archive_with_and_without_gzip():
    # Synthetic archive with an older WARC version, a warcinfo record, and a folded header.
    archive = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n dns:example.com\r\n"
        b"Content-Type: text/dns\r\ncontent-length: 5\r\n\r\na\n\nbc\r\n\r\n"
    )
    for content in (archive, gzip.compress(archive)):
        [record] = warc_format.parse(content)
        assert (record["target_uri"], record["payload"]) == (
            "dns:example.com",
            b"a\n\nbc",
        )


def test_corrupt_archive_fails_job(spark, tmp_path):
    valid = warc_format.serialize(
        captures(spark, [(1, "u", "payload")]).first().asDict()
    )
    # Simulated corruption: a truncated record, a modified payload, and non-WARC content.
    for corrupt in (
        valid[:-8],
        valid.replace(b"payload\r\n", b"pAyload\r\n"),
        b"no archive",
    ):
        with pytest.raises(warc_format.ArchiveError):
            list(warc_format.parse(corrupt))
    (tmp_path / "cut.warc").write_bytes(valid[:-8])
    with pytest.raises(PySparkException, match="cut.warc"):
        warc.read_archives(spark, str(tmp_path)).collect()
