"""Tests for WARC round trips and deliberately corrupted archives. All pages are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.support import assert_rows, with_clashing_columns
from tests.support import utc_datetime
from tillbook.llm import warc, warc_format
from tillbook.llm.warc import WebArchive, resolve_revisits
from tillbook.llm.warc_format import CorruptRange, CorruptArchiveError, Record

NOW = utc_datetime("2024-01-01")
LARGE, SMALL = "é" * 500, "x" * 999
RANDOM_HEX = random.Random(0).randbytes(10**6).hex()
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + RANDOM_HEX
GZIP_MEMBER = warc_format.encode_record({"WARC-Type": "resource"}, b"hello")


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(df)


def mutate_member(old, new):
    return gzip.compress(gzip.decompress(GZIP_MEMBER).replace(old, new))


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path):
    cases = [
        (1, "http://a.example/", LARGE, "revisit", 5),
        (5, "http://b.example/", LARGE, "response", None),
        (5, "http://b.example/", LARGE, "response", None),
        (5, None, LARGE, "revisit", 5),
        (None, "http://c.example/茶", LARGE, "revisit", 5),
        (6, "", SMALL, "response", None),
        (7, "", SMALL, "response", None),
        (8, None, None, "response", None),
        (0, None, "", "response", None),
        (-9, None, WARC_LIKE_PAYLOAD, "response", None),
    ]
    archive = WebArchive(spark, str(tmp_path), archive_bytes=700)
    archive.write(make_pages_df(spark, [row[:3] for row in cases]), NOW)
    expected = [
        (
            page_id,
            url,
            payload := (html or "").encode(),
            hashlib.sha1(payload).hexdigest(),
            *rest,
        )
        for page_id, url, html, *rest in cases
    ]
    columns = (
        "page_id",
        "url",
        "payload",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert_rows(resolve_revisits(archive.records(), "payload"), expected, *columns)

    for row in archive.records().select("archive", "offset", "record_type").collect():
        with open(row.archive, "rb") as file:
            file.seek(row.offset)
            header_prefix = f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
            assert gzip.decompress(file.read()).startswith(header_prefix)


def test_url_escaping_prevents_header_injection(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(make_pages_df(spark, [(1, "a b\r\nPage-ID: 2", "x")]), NOW)
    assert_rows(archive.records(), [(1, "a%20b%0D%0APage-ID:%202")], "page_id", "url")


def test_ignores_archives_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    map_batches = warc.map_batches

    def flaky_map_batches(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return map_batches(df, fail_first_attempt, schema)

    monkeypatch.setattr(warc, "map_batches", flaky_map_batches)
    archive = WebArchive(spark, str(tmp_path))
    archive.write(make_pages_df(spark, [(1, None, "x")]), NOW)
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) == 2
    assert_rows(archive.records(), [(1, b"x")], "page_id", "payload")


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (GZIP_MEMBER[:-4], "ends inside"),
        (GZIP_MEMBER[:-8] + bytes(8), "incorrect data check"),
        (b"plain text", "incorrect header"),
        (mutate_member(b"hello", b"jello"), "warc-block-digest"),
        (
            mutate_member(
                b"WARC-Type", b"WARC-Payload-Digest: md5:" + b"0" * 32 + b"\r\nA"
            ),
            "payload-dig",
        ),
        (mutate_member(b"Length: 5", b"Length: 4"), "does not end"),
        (mutate_member(b"Length: 5", b"Length: 5000000000000"), "does not end"),
        (mutate_member(b"Content-Length", b"Size"), "no Content-Length"),
        (mutate_member(b"WARC/1.1", b"HTTP/1.1"), "version"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corruption_with_byte_offset(damaged, complaint):
    records = warc_format.read_records(io.BytesIO(GZIP_MEMBER + damaged))
    assert next(records).block == b"hello"
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(GZIP_MEMBER)}: .*{complaint}"
    ):
        next(records)


@pytest.mark.parametrize("chunk_bytes", [1, 2, 64, 1 << 14])
def test_salvage_resumes_after_truncated_or_corrupt_records(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_format, "CHUNK_BYTES", chunk_bytes)
    truncated = [GZIP_MEMBER[:end] for end in range(1, len(GZIP_MEMBER))]
    for corrupt_bytes in (
        *truncated,
        b"plain text",
        mutate_member(b"hello", b"jello") * 3,
    ):
        archive = io.BytesIO(corrupt_bytes + GZIP_MEMBER * 2 + corrupt_bytes)
        actual = [
            (type(entry), entry.offset)
            for entry in warc_format.salvage_records(archive)
        ]
        offsets = [0, *[len(corrupt_bytes) + n * len(GZIP_MEMBER) for n in range(3)]]
        assert actual == list(
            zip([CorruptRange, Record, Record, CorruptRange], offsets, strict=True)
        )


def test_salvage_emits_row_for_corrupt_range(spark, tmp_path):
    (tmp_path / "torn.warc.gz").write_bytes(
        GZIP_MEMBER + mutate_member(b"hello", b"jello") + GZIP_MEMBER
    )
    files_df = spark.createDataFrame([(str(tmp_path / "torn.warc.gz"),)], ["archive"])
    corrupt_row = ("damaged", None, "its content does not match its warc-block-digest")
    expected = [corrupt_row, *[("resource", b"hello", None)] * 2]
    salvaged_df = warc.read_archives(files_df, salvage=True)
    assert_rows(salvaged_df, expected, "record_type", "payload", "fault")


@pytest.mark.parametrize("chunk_bytes", [1, 7, len(GZIP_MEMBER)])
def test_reads_gzip_members_regardless_of_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_format, "CHUNK_BYTES", chunk_bytes)
    folded_header_member = mutate_member(b"resource", b"two\r\n\tlines")
    records = list(
        warc_format.read_records(io.BytesIO(GZIP_MEMBER * 2 + folded_header_member))
    )
    assert [record.offset for record in records] == [
        0,
        len(GZIP_MEMBER),
        2 * len(GZIP_MEMBER),
    ]
    assert records[2].fields["warc-type"] == "two lines"


def test_corrupt_archive_fails_job_with_file_name_in_error(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(GZIP_MEMBER[:-4])
    files_df = spark.createDataFrame([(str(tmp_path / "cut.warc.gz"),)], ["archive"])
    with pytest.raises(PythonException, match="cut.warc.gz: Record at byte 0"):
        warc.read_archives(files_df).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(make_pages_df(spark, []), NOW)
    assert_rows(resolve_revisits(archive.records(), "payload"), [])
